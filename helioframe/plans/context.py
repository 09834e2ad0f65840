"""Shared building blocks of the jobs: the clean series, feature frames and splits of a table root."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helioframe.config import HORIZONS, FeatureConfig, FoldConfig, MonitorConfig, SplitConfig, feature_columns
from helioframe.operators import evaluation, features, monitoring, registry, serving, splits
from helioframe.session import new_output_dir, ship_package
from helioframe.sources import csv_exports
from helioframe.sources.readings import canonical_series
from helioframe.sources.requests import validate_requests
from helioframe.sources.tables import read_table


class Tables:
    """Lazily built DataFrames over one table root; nothing runs until an action."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        features_cfg: FeatureConfig = FeatureConfig(),
        split_cfg: SplitConfig = SplitConfig(),
        fold_cfg: FoldConfig = FoldConfig(),
        monitor_cfg: MonitorConfig = MonitorConfig(),
        with_history: bool = False,
    ):
        """``with_history`` extends the clean series with the CSV exports of older history."""
        self.spark = spark
        self.root = root
        self.fcfg = features_cfg
        self.scfg = split_cfg
        self.kcfg = fold_cfg
        self.mcfg = monitor_cfg
        self.with_history = with_history
        self._memo: dict[str, DataFrame] = {}
        ship_package(spark)

    def table(self, name: str) -> DataFrame:
        if name not in self._memo:
            self._memo[name] = read_table(self.spark, self.root, name)
        return self._memo[name]

    def _get(self, key, build):
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def only(self, sites: DataFrame) -> None:
        """Keep only the readings and CSV exports of ``sites``; call it before anything is built from them."""
        for name in ("readings", "csv_files"):
            self._memo[name] = self.table(name).join(sites, "site_id", "left_semi")

    @property
    def readings(self) -> DataFrame:
        return self.table("readings")

    @property
    def sites(self) -> DataFrame:
        return self.table("sites")

    def _stage(self, df: DataFrame) -> DataFrame:
        """Write ``df`` once to the shared checkpoint folder and return the table that reads it back.

        Several branches of a job read the clean series and the feature frame;
        without this each branch would rescan and reshuffle the raw readings.
        Parquet is computed once, is small, and lets a branch read only its columns.
        """
        path = os.path.join(new_output_dir(self.spark, "staged"), "rows")
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    @property
    def clean(self) -> DataFrame:
        def build():
            series = canonical_series(self.readings)
            if self.with_history:
                series = csv_exports.extended_series(series, csv_exports.parsed_lines(self.table("csv_files"), self.table("csv_lines"))).drop("from_csv")
            return self._stage(series)

        return self._get("clean", build)

    @property
    def bounds(self) -> DataFrame:
        return self._get("bounds", lambda: splits.site_bounds(self.clean, self.scfg))

    @property
    def features(self) -> DataFrame:
        """The 48-column feature table, taken from the staged persistence frame."""
        return self._get("features", lambda: self.pframe.select("site_id", *feature_columns()))

    @property
    def features_split(self) -> DataFrame:
        return self._get("features_split", lambda: splits.label_splits(self.features, self.bounds))

    @property
    def pframe(self) -> DataFrame:
        """Feature rows with persistence lags, labelled by split where the site's bounds are ok."""
        return self._get("pframe", lambda: self._stage(features.persistence_frame(self.clean, self.sites, self.fcfg)))

    @property
    def pframe_split(self) -> DataFrame:
        return self._get("pframe_split", lambda: splits.label_splits(self.pframe, self.bounds))

    @property
    def train_positions(self) -> DataFrame:
        """Train-split persistence-frame rows with ``pos`` and ``n_train_rows``."""
        return self._get("train_positions", lambda: evaluation.with_train_positions(self.pframe_split))

    @property
    def folds(self) -> DataFrame:
        def build():
            counts = self.features_split.filter(F.col("split") == "train").groupBy("site_id").agg(F.count(F.lit(1)).alias("n_train_rows"))
            return splits.cv_folds_from_counts(counts, self.kcfg)

        return self._get("folds", build)

    @property
    def train_forecast(self) -> DataFrame:
        def build():
            tp = self.train_positions
            return evaluation.persistence_forecast(tp, keep=("pos", "n_train_rows"), cfg=self.fcfg)

        return self._get("train_forecast", build)

    @property
    def backtest(self) -> DataFrame:
        return self._get("backtest", lambda: evaluation.backtest(self.train_forecast, self.kcfg))

    @property
    def forecast(self) -> DataFrame:
        return self._get("forecast", lambda: evaluation.persistence_forecast(self.pframe, cfg=self.fcfg))

    # Monitoring over the replay split.

    @property
    def origin_rows(self) -> DataFrame:
        """Feature rows of the replay split that can be scored: each site's last ``max_h`` replay rows are dropped."""

        def build():
            # The replay split spans at most a few months per site, so a window per site is bounded.
            replay = self.features_split.filter(F.col("split") == "replay").drop("split")
            w = Window.partitionBy("site_id").orderBy("period_end")
            later = F.lead("period_end", max(HORIZONS)).over(w)
            return replay.withColumn("_later", later).filter(F.col("_later").isNotNull()).drop("_later")

        return self._get("origin_rows", build)

    @property
    def truth_frame(self) -> DataFrame:
        def build():
            clean_replay = splits.label_splits(self.clean, self.bounds).filter(F.col("split") == "replay")
            return monitoring.truth_frame(self.origin_rows, clean_replay, self.sites)

        return self._get("truth_frame", build)

    @property
    def residuals(self) -> DataFrame:
        return self._get("residuals", lambda: monitoring.replay_residuals(self.truth_frame, self.mcfg))

    @property
    def rolling(self) -> DataFrame:
        return self._get("rolling", lambda: monitoring.rolling_error(self.residuals, self.mcfg))

    @property
    def psi_reference(self) -> DataFrame:
        def build():
            train = self.features_split.filter(F.col("split") == "train")
            ok = self.bounds.filter(F.col("status") == "ok").select("site_id")
            return monitoring.psi_reference(train, ok, self.mcfg)

        return self._get("psi_reference", build)

    @property
    def rolling_psi(self) -> DataFrame:
        return self._get("rolling_psi", lambda: monitoring.rolling_psi(self.origin_rows, self.psi_reference, self.mcfg))

    # Serving and registry logs.

    @property
    def calls(self) -> DataFrame:
        return self._get("calls", lambda: serving.unique_calls(self.table("serving_log")))

    @property
    def validated(self) -> DataFrame:
        return self._get("validated", lambda: validate_requests(self.table("score_requests")))

    @property
    def metrics(self) -> DataFrame:
        return self._get("metrics", lambda: registry.metric_keys(self.table("run_metrics")))
