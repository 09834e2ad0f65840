"""Feature jobs: per-row terms, lags, trailing means, the feature table and datasets built on it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.config import LAG_STEPS, LAGGED, MEASURES, ROLL_STEPS, STEP_SECONDS, TARGETS, feature_columns, model_inputs
from helioframe.operators import datasets, features, splits
from helioframe.operators.windows import time_windows
from helioframe.plans.context import Tables
from helioframe.session import new_output_dir
from helioframe.sources.readings import canonical_series
from helioframe.sources.requests import single_probes


def clear_sky(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return features.clear_sky_at(t.clean.select("site_id", "period_end"), t.sites).select("site_id", "period_end", "cz", "cs_ghi", "cs_dni", "cs_dhi")


def clear_sky_index(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return features.row_features(t.clean, t.sites).select("site_id", "period_end", "k_t")


def night_mask(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return t.clean.select("site_id", "period_end", features.night_flag().alias("is_night"))


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return t.clean.select("site_id", "period_end", *features.calendar_terms())


def _history_frame(t: Tables) -> DataFrame:
    return features.feature_frame(t.clean, t.sites, t.fcfg)


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    """Values 1, 4 and 12 steps back of the lagged variables, per clean row."""
    t = Tables(spark, root)
    return _history_frame(t).select("site_id", "period_end", *[f"{v}_lag{k}" for v in LAGGED for k in LAG_STEPS])


def rolling_means(spark: SparkSession, root: str) -> DataFrame:
    """Means of the previous 4 and 12 steps (current row excluded), per clean row."""
    t = Tables(spark, root)
    return _history_frame(t).select("site_id", "period_end", *[f"{v}_roll{w}" for v in LAGGED for w in ROLL_STEPS])


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).features


def feature_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Columns, rows lost to warm-up and gaps, and rows per split, per prepared site."""
    t = Tables(spark, root)
    return manifest_rows(t, t.features_split)


def manifest_rows(t: Tables, features_split: DataFrame) -> DataFrame:
    ok = t.bounds.filter(F.col("status") == "ok").select("site_id")
    n_in = t.clean.groupBy("site_id").agg(F.count(F.lit(1)).alias("n_input"))
    per = features_split.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col("split") == s).alias(f"n_{s}") for s in splits.SPLITS],
    )
    j = ok.join(n_in, "site_id").join(per, "site_id", "left").fillna(0)
    return j.select(
        "site_id", F.lit(len(feature_columns())).cast("int").alias("n_columns"), "n_input",
        (F.col("n_input") - F.col("_n")).alias("n_dropped"), "n_train", "n_promo", "n_replay",
    )


def features_as_of_probes(clean: DataFrame, sites: DataFrame, probes: DataFrame) -> DataFrame:
    """Feature rows rebuilt per probe ``(site_id, t)`` from the clean rows at or before ``t`` only.

    Each probe fetches the 13 candidate history times ``t - k * 15 min`` with an
    equi-join, so no probe reads more than its warm-up window, and the
    features are recomputed inside that window.
    """
    warm = max(max(LAG_STEPS), max(ROLL_STEPS))
    cand = probes.select("site_id", "t", F.explode(F.sequence(F.lit(0), F.lit(warm))).alias("_k"))
    cand = cand.withColumn("period_end", F.timestamp_micros(F.unix_micros("t") - F.col("_k").cast("long") * (STEP_SECONDS * 1_000_000)))
    hist = cand.join(clean, ["site_id", "period_end"]).drop("_k")
    rows = features.row_features(hist, sites, keep=("t",))
    w = time_windows(rows.withColumnRenamed("site_id", "_site"), ["_site", "t"], "period_end", features.lag_specs(), features.roll_specs(), STEP_SECONDS, 7 * 86400)
    w = w.withColumnRenamed("_site", "site_id").filter(F.col("period_end") == F.col("t"))
    cols = [c for c in feature_columns() if c != "period_end"]
    done = features.complete(w)
    at_t = w.select("site_id", "t", done.alias("_complete"), *cols)
    j = probes.join(at_t, ["site_id", "t"], "left")
    status = F.when(F.col("_complete").isNull(), "no_row_at_t").when(~F.col("_complete"), "incomplete").otherwise("ok")
    j = j.withColumn("status", status)
    return j.select("site_id", "t", "status", *[F.when(F.col("status") == "ok", F.col(c)).alias(c) for c in cols])


def features_as_of(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    probes = single_probes(t.table("score_requests"))
    return features_as_of_probes(t.clean, t.sites, probes)


def feature_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Stored feature rows at exactly each probe time; unknown probes get found = false."""
    t = Tables(spark, root)
    probes = single_probes(t.table("score_requests"))
    f = t.features.withColumnRenamed("period_end", "t").withColumn("found", F.lit(True))
    j = probes.join(f, ["site_id", "t"], "left")
    cols = [c for c in feature_columns() if c != "period_end"]
    return j.select("site_id", "t", F.coalesce(F.col("found"), F.lit(False)).alias("found"), *cols)


def horizon_clear_sky(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return datasets.horizon_clear_sky_columns(t.features.select("site_id", "period_end"), t.sites)


def design_matrix(spark: SparkSession, root: str) -> DataFrame:
    return datasets.design_matrix(Tables(spark, root).features)


def sequence_windows(spark: SparkSession, root: str) -> DataFrame:
    # The features are read once here, so neither they nor the clean series are stored first.
    t = Tables(spark, root)
    return datasets.sequence_windows(features.feature_table(canonical_series(t.readings), t.sites, t.fcfg))


def _train_rows_by_fold(t: Tables) -> DataFrame:
    """Train-split feature rows repeated once per fold whose train block holds them."""
    tp = splits.train_positions(t.features_split)
    return tp.select("*", F.explode(splits.train_folds_of("pos", "n_train_rows", t.kcfg)).alias("fold"))


def standardize(spark: SparkSession, root: str) -> DataFrame:
    """Z-score mean and population std of the 43 inputs over each fold's train rows."""
    t = Tables(spark, root)
    return datasets.fold_stats(_train_rows_by_fold(t), model_inputs())


def target_scaling(spark: SparkSession, root: str) -> DataFrame:
    """Scaled sequence labels per fold from per-target train statistics."""
    t = Tables(spark, root)
    stats = datasets.fold_stats(_train_rows_by_fold(t), list(TARGETS))
    st = stats.groupBy("site_id", "fold").agg(
        *[F.max(F.when(F.col("feature") == y, F.col("mean"))).alias(f"_m_{y}") for y in TARGETS],
        *[F.max(F.when(F.col("feature") == y, F.col("std"))).alias(f"_s_{y}") for y in TARGETS],
    )
    tp = splits.train_positions(t.features_split).select("site_id", F.col("period_end").alias("anchor"), "pos")
    folds = t.folds.filter(F.col("status") == "ok")
    seq = datasets.sequence_windows(t.features).select("site_id", "anchor", "y")
    a = seq.join(tp, ["site_id", "anchor"]).join(folds, "site_id")
    inblock = ((F.col("pos") >= F.col("train_start")) & (F.col("pos") < F.col("train_end"))) | ((F.col("pos") >= F.col("val_start")) & (F.col("pos") < F.col("val_end")))
    a = a.filter(inblock).join(st, ["site_id", "fold"])
    means = F.array(*[F.col(f"_m_{y}") for y in TARGETS for _ in (0, 1)])
    stds = F.array(*[F.col(f"_s_{y}") for y in TARGETS for _ in (0, 1)])
    scaled = F.zip_with(F.zip_with("y", means, lambda v, m: v - m), stds, lambda d, s: d / s)
    return a.select("site_id", "fold", "anchor", scaled.alias("y_scaled"))


DEFAULT_SHIFT = {"k_t": 0.5, "ghi_lag1": 100.0}


def feature_shift(spark: SparkSession, root: str, deltas: dict[str, float] | None = None) -> DataFrame:
    return datasets.shift_features(Tables(spark, root).features, DEFAULT_SHIFT if deltas is None else deltas)


def dataset_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    return datasets.fingerprint(Tables(spark, root).features)


def check_finite(spark: SparkSession, root: str) -> DataFrame:
    return datasets.check_finite(Tables(spark, root).features_split)


class EmptySplitError(ValueError):
    """Raised when a split has no rows; nothing is written."""


def has_split_rows(features_split: DataFrame) -> bool:
    """False if no site is prepared; raises ``EmptySplitError`` if some are but a split has no rows."""
    counts = {r["split"]: r["count"] for r in features_split.filter("split is not null").groupBy("split").count().collect()}
    empty = [s for s in splits.SPLITS if counts.get(s, 0) == 0]
    if counts and empty:
        raise EmptySplitError(f"empty split(s): {', '.join(empty)}")
    return bool(counts)


def write_split_tables(features_split: DataFrame, out: str) -> None:
    """One Parquet table per split, rows sorted by site and time, columns in table order."""
    cols = ["site_id", *feature_columns()]
    for s in splits.SPLITS:
        part = features_split.filter(F.col("split") == s).select(*cols)
        part.repartitionByRange("site_id", "period_end").sortWithinPartitions("site_id", "period_end").write.mode("overwrite").parquet(os.path.join(out, s))


def write_feature_splits(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the feature table as one table per split and return the rows written.

    Without any prepared site nothing is written and no rows return. A split
    that is empty although sites are prepared raises before anything is written.
    """
    t = Tables(spark, root)
    out = out or new_output_dir(spark, "feature-splits")
    fs = t.features_split
    if not has_split_rows(fs):
        return fs.limit(0).select("site_id", "split", *feature_columns())
    write_split_tables(fs, out)
    parts = [spark.read.parquet(os.path.join(out, s)).withColumn("split", F.lit(s)) for s in splits.SPLITS]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.select("site_id", "split", *feature_columns())
