"""Jobs over the run, metric and registry logs, and the jobs that write them."""

from __future__ import annotations

import hashlib
import os
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe import __version__
from helioframe.config import HORIZON_LABELS, REFERENCE_NOW, PromotionConfig
from helioframe.operators import evaluation, registry
from helioframe.plans.context import Tables
from helioframe.session import new_output_dir


def metric_keys(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).metrics


def skill_score(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return registry.skill_score(t.table("runs"), t.metrics)


def worst_cells(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return registry.worst_cells(t.table("runs"), t.metrics)


def best_epoch(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return registry.best_epoch(t.table("runs"), t.metrics)


def training_curves(spark: SparkSession, root: str) -> DataFrame:
    return registry.training_curves(Tables(spark, root).metrics)


def leaderboard(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return registry.leaderboard(t.table("runs"), t.metrics)


def provenance_report(spark: SparkSession, root: str) -> DataFrame:
    return registry.provenance_report(Tables(spark, root).table("runs"))


def latest_baseline(spark: SparkSession, root: str) -> DataFrame:
    return registry.latest_baseline(Tables(spark, root).table("runs"))


def select_candidate(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return registry.select_candidate(t.table("runs"), t.metrics)


def leakage_guard(spark: SparkSession, root: str) -> DataFrame:
    return registry.leakage_guard(Tables(spark, root).table("runs"))


def resolve_model(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return registry.resolve_model(t.table("model_versions"), t.table("runs"))


def promotion_decision(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    d = registry.promotion_decision(t.table("runs"), t.metrics, t.table("model_versions"))
    return d.drop("incumbent_run_id")


def release(runs: DataFrame, metrics: DataFrame, versions: DataFrame, at: datetime, out: str, cfg: PromotionConfig = PromotionConfig()) -> tuple[DataFrame, DataFrame]:
    """Decide promotions and append the promoted versions to the registry log ``out/model_versions``.

    Decisions and the new rows are written first and returned as written, so
    appending to a log that was also read changes neither. Each new production
    version is tagged with its commit, data hash, type, run and skill.
    """
    spark = runs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(out, "releases", str(int(at.timestamp() * 1e6)), name)
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    decisions = stored(registry.promotion_decision(runs, metrics, versions, cfg), "decisions")
    rows = stored(registry.version_transition(decisions, versions, at), "versions")
    skill = decisions.select(F.col("candidate_run_id").alias("run_id"), F.col("candidate_skill").alias("promo_mean_skill"))
    tags = rows.filter("stage = 'Production'").join(runs.select("run_id", "git_commit", "data_hash", "model_type"), "run_id", "left").join(skill, "run_id", "left")
    tags.write.mode("append").parquet(os.path.join(out, "version_tags"))
    rows.write.mode("append").parquet(os.path.join(out, "model_versions"))
    return decisions, rows


def version_transition(spark: SparkSession, root: str, at: datetime = REFERENCE_NOW, out: str | None = None) -> DataFrame:
    """Registry rows that make each promoted run the new production version, appended to the log under ``out``."""
    t = Tables(spark, root)
    _, rows = release(t.table("runs"), t.metrics, t.table("model_versions"), at, out or new_output_dir(spark, "registry"))
    return rows


def release_models(spark: SparkSession, root: str, at: datetime = REFERENCE_NOW, out: str | None = None) -> DataFrame:
    """Make each site's promoted run its production model and show what every site serves afterwards.

    ``out`` holds the registry log that grows with each release; a new one
    starts as a copy of ``model_versions``. ``at`` must be later than its rows.
    A second release without new runs promotes nothing.
    """
    t = Tables(spark, root)
    runs = t.table("runs")
    if out is None:
        out = new_output_dir(spark, "registry")
        t.table("model_versions").write.parquet(os.path.join(out, "model_versions"))
    log = os.path.join(out, "model_versions")
    decisions, rows = release(runs, t.metrics, spark.read.parquet(log), at, out)
    now = registry.resolve_model(spark.read.parquet(log), runs, ("Production",)).drop("stage")
    archived = rows.filter("stage = 'Archived'").select("model_name", F.col("version").alias("archived_version"))
    sites = runs.select("site_id").distinct().join(decisions.select("site_id", "decision"), "site_id", "left")
    named = sites.withColumn("model_name", registry.model_name(F.col("site_id")))
    return named.join(now, "model_name", "left").join(archived, "model_name", "left").select(
        "site_id", "decision", "version", "run_id", "model_type", "git_commit", "data_hash", "archived_version"
    )


def served_versions(spark: SparkSession, root: str) -> DataFrame:
    """Which model versions answered each site's calls, and whether they were in production at that time."""
    t = Tables(spark, root)
    return registry.served_versions(t.calls, t.table("model_versions"))


def staging_pick(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return registry.staging_pick(t.table("runs"), t.metrics)


def registry_audit(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return registry.registry_audit(t.table("model_versions"), t.table("runs"))


def code_version() -> str:
    """A 40-hex identifier of the library version, used as the commit of runs logged without one."""
    return hashlib.sha1(f"helioframe {__version__}".encode()).hexdigest()


class MissingProvenanceError(ValueError):
    """A run cannot be logged without its code and data versions."""


def run_rows(t: Tables, model_type: str, git_commit: str, data_hash: DataFrame | str) -> DataFrame:
    """One runs row per site whose splits are ok, with its train and promotion windows."""
    if not git_commit or data_hash is None or (isinstance(data_hash, str) and not data_hash):
        raise MissingProvenanceError("git_commit and data_hash are both required")
    fs = t.features_split
    w = fs.groupBy("site_id").agg(
        F.min(F.when(F.col("split") == "train", F.col("period_end"))).alias("train_window_start"),
        F.max(F.when(F.col("split") == "train", F.col("period_end"))).alias("train_window_end"),
        F.min(F.when(F.col("split") == "promo", F.col("period_end"))).alias("promo_window_start"),
        F.max(F.when(F.col("split") == "promo", F.col("period_end"))).alias("promo_window_end"),
    )
    if isinstance(data_hash, DataFrame):
        w = w.join(data_hash.select("site_id", F.col("fingerprint").alias("data_hash")), "site_id")
    else:
        w = w.withColumn("data_hash", F.lit(data_hash))
    return w.select(
        "site_id", F.lit(model_type).alias("model_type"), F.lit(git_commit).alias("git_commit"), "data_hash",
        "train_window_start", "train_window_end", "promo_window_start", "promo_window_end", F.lit("FINISHED").alias("status"),
    )


FINGERPRINT = "fingerprint"


def new_run_ids(sites: DataFrame) -> DataFrame:
    """A run id per site that no other run has."""
    return sites.select("site_id", F.md5(F.concat_ws("|", F.col("site_id").cast("string"), F.lit(uuid.uuid4().hex))).alias("run_id"))


def full_runs(rows: DataFrame) -> DataFrame:
    """Rows with a ``run_id`` in the columns of the ``runs`` table."""
    now = F.current_timestamp()
    return rows.select(
        "run_id", "site_id", F.lit("training").alias("experiment"), F.col("model_type").alias("run_name"), "model_type", "status",
        now.alias("start_time"), now.alias("end_time"), "git_commit", "data_hash",
        "train_window_start", "train_window_end", "promo_window_start", "promo_window_end",
    )


def baseline_metric_rows(t: Tables) -> DataFrame:
    """Metric rows of a persistence run per site with ok folds: fold, mean and promotion errors and skills."""
    lab = F.when(F.col("horizon") == 1, HORIZON_LABELS[1]).otherwise(HORIZON_LABELS[4])
    bt = t.backtest
    fold_rows = bt.select(
        "site_id", F.inline(F.array(
            F.struct(F.concat(F.lit("fold"), F.col("fold").cast("string"), F.lit(".mae."), F.col("target"), F.lit("."), lab).alias("metric_key"), F.col("mae").alias("value")),
            F.struct(F.concat(F.lit("fold"), F.col("fold").cast("string"), F.lit(".rmse."), F.col("target"), F.lit("."), lab).alias("metric_key"), F.col("rmse").alias("value")),
        ))
    )
    cv = evaluation.cv_summary(bt)
    mean_rows = cv.select(
        "site_id", F.inline(F.array(
            F.struct(F.concat(F.lit("mean.mae."), F.col("target"), F.lit("."), lab).alias("metric_key"), F.col("mean_mae").alias("value")),
            F.struct(F.concat(F.lit("mean.rmse."), F.col("target"), F.lit("."), lab).alias("metric_key"), F.col("mean_rmse").alias("value")),
        ))
    )
    promo = t.pframe_split.filter(F.col("split") == "promo")
    ho = evaluation.holdout_score(evaluation.persistence_forecast(promo, cfg=t.fcfg))
    promo_rows = ho.select(
        "site_id", F.inline(F.array(
            *[F.struct(F.concat(F.lit(f"promo.{m}."), F.col("target"), F.lit("."), lab).alias("metric_key"), F.col(c).alias("value")) for m, c in (("rmse", "rmse"), ("mae", "mae"), ("skill", "skill"))]
        ))
    )
    ok = t.folds.filter(F.col("status") == "ok").select("site_id").distinct()
    mean_skill = ok.select("site_id", F.lit("promo.mean_skill").alias("metric_key"), F.lit(0.0).alias("value"))
    rows = fold_rows.unionByName(mean_rows).unionByName(promo_rows.join(ok, "site_id")).unionByName(mean_skill)
    return rows.join(ok, "site_id")
