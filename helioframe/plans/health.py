"""Fleet report: data quality, serving outcomes and the current model per site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.operators import quality, registry, serving
from helioframe.plans.context import Tables


def site_health(spark: SparkSession, root: str) -> DataFrame:
    """One row per site: validation outcome, clean-series size and end, serving ok ratio and production model."""
    t = Tables(spark, root)
    report = quality.validation_report(t.readings, t.clean)
    ok = report.groupBy("site_id").agg(F.first("site_ok").alias("site_ok"))
    ext = quality.series_extent(t.clean).select("site_id", "n_rows", F.col("last_ts"))
    calls = serving.scoring_summary(t.calls).select("site_id", "ok_ratio")
    prod = registry.resolve_model(t.table("model_versions"), t.table("runs"), ("Production",)).select(
        "model_name", F.col("version").alias("production_version"), "model_type"
    )
    s = t.sites.select("site_id").withColumn("model_name", registry.model_name(F.col("site_id")))
    j = s.join(ok, "site_id", "left").join(ext, "site_id", "left").join(calls, "site_id", "left").join(prod, "model_name", "left")
    return j.select("site_id", "site_ok", "n_rows", "last_ts", "ok_ratio", "production_version", "model_type")
