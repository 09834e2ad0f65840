"""Jobs on raw readings: the clean series, ingest into monthly storage, validation."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.config import MEASURES
from helioframe.functions.timecols import utc_month, utc_year
from helioframe.operators import quality
from helioframe.plans.context import Tables
from helioframe.session import new_output_dir
from helioframe.sources import csv_exports
from helioframe.sources.readings import quarantine


def canonical_series(spark: SparkSession, root: str) -> DataFrame:
    """The clean per-site series every later job reads."""
    return Tables(spark, root).clean


def monthly_rows(clean: DataFrame, *more: str) -> DataFrame:
    """Measures of clean rows, and ``more`` of their columns, with UTC ``year`` and ``month`` partition columns."""
    return clean.select(
        "site_id", "period_end", *MEASURES, *more,
        utc_year(F.col("period_end")).cast("int").alias("year"),
        utc_month(F.col("period_end")).cast("int").alias("month"),
    )


class EmptyInputError(ValueError):
    """Raised instead of writing an empty table."""


def write_monthly(clean: DataFrame, out: str, *more: str) -> DataFrame:
    """Write ``year=/month=`` Parquet, replacing the whole tree; refuse an empty result."""
    rows = monthly_rows(clean, *more)
    if rows.isEmpty():
        raise EmptyInputError("no clean rows to write")
    (
        rows.repartitionByRange("year", "month", "site_id", "period_end")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("year", "month")
        .parquet(out)
    )
    return rows


def ingest_to(spark: SparkSession, readings: DataFrame, clean: DataFrame, out: str) -> DataFrame:
    """Write clean rows under ``out/clean`` and unparseable raw rows under ``out/quarantine``."""
    write_monthly(clean, os.path.join(out, "clean"))
    quarantine(readings).write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    return spark.read.parquet(os.path.join(out, "clean"))


def ingest_readings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ingest raw readings into month-partitioned storage and return the rows written."""
    t = Tables(spark, root)
    out = out or new_output_dir(spark, "ingest")
    written = ingest_to(spark, t.readings, t.clean, out)
    return written.select("site_id", "period_end", *MEASURES, F.col("year").cast("int"), F.col("month").cast("int"))


def check_time_zone(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_time_zone(Tables(spark, root).readings)


def check_period(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_period(Tables(spark, root).clean)


def check_missing(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_missing(Tables(spark, root).clean)


def check_ranges(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_ranges(Tables(spark, root).clean)


def check_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_duplicates(Tables(spark, root).readings)


def check_order(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_order(Tables(spark, root).readings)


def check_gaps(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_gaps(Tables(spark, root).clean)


def validate_series(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    t = Tables(spark, root)
    return quality.validation_report(t.readings, t.clean, strict=strict)


def check_csv_schema(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Missing columns and values of a wrong type in each CSV export of older history."""
    t = Tables(spark, root)
    return csv_exports.check_csv_schema(t.table("csv_files"), t.table("csv_lines"), strict)


def backfill_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Extend the clean series with CSV exports of older history.

    Writes the extended series by month under ``clean``, files that lack a
    column under ``refused`` and unusable lines with their reason under
    ``quarantine``. Returns the extended series.
    """
    t = Tables(spark, root)
    files, lines = t.table("csv_files"), t.table("csv_lines")
    out = out or new_output_dir(spark, "backfill")
    parsed = csv_exports.parsed_lines(files, lines)
    csv_exports.refused_files(files, lines).write.mode("overwrite").parquet(os.path.join(out, "refused"))
    parsed.filter("reason is not null").select("file_id", "line_id", "line", "reason").write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    extended = csv_exports.extended_series(t.clean, parsed)
    write_monthly(extended, os.path.join(out, "clean"), "period", "from_csv")
    return spark.read.parquet(os.path.join(out, "clean")).select(*extended.columns)
