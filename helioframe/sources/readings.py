"""Raw readings: time parsing, the clean per-site series and the quarantine.

Raw rows come from monthly CSV exports and later correction files.  A row's
``period_end`` is ISO-8601 text; only the zones ``Z`` and ``+00:00`` are
accepted.  The clean series keeps one row per ``(site_id, period_end)``: the
one from the greatest ``(source_file, line_no)``, so a correction file
replaces what an earlier export said.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from helioframe.config import MEASURES

# Date-time text with an accepted UTC zone, and the same text without a zone.
_ZONED = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|\+00:00)$"
_NAIVE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?$"

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("site_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("period_end", T.StringType()),
        T.StructField("period", T.StringType()),
        *[T.StructField(m, T.DoubleType()) for m in MEASURES],
        T.StructField("cloud_opacity", T.DoubleType()),
    ]
)

CLEAN_COLUMNS = ["site_id", "period_end", "period", *MEASURES]


def parse_utc(text: Column) -> Column:
    """Timestamp of zoned text, else null.  Independent of the session zone."""
    return F.when(text.rlike(_ZONED), _try_cast_ts(text))


def _try_cast_ts(text: Column) -> Column:
    return text.try_cast("timestamp")


def time_status(text: Column) -> Column:
    """'ok' for a zoned date-time, 'naive' for a valid one without zone, 'bad' otherwise (null too)."""
    ok = text.rlike(_ZONED) & _try_cast_ts(text).isNotNull()
    naive = text.rlike(_NAIVE) & _try_cast_ts(F.concat(text, F.lit("Z"))).isNotNull()
    return F.when(ok, "ok").when(naive, "naive").otherwise("bad")


def nan_to_null(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def with_parsed_time(readings: DataFrame) -> DataFrame:
    """Add ``ts`` (parsed time or null) and ``time_status`` to raw readings."""
    return readings.withColumn("time_status", time_status(F.col("period_end"))).withColumn(
        "ts", F.when(F.col("time_status") == "ok", _try_cast_ts(F.col("period_end")))
    )


def parsed_readings(readings: DataFrame) -> DataFrame:
    """Raw rows whose ``period_end`` parses as a zoned time; ``period_end`` becomes a timestamp."""
    p = with_parsed_time(readings).filter(F.col("time_status") == "ok")
    return p.withColumn("period_end", F.col("ts")).drop("ts", "time_status")


def quarantine(readings: DataFrame) -> DataFrame:
    """Raw rows that cannot enter the clean series, with reason 'naive_time' or 'bad_time'."""
    p = with_parsed_time(readings).filter(F.col("time_status") != "ok")
    reason = F.when(F.col("time_status") == "naive", "naive_time").otherwise("bad_time")
    return p.select(*readings.columns, reason.alias("reason"))


def canonical_series(readings: DataFrame) -> DataFrame:
    """The clean series: one row per (site_id, period_end), newest file version wins.

    The winner per key is chosen with ``max_by`` in one aggregation keyed by
    ``(site_id, period_end)``, so a site with a very long history is spread over
    many tasks and partial aggregation runs before the shuffle.
    """
    p = parsed_readings(readings)
    payload = F.struct("period", *MEASURES)
    order = F.struct("source_file", "line_no")
    best = p.groupBy("site_id", "period_end").agg(F.max_by(payload, order).alias("_r"))
    return best.select(
        "site_id",
        "period_end",
        F.col("_r.period").alias("period"),
        *[nan_to_null(F.col(f"_r.{m}")).alias(m) for m in MEASURES],
    )
