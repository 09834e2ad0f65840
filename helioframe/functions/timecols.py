"""UTC calendar terms computed from epoch seconds, independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_seconds(ts: Column) -> Column:
    return F.unix_seconds(ts)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hours(ts: Column) -> Column:
    """UTC hour plus minute/60."""
    sod = F.pmod(F.unix_seconds(ts), F.lit(86400))
    return F.floor(sod / 3600) + F.floor(F.pmod(sod, F.lit(3600)) / 60) / 60.0


def utc_day_of_year(ts: Column) -> Column:
    return F.dayofyear(utc_date(ts))


def utc_year(ts: Column) -> Column:
    return F.year(utc_date(ts))


def utc_month(ts: Column) -> Column:
    return F.month(utc_date(ts))


def add_seconds(ts: Column, seconds: int | Column) -> Column:
    s = seconds if isinstance(seconds, Column) else F.lit(seconds)
    return F.timestamp_micros(F.unix_micros(ts) + s.cast("long") * 1_000_000)


def clip(x: Column, lo: float, hi: float) -> Column:
    """Clip that keeps nulls null (``greatest`` and ``least`` would skip them)."""
    return F.when(x < lo, F.lit(lo)).when(x > hi, F.lit(hi)).otherwise(x)
