"""Validation of raw readings and of the clean series.

Each check returns counts per site instead of raising on the first problem, so
one bad site cannot stop a fleet run.  ``validation_report`` combines them in
a fixed rule order and offers a strict mode that raises on the first failure.
All checks are aggregations keyed by site (with partial aggregation), and the
ordered checks use chunked windows, so a long site stays parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helioframe.config import MEASURES, STEP_SECONDS
from helioframe.functions.timecols import utc_date
from helioframe.operators.windows import previous_row
from helioframe.sources.readings import parsed_readings, with_parsed_time

RULES = ("time_zone", "period", "missing", "ranges", "duplicates", "order", "gaps")
RANGE_RULES = ("ghi_negative", "dni_negative", "dhi_negative", "gti_negative", "zenith_range")


class ValidationError(ValueError):
    """Raised by strict validation on the first failed rule."""


def check_time_zone(readings: DataFrame) -> DataFrame:
    p = with_parsed_time(readings)
    bad = F.col("time_status") != "ok"
    first = F.min(F.when(bad, F.struct("source_file", "line_no")))
    return p.groupBy("site_id").agg(
        F.count_if(F.col("time_status") == "naive").alias("n_naive"),
        F.count_if(F.col("time_status") == "bad").alias("n_unparseable"),
        first.alias("_f"),
    ).select("site_id", "n_naive", "n_unparseable", F.col("_f.source_file").alias("first_bad_file"), F.col("_f.line_no").alias("first_bad_line"))


def check_period(clean: DataFrame) -> DataFrame:
    bad = ~F.col("period").eqNullSafe(F.lit("PT15M"))
    g = clean.groupBy("site_id").agg(
        F.count_if(bad).alias("n_bad"),
        F.array_sort(F.collect_set("period")).alias("values"),
        F.count(F.lit(1)).alias("_n"),
    )
    return g.select("site_id", "n_bad", "values", ((F.col("n_bad") == 0) & (F.col("_n") > 0)).alias("ok"))


def _long_form(g: DataFrame, names: list[str], name_col: str, count_col: str, ts_col: str) -> DataFrame:
    items = F.array(*[F.struct(F.lit(n).alias(name_col), F.col(f"_n_{n}").alias(count_col), F.col(f"_t_{n}").alias(ts_col)) for n in names])
    return g.select("site_id", F.inline(items))


def check_missing(clean: DataFrame) -> DataFrame:
    aggs = []
    for m in MEASURES:
        miss = F.col(m).isNull()
        aggs += [F.count_if(miss).alias(f"_n_{m}"), F.min(F.when(miss, F.col("period_end"))).alias(f"_t_{m}")]
    g = clean.groupBy("site_id").agg(*aggs)
    return _long_form(g, list(MEASURES), "column", "n_missing", "first_bad_ts")


def range_conditions() -> dict:
    return {
        "ghi_negative": F.col("ghi") < 0,
        "dni_negative": F.col("dni") < 0,
        "dhi_negative": F.col("dhi") < 0,
        "gti_negative": F.col("gti") < 0,
        "zenith_range": (F.col("zenith") < 0) | (F.col("zenith") > 180),
    }


def check_ranges(clean: DataFrame) -> DataFrame:
    aggs = []
    for rule, cond in range_conditions().items():
        c = F.coalesce(cond, F.lit(False))
        aggs += [F.count_if(c).alias(f"_n_{rule}"), F.min(F.when(c, F.col("period_end"))).alias(f"_t_{rule}")]
    g = clean.groupBy("site_id").agg(*aggs)
    return _long_form(g, list(RANGE_RULES), "rule", "n_bad", "first_bad_ts")


def check_duplicates(readings: DataFrame) -> DataFrame:
    """Repeated timestamps per site, and exact copies of whole rows."""
    p = parsed_readings(readings)
    per_ts = p.groupBy("site_id", "period_end").agg(F.count(F.lit(1)).alias("_c"))
    dup = per_ts.groupBy("site_id").agg(
        F.sum(F.col("_c") - 1).alias("n_duplicate"),
        F.min(F.when(F.col("_c") > 1, F.col("period_end"))).alias("first_dup_ts"),
    )
    raw = with_parsed_time(readings).filter(F.col("time_status") == "ok").select(*readings.columns)
    exact = raw.groupBy(*readings.columns).agg(F.count(F.lit(1)).alias("_c")).groupBy("site_id").agg(F.sum(F.col("_c") - 1).alias("n_exact"))
    return dup.join(exact, "site_id").select("site_id", "n_duplicate", "n_exact", "first_dup_ts")


def check_order(readings: DataFrame) -> DataFrame:
    """Times must rise in file order, (source_file, line_no), per site."""
    p = parsed_readings(readings).select("site_id", "source_file", "line_no", "period_end")
    x = previous_row(p, ["site_id"], "source_file", ["line_no"], ["period_end"])
    bad = F.col("period_end") < F.col("prev_period_end")
    g = x.groupBy("site_id").agg(F.count_if(bad).alias("n_out_of_order"), F.min(F.when(bad, F.struct("source_file", "line_no"))).alias("_f"))
    return g.select("site_id", "n_out_of_order", F.col("_f.source_file").alias("first_bad_file"), F.col("_f.line_no").alias("first_bad_line"))


def check_gaps(clean: DataFrame) -> DataFrame:
    """Steps other than 15 minutes between consecutive clean times."""
    p = clean.select("site_id", "period_end", utc_date(F.col("period_end")).alias("_day"))
    x = previous_row(p, ["site_id"], "_day", ["period_end"], ["period_end"])
    step = F.unix_seconds(F.col("period_end")) - F.unix_seconds(F.col("prev_period_end"))
    x = x.withColumn("_step", step)
    bad = F.col("_step").isNotNull() & (F.col("_step") != STEP_SECONDS)
    missing = F.when(F.col("_step") > STEP_SECONDS, F.floor(F.col("_step") / STEP_SECONDS - 1)).otherwise(0)
    return x.groupBy("site_id").agg(
        F.count_if(bad).alias("n_gaps"),
        F.coalesce(F.sum(missing), F.lit(0)).cast("long").alias("n_missing_rows"),
        F.min(F.when(bad, F.col("prev_period_end"))).alias("first_gap_ts"),
    )


def series_extent(clean: DataFrame) -> DataFrame:
    return clean.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("period_end").alias("first_ts"), F.max("period_end").alias("last_ts")
    )


def validation_report(readings: DataFrame, clean: DataFrame, strict: bool = False) -> DataFrame:
    """One row per site and rule, in rule order, with the site's row count and range."""
    tz = check_time_zone(readings).select("site_id", (F.col("n_naive") + F.col("n_unparseable")).alias("time_zone"))
    per = check_period(clean).select("site_id", F.col("n_bad").alias("period"), F.col("ok").alias("_period_ok"))
    miss = check_missing(clean).groupBy("site_id").agg(F.sum("n_missing").alias("missing"))
    rng = check_ranges(clean).groupBy("site_id").agg(F.sum("n_bad").alias("ranges"))
    dup = check_duplicates(readings).select("site_id", F.col("n_duplicate").alias("duplicates"))
    order = check_order(readings).select("site_id", F.col("n_out_of_order").alias("order"))
    gaps = check_gaps(clean).select("site_id", F.col("n_gaps").alias("gaps"))
    ext = series_extent(clean)
    sites = readings.select("site_id").distinct()
    w = sites
    for t in (tz, per, miss, rng, dup, order, gaps, ext):
        w = w.join(t, "site_id", "left")
    fill = {r: 0 for r in RULES}
    w = w.fillna(fill).fillna({"n_rows": 0}).fillna({"_period_ok": False})
    passed = {r: F.col(r) == 0 for r in RULES}
    passed["period"] = F.col("_period_ok")
    site_ok = F.lit(True)
    for r in RULES:
        site_ok = site_ok & passed[r]
    items = F.array(*[F.struct(F.lit(i).alias("_i"), F.lit(r).alias("rule"), F.col(r).cast("long").alias("n_bad"), passed[r].alias("passed")) for i, r in enumerate(RULES)])
    out = w.select("site_id", F.inline(items), "n_rows", "first_ts", "last_ts", site_ok.alias("site_ok"))
    if strict:
        failed = out.filter(~F.col("passed")).orderBy("_i", "site_id").select("rule", "site_id", "n_bad").limit(1).collect()
        if failed:
            f = failed[0]
            raise ValidationError(f"rule {f['rule']} failed for site {f['site_id']}: {f['n_bad']} bad")
    return out.drop("_i")
