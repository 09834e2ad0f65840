"""Serving analytics: scoring requests scored with the persistence rule, and
metrics of the scoring-call log (histograms, quantiles, rates, summaries).

The call log may deliver a record twice; every metric counts a ``call_id``
once.  Duplicates are removed by one aggregation keyed by ``call_id`` (with
partial aggregation before the shuffle), after which all metrics are plain
grouped aggregations, so a site that receives a large share of the calls is
combined map-side instead of landing in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helioframe.config import CLEAR_SKY, HORIZON_LABELS, HORIZONS, TARGETS, FeatureConfig, MonitorConfig
from helioframe.functions.timecols import clip
from helioframe.sources.requests import validate_requests

# Latency histogram upper bounds in seconds.
LATENCY_BOUNDS = (0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0, math.inf)

FEATURES = FeatureConfig()
MONITOR = MonitorConfig()


def unique_calls(log: DataFrame) -> DataFrame:
    """One row per ``call_id`` (repeated records are identical copies)."""
    return log.dropDuplicates(["call_id"])


def value_histograms(calls: DataFrame, bounds: tuple[float, ...] = LATENCY_BOUNDS) -> DataFrame:
    """Cumulative latency counts per site and bound, with the site's sum and count."""
    sec = F.col("latency_ms") / 1000.0
    g = calls.groupBy("site_id").agg(
        *[F.count_if(sec <= b).alias(f"_c{i}") for i, b in enumerate(bounds)],
        F.sum(sec).alias("sum_seconds"),
        F.count(F.lit(1)).alias("count"),
    )
    items = F.array(*[F.struct(F.lit(b).alias("le"), F.col(f"_c{i}").alias("cum_count")) for i, b in enumerate(bounds)])
    return g.select("site_id", F.inline(items), "sum_seconds", "count")


def histogram_quantiles(calls: DataFrame, qs: tuple[float, ...] = (0.5, 0.95), bounds: tuple[float, ...] = LATENCY_BOUNDS, window: str = "5 minutes") -> DataFrame:
    """Latency quantiles per tumbling window, interpolated linearly inside histogram buckets.

    The bucket is the first whose cumulative count reaches ``q * count``; its
    lower bound is the previous bound (0 for the first).  A quantile in the
    ``+inf`` bucket is reported as the largest finite bound.
    """
    sec = F.col("latency_ms") / 1000.0
    w = calls.withColumn("window_start", F.window("logged_at", window).start)
    g = w.groupBy("window_start").agg(*[F.count_if(sec <= b).alias(f"_c{i}") for i, b in enumerate(bounds)])
    cum = F.array(*[F.col(f"_c{i}").cast("double") for i in range(len(bounds))])
    les = F.array(*[F.lit(b) for b in bounds])
    lows = F.array(F.lit(0.0), *[F.lit(b) for b in bounds[:-1]])
    largest_finite = max(b for b in bounds if b != math.inf)
    x = g.select("window_start", cum.alias("_cum"), F.col(f"_c{len(bounds) - 1}").alias("count"), F.explode(F.array(*[F.lit(q) for q in qs])).alias("q"))
    x = x.filter(F.col("count") > 0)
    rank = F.col("q") * F.col("count")
    idx = F.array_position(F.transform("_cum", lambda c: c >= rank), True)
    x = x.select("window_start", "q", "count", "_cum", rank.alias("_rank"), idx.alias("_b"))
    hi = F.try_element_at(les, F.col("_b").cast("int"))
    lo = F.try_element_at(lows, F.col("_b").cast("int"))
    c_hi = F.try_element_at("_cum", F.col("_b").cast("int"))
    c_lo = F.when(F.col("_b") > 1, F.try_element_at("_cum", (F.col("_b") - 1).cast("int"))).otherwise(F.lit(0.0))
    inside = F.when(c_hi - c_lo > 0, (F.col("_rank") - c_lo) / (c_hi - c_lo)).otherwise(F.lit(0.0))
    value = F.when(hi == math.inf, F.lit(largest_finite)).otherwise(lo + (hi - lo) * inside)
    return x.select("window_start", "q", value.alias("latency_seconds"), "count")


def event_rates(calls: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Calls per second by status and failure reason in tumbling windows."""
    w = calls.withColumn("window_start", F.window("logged_at", f"{window_seconds} seconds").start)
    g = w.groupBy("window_start", "status", "failure_reason").count()
    return g.select("window_start", "status", "failure_reason", "count", (F.col("count") / float(window_seconds)).alias("rate"))


def scoring_summary(calls: DataFrame) -> DataFrame:
    """Per-site outcome counts, ok ratio, latest scored origin and the model serving the latest ok call."""
    ok = F.col("status") == "ok"
    newest = F.max_by(F.when(ok, F.struct("model_version", "model_type")), F.when(ok, F.struct("logged_at", "call_id")))
    g = calls.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count_if(ok).alias("n_ok"),
        F.count_if(F.col("status") == "unprocessable").alias("n_unprocessable"),
        F.count_if(F.col("status") == "bad_request").alias("n_bad_request"),
        F.count_if(F.col("status") == "error").alias("n_error"),
        F.max(F.when(ok, F.col("origin_ts"))).alias("latest_origin"),
        newest.alias("_m"),
    )
    return g.select(
        "site_id", "n_calls", "n_ok", "n_unprocessable", "n_bad_request", "n_error",
        (F.col("n_ok") / F.col("n_calls")).alias("ok_ratio"), "latest_origin",
        F.col("_m.model_version").cast("int").alias("model_version"), F.col("_m.model_type").alias("model_type"),
    )


def persistence_keys() -> list[str]:
    """The nine feature keys the persistence scorer reads."""
    keys = []
    for y in TARGETS:
        keys += [y, CLEAR_SKY[y]] + [f"cs_{y}_h{HORIZON_LABELS[h]}" for h in HORIZONS]
    return keys


def persistence_score(validated: DataFrame, cfg: MonitorConfig = MONITOR) -> DataFrame:
    """Six persistence forecasts per accepted single-form request, from its own feature map.

    ``k = y / cs`` when ``cs`` exceeds the scoring threshold, else 0, clipped;
    the forecast is ``k`` times the clear sky at the horizon.  A request
    without all nine keys the rule reads gets no rows.
    """
    ok = validated.filter(F.col("accepted") & (F.col("form") == "single"))
    f = F.col("fmap")
    have = F.forall(F.array(*[F.lit(k) for k in persistence_keys()]), lambda k: F.map_contains_key(f, k))
    ok = ok.filter(have)
    cells = []
    for y in TARGETS:
        cs = F.try_element_at(f, F.lit(CLEAR_SKY[y]))
        k = clip(F.when(cs > cfg.scoring_cs_threshold, F.try_element_at(f, F.lit(y)) / cs).otherwise(F.lit(0.0)), FEATURES.clip_min, FEATURES.clip_max)
        for h in HORIZONS:
            pred = k * F.try_element_at(f, F.lit(f"cs_{y}_h{HORIZON_LABELS[h]}"))
            cells.append(F.struct(F.lit(y).alias("target"), F.lit(h).alias("horizon"), pred.alias("y_pred")))
    return ok.select("request_id", "site_id", "origin", F.inline(F.array(*cells)))


def feature_means(validated: DataFrame, features: tuple[str, ...] = MONITOR.features, window: str = "5 minutes") -> DataFrame:
    """Mean and count of tracked input features in accepted single-form requests per tumbling window."""
    ok = validated.filter(F.col("accepted") & (F.col("form") == "single"))
    ok = ok.withColumn("window_start", F.window("received_at", window).start)
    items = F.array(*[F.struct(F.lit(c).alias("feature"), F.try_element_at(F.col("fmap"), F.lit(c)).alias("value")) for c in features])
    long = ok.select("window_start", F.inline(items)).filter(F.col("value").isNotNull())
    return long.groupBy("window_start", "feature").agg(F.avg("value").alias("mean"), F.count(F.lit(1)).alias("count"))


def validated_requests(requests: DataFrame) -> DataFrame:
    """Requests with their parse results and reject reason (see ``sources.requests``)."""
    return validate_requests(requests)
