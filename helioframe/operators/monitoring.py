"""Monitoring of a served model over the replay split: truth, residuals,
rolling error and skill, drift (population stability index) and the alert
rules built on them.

The replay split is at most six months per site, so every window here is
partitioned by site (and cell or feature) over a bounded number of rows,
however long a site's history is.  Truth is fetched with an equi-join on
``(site_id, valid_ts)``; clear sky at a valid time is computed from time and
place, never taken from a later row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from helioframe.config import CLEAR_SKY, HORIZONS, STEP_SECONDS, TARGETS, FeatureConfig, MonitorConfig
from helioframe.functions.clearsky import with_clear_sky
from helioframe.functions.timecols import add_seconds, clip
from helioframe.operators.features import site_params

DEFAULT = MonitorConfig()
FEATURES = FeatureConfig()

# Upper bounds of the prediction histogram, W/m².
PREDICTION_BOUNDS = (0.0, 25.0, 50.0, 100.0, 200.0, 400.0, 600.0, 800.0, 1000.0, 1200.0, math.inf)


def _cells() -> Column:
    return F.array(*[F.struct(F.lit(y).alias("target"), F.lit(h).alias("horizon")) for y in TARGETS for h in HORIZONS])


def forecast_frame(origin_rows: DataFrame, sites: DataFrame) -> DataFrame:
    """Per origin and horizon: the origin's own values and clear sky, and the clear sky at ``valid_ts = origin + h``.

    ``origin_rows`` holds feature rows ``(site_id, period_end, ghi, dni, dhi,
    cs_ghi, cs_dni, cs_dhi)`` at the origins.
    """
    o = origin_rows.select(
        "site_id", F.col("period_end").alias("origin"),
        *[F.col(y).alias(f"_y_{y}") for y in TARGETS], *[F.col(CLEAR_SKY[y]).alias(f"_cs_{y}") for y in TARGETS],
    )
    o = o.select("*", F.explode(F.array(*[F.lit(h) for h in HORIZONS])).alias("horizon"))
    o = o.withColumn("valid_ts", add_seconds(F.col("origin"), F.col("horizon") * STEP_SECONDS))
    j = o.join(site_params(sites, FEATURES), "site_id")
    j = with_clear_sky(j, F.col("valid_ts"), "_at_")
    return j.select(*o.columns, *[F.col(f"_at_{CLEAR_SKY[y]}").alias(f"_csh_{y}") for y in TARGETS])


def truth_frame(origin_rows: DataFrame, clean_replay: DataFrame, sites: DataFrame) -> DataFrame:
    """The forecast frame with the truth row at each valid time; horizons without a clean row there are left out."""
    truth = clean_replay.select("site_id", F.col("period_end").alias("valid_ts"), *[F.col(y).alias(f"_t_{y}") for y in TARGETS])
    return forecast_frame(origin_rows, sites).join(truth, ["site_id", "valid_ts"])


def forecasts(frame: DataFrame, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """Production-style and baseline forecasts ``pred`` and ``base`` per target, known at the origin whatever follows."""
    t = _by_target(frame.select("*", *[F.lit(None).cast("double").alias(f"_t_{y}") for y in TARGETS]))
    pred, base = _scores(cfg)
    return t.select("site_id", "origin", "target", "horizon", "valid_ts", pred.alias("pred"), base.alias("base"))


def _by_target(frame: DataFrame) -> DataFrame:
    items = F.array(
        *[
            F.struct(
                F.lit(y).alias("target"),
                F.col(f"_y_{y}").alias("y"),
                F.col(f"_cs_{y}").alias("cs"),
                F.col(f"_t_{y}").alias("truth"),
                F.col(f"_csh_{y}").alias("cs_h"),
            )
            for y in TARGETS
        ]
    )
    return frame.select("site_id", "origin", F.col("horizon").cast("int").alias("horizon"), "valid_ts", F.inline(items))


def truth_join(frame: DataFrame) -> DataFrame:
    """Observed value and clear sky at each origin's valid times, per target and horizon."""
    t = _by_target(frame)
    return t.select("site_id", "origin", "target", "horizon", "valid_ts", "truth", F.col("cs_h").alias("cs_truth"))


def _scores(cfg: MonitorConfig) -> tuple[Column, Column]:
    y, cs, cs_h = F.col("y"), F.col("cs"), F.col("cs_h")
    pred = F.when(y.isNull(), F.lit(None).cast("double")).when(
        cs > cfg.scoring_cs_threshold, clip(y / cs, FEATURES.clip_min, FEATURES.clip_max) * cs_h
    ).otherwise(F.lit(0.0))
    return pred, F.when(y.isNull(), F.lit(None).cast("double")).when(cs > FEATURES.cs_threshold, y / cs * cs_h).otherwise(F.lit(0.0))


def replay_residuals(frame: DataFrame, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """Residuals of the production persistence score and of the unclipped baseline.

    The production score clips the clearness index and uses the 1e-6 clear-sky
    threshold; the baseline does not clip and uses 1e-3.
    """
    t = _by_target(frame)
    truth = F.col("truth")
    pred, base = _scores(cfg)
    res = pred - truth
    return t.select(
        "site_id", "origin", "target", "horizon",
        pred.alias("pred"), truth.alias("truth"), res.alias("residual"), F.abs(res).alias("abs_residual"), (base - truth).alias("base_residual"),
    )


def rolling_error(residuals: DataFrame, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """Rolling MAE, RMSE and skill over each cell's last ``window`` residual pairs, current one included."""
    r = residuals.filter(F.col("residual").isNotNull() & F.col("base_residual").isNotNull())
    w = Window.partitionBy("site_id", "target", "horizon").orderBy("origin").rowsBetween(-(cfg.window - 1), 0)
    e, b = F.col("residual"), F.col("base_residual")
    n = F.count(F.lit(1)).over(w)
    x = r.select(
        "site_id", "origin", "target", "horizon", n.cast("int").alias("n"),
        F.avg(F.abs(e)).over(w).alias("_mae"), F.sqrt(F.avg(e * e).over(w)).alias("_rmse"), F.sqrt(F.avg(b * b).over(w)).alias("_brmse"),
    )
    enough = F.col("n") >= cfg.min_error_samples
    skill = F.when(enough & (F.col("_brmse") != 0), 1 - F.col("_rmse") / F.col("_brmse"))
    return x.select(
        "site_id", "origin", "target", "horizon", "n",
        F.when(enough, F.col("_mae")).alias("mae"), F.when(enough, F.col("_rmse")).alias("rmse"),
        F.when(enough, F.col("_brmse")).alias("base_rmse"), skill.alias("skill"),
    )


def window_fill(rolling: DataFrame, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """Mean fill of the six cells' windows per site and origin (a cell with no row yet counts 0)."""
    names = [f"_n_{y}_{h}" for y in TARGETS for h in HORIZONS]
    per = rolling.groupBy("site_id", "origin").agg(
        *[F.max(F.when((F.col("target") == y) & (F.col("horizon") == h), F.col("n"))).alias(f"_n_{y}_{h}") for y in TARGETS for h in HORIZONS]
    )
    w = Window.partitionBy("site_id").orderBy("origin").rowsBetween(Window.unboundedPreceding, 0)
    total = sum((F.coalesce(F.last(c, ignorenulls=True).over(w), F.lit(0)) for c in names), F.lit(0))
    return per.select("site_id", "origin", (total / float(cfg.window * len(names))).alias("fill"))


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != math.inf)


def feature_values(rows: DataFrame, features: tuple[str, ...], time_col: str = "period_end") -> DataFrame:
    """Long ``(site_id, time_col, feature, value)`` rows of the drift features."""
    items = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    return rows.select("site_id", time_col, F.inline(items))


def psi_reference(train_rows: DataFrame, sites_ok: DataFrame, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """Reference bin edges and shares per site and drift feature, from finite train values.

    Edges are the ``psi_bins + 1`` exact quantiles, repeats removed, outer edges opened
    to infinity.  Fewer than three distinct edges give two bins split at the
    minimum; no finite value gives edges -1, 0, 1 with equal shares.
    """
    qs = [i / cfg.psi_bins for i in range(cfg.psi_bins + 1)]
    v = feature_values(train_rows, cfg.features).filter(_finite(F.col("value")))
    quant = F.percentile(F.col("value"), F.array(*[F.lit(q) for q in qs]))
    stats = v.groupBy("site_id", "feature").agg(quant.alias("_q"), F.min("value").alias("_min"))
    grid = sites_ok.select("site_id", F.explode(F.array(*[F.lit(f) for f in cfg.features])).alias("feature"))
    s = grid.join(stats, ["site_id", "feature"], "left")
    d = F.array_distinct(F.col("_q"))
    n = F.size(d)
    inf = F.lit(math.inf)
    opened = F.concat(F.array(-inf), F.slice(d, 2, n - 2), F.array(inf))
    edges = (
        F.when(F.col("_q").isNull(), F.array(F.lit(-1.0), F.lit(0.0), F.lit(1.0)))
        .when(n < 3, F.array(-inf, F.col("_min"), inf))
        .otherwise(opened)
    )
    e = s.select("site_id", "feature", edges.alias("edges"), F.col("_q").isNull().alias("_empty"))
    # Bin counts of the reference values: one aggregation keyed by (site, feature, bin).
    vb = v.join(e.filter(~F.col("_empty")), ["site_id", "feature"]).select("site_id", "feature", bin_index(F.col("value"), F.col("edges")).alias("_bin"))
    counts = vb.groupBy("site_id", "feature", "_bin").count()
    per = counts.groupBy("site_id", "feature").agg(F.map_from_entries(F.collect_list(F.struct("_bin", "count"))).alias("_m"), F.sum("count").alias("_n"))
    j = e.join(per, ["site_id", "feature"], "left")
    nbins = F.size("edges") - 1
    shares = F.when(
        F.col("_empty"), F.array(F.lit(0.5), F.lit(0.5))
    ).otherwise(
        F.transform(F.sequence(F.lit(0), nbins - 1), lambda i: F.coalesce(F.try_element_at(F.col("_m"), i), F.lit(0)) / F.col("_n"))
    )
    return j.select("site_id", "feature", "edges", shares.alias("shares"))


def bin_index(x: Column, edges: Column) -> Column:
    """0-based bin of ``x`` among half-open bins ``[a, b)`` between ``edges``.

    Opened edges (first edge -inf) put every value in some bin.  Closed edges
    (the no-reference case) leave values outside them without a bin, and the
    last bin includes its upper edge.
    """
    n = F.size(edges)
    inner = F.slice(edges, 2, n - 2)
    below = F.size(F.filter(inner, lambda e: e <= x))
    lo, hi = F.try_element_at(edges, F.lit(1)), F.try_element_at(edges, F.lit(-1))
    closed = F.when((x >= lo) & (x <= hi), below)
    return F.when(lo == -math.inf, below).otherwise(closed)


def rolling_psi(origin_rows: DataFrame, reference: DataFrame, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """PSI per site, drift feature and origin over the last ``window`` finite values up to the origin.

    Each value is binned once with the reference edges; a sliding sum per bin
    gives the current counts.  The frame is a range over the running count of
    finite values, so non-finite values take no slot in the window.
    """
    v = feature_values(origin_rows.withColumnRenamed("period_end", "origin"), cfg.features, "origin")
    j = v.join(reference, ["site_id", "feature"])
    fin = _finite(F.col("value"))
    j = j.select("*", fin.alias("_fin"), F.when(fin, bin_index(F.col("value"), F.col("edges"))).alias("_bin"))
    order = Window.partitionBy("site_id", "feature").orderBy("origin")
    j = j.withColumn("_r", F.sum(F.col("_fin").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    frame = Window.partitionBy("site_id", "feature").orderBy("_r").rangeBetween(-(cfg.window - 1), 0)
    k = cfg.psi_bins
    counts = F.array(*[F.sum((F.col("_bin") == i).cast("int")).over(frame) for i in range(k)])
    x = j.select(
        "site_id", "origin", "feature", "shares",
        F.sum(F.col("_fin").cast("int")).over(frame).alias("n"),
        counts.alias("_c"),
    )
    eps = cfg.psi_epsilon
    cur = F.transform(F.slice("_c", 1, F.size("shares")), lambda c: c / F.col("n"))
    pairs = F.arrays_zip(cur.alias("c"), F.col("shares").alias("r"))

    def term(p):
        c = F.when(p["c"] == 0, F.lit(eps)).otherwise(p["c"])
        r = F.when(p["r"] == 0, F.lit(eps)).otherwise(p["r"])
        return (c - r) * F.log(c / r)

    psi = F.aggregate(F.transform(pairs, term), F.lit(0.0), lambda a, b: a + b)
    return x.select("site_id", "origin", "feature", F.col("n").cast("int").alias("n"), F.when(F.col("n") >= max(2, cfg.window // 4), psi).alias("psi"))


def _held(flags: DataFrame, flag: str, cfg: MonitorConfig) -> DataFrame:
    """Rows where ``flag`` holds at the origin and at each of the ``hold_steps`` origins before it."""
    w = Window.partitionBy("site_id").orderBy(F.unix_seconds("origin"))
    cond = F.col(flag)
    for s in range(1, cfg.hold_steps + 1):
        off = s * STEP_SECONDS
        cond = cond & F.coalesce(F.first(flag).over(w.rangeBetween(-off, -off)), F.lit(False))
    return flags.withColumn("_held", cond).filter(F.col("_held")).drop("_held")


def drift_alert(psi: DataFrame, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """Origins where every drift feature has a full window and the largest PSI stays above the threshold."""
    g = psi.groupBy("site_id", "origin").agg(
        F.count(F.lit(1)).alias("_k"),
        F.min("n").alias("_nmin"),
        F.max("psi").alias("max_psi"),
        F.min_by("feature", F.struct((-F.col("psi")).alias("_p"), F.col("feature"))).alias("worst_feature"),
    )
    hot = (F.col("_k") == len(cfg.features)) & (F.col("_nmin") == cfg.window) & (F.col("max_psi") > cfg.psi_threshold)
    g = g.withColumn("_hot", F.coalesce(hot, F.lit(False)))
    return _held(g, "_hot", cfg).select("site_id", "origin", "max_psi", "worst_feature")


def skill_alert(rolling: DataFrame, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """Origins where all six cells have a full window and their mean skill stays below the threshold."""
    full = (F.col("n") == cfg.window) & F.col("skill").isNotNull()
    g = rolling.groupBy("site_id", "origin").agg(
        F.count_if(full).alias("_k"),
        F.avg(F.when(full, F.col("skill"))).alias("mean_skill"),
    )
    low = (F.col("_k") == len(TARGETS) * len(HORIZONS)) & (F.col("mean_skill") < cfg.skill_threshold)
    g = g.withColumn("_low", F.coalesce(low, F.lit(False)))
    return _held(g, "_low", cfg).select("site_id", "origin", "mean_skill")


def prediction_heatmap(residuals: DataFrame, bounds: tuple[float, ...] = PREDICTION_BOUNDS) -> DataFrame:
    """Cumulative counts of 15-minute predictions per target and hour, for every bound."""
    r = residuals.filter((F.col("horizon") == 1) & F.col("pred").isNotNull())
    r = r.withColumn("window_start", F.window("origin", "1 hour").start)
    g = r.groupBy("window_start", "target").agg(*[F.count_if(F.col("pred") <= b).alias(f"_c{i}") for i, b in enumerate(bounds)])
    items = F.array(*[F.struct(F.lit(b).alias("le"), F.col(f"_c{i}").alias("cum_count")) for i, b in enumerate(bounds)])
    return g.select("window_start", "target", F.inline(items))


def firing_episodes(alerts: DataFrame, alertname: str, step_seconds: int = STEP_SECONDS) -> DataFrame:
    """Runs of consecutive firing origins per site: ``(alertname, site_id, starts_at, ends_at, n_origins)``."""
    w = Window.partitionBy("site_id").orderBy("origin")
    prev = F.lag("origin").over(w)
    new = F.coalesce(F.unix_seconds("origin") - F.unix_seconds(prev) > step_seconds, F.lit(True))
    x = alerts.select("site_id", "origin", new.cast("int").alias("_new"))
    x = x.withColumn("_ep", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    g = x.groupBy("site_id", "_ep").agg(F.min("origin").alias("starts_at"), F.max("origin").alias("ends_at"), F.count(F.lit(1)).alias("n_origins"))
    return g.select(F.lit(alertname).alias("alertname"), "site_id", "starts_at", "ends_at", "n_origins")


def alert_notifications(episodes: DataFrame, group_wait_s: int = 30, repeat_s: int = 900, step_seconds: int = STEP_SECONDS) -> DataFrame:
    """Notices a router sends per firing episode: the first after ``group_wait_s``, then one per ``repeat_s`` while it fires.

    An episode fires from its first origin until one step after its last; no
    notice is sent on resolve.
    """
    start = add_seconds(F.col("starts_at"), group_wait_s)
    end = add_seconds(F.col("ends_at"), step_seconds)
    times = F.sequence(start, end, F.expr(f"INTERVAL {repeat_s} SECONDS"))
    x = episodes.select("alertname", "site_id", "starts_at", "ends_at", F.posexplode(times).alias("seq", "notice_at"))
    x = x.filter(F.col("notice_at") < end)
    kind = F.when(F.col("seq") == 0, "first").otherwise("repeat")
    return x.select("alertname", "site_id", "starts_at", "ends_at", "notice_at", kind.alias("kind"))
