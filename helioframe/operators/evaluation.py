"""Smart persistence and its evaluation: error metrics, backtests over folds,
holdout scores, sanity checks and fleet rankings.

Forecasts are in long form ``(site_id, period_end, target, horizon, y_true,
y_pred)`` so the six cells share one plan; every metric is an aggregation
with partial (map-side) combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helioframe.config import CLEAR_SKY, HORIZONS, TARGETS, FeatureConfig, FoldConfig
from helioframe.functions.timecols import utc_date
from helioframe.operators.splits import val_fold_of
from helioframe.operators.windows import row_chunked, with_positions

DEFAULT = FeatureConfig()


def forecast_cells(pframe: DataFrame, cfg: FeatureConfig = DEFAULT) -> list:
    """``struct(target, horizon, y_true, y_pred)`` for the six cells of a persistence frame row."""
    cells = []
    for y in TARGETS:
        cs = F.col(CLEAR_SKY[y])
        cs_now = F.when(cs > cfg.cs_threshold, cs).otherwise(F.lit(0.0))
        for h in HORIZONS:
            cells.append(
                F.struct(
                    F.lit(y).alias("target"),
                    F.lit(h).alias("horizon"),
                    F.col(y).alias("y_true"),
                    (F.col(f"_kp_{y}_{h}") * cs_now).alias("y_pred"),
                )
            )
    return cells


def persistence_forecast(pframe: DataFrame, keep: tuple[str, ...] = (), cfg: FeatureConfig = DEFAULT) -> DataFrame:
    """Long-form smart-persistence forecasts: ``k(t - h) * cs(t)``, 0 where ``cs(t)`` is below threshold."""
    return pframe.select("site_id", "period_end", *keep, F.inline(F.array(*forecast_cells(pframe, cfg))))


def _error_aggs() -> list:
    both = F.col("y_true").isNotNull() & F.col("y_pred").isNotNull()
    e = F.when(both, F.col("y_pred") - F.col("y_true"))
    return [
        F.count(e).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
    ]


def error_metrics(forecast: DataFrame, keys: tuple[str, ...] = ("site_id", "target", "horizon")) -> DataFrame:
    """MAE, RMSE and count over rows with both sides present; empty cells are left out."""
    return forecast.groupBy(*keys).agg(*_error_aggs()).filter(F.col("n") > 0)


def backtest(train_forecast: DataFrame, cfg: FoldConfig = FoldConfig()) -> DataFrame:
    """Error per site, fold and cell over each validation block.

    ``train_forecast`` holds long-form forecasts of train-split rows with
    ``pos`` and ``n_train_rows`` (see ``operators.splits.train_positions``).
    """
    f = train_forecast.withColumn("fold", val_fold_of("pos", "n_train_rows", cfg)).filter(F.col("fold").isNotNull())
    g = f.groupBy("site_id", "fold", "target", "horizon").agg(*_error_aggs(), F.count_if(F.col("y_pred").isNull()).alias("n_missing"))
    return g.select("site_id", "fold", "target", "horizon", "n", "n_missing", "mae", "rmse")


def cv_summary(bt: DataFrame) -> DataFrame:
    """Plain mean of fold metrics per cell; persistence against itself has skill 0."""
    return bt.groupBy("site_id", "target", "horizon").agg(
        F.count(F.lit(1)).cast("int").alias("n_folds"),
        F.avg("mae").alias("mean_mae"),
        F.avg("rmse").alias("mean_rmse"),
        F.lit(0.0).alias("mean_skill"),
    )


def holdout_score(promo_forecast: DataFrame) -> DataFrame:
    """Error per cell on the promotion split; persistence skill is 0 by definition."""
    m = error_metrics(promo_forecast)
    return m.select("site_id", "target", "horizon", "n", "mae", "rmse", F.lit(0.0).alias("skill"), F.lit(0.0).alias("mean_skill"))


def baseline_checks(summary: DataFrame, bt: DataFrame) -> DataFrame:
    """Per site and target: 1 h error must exceed 15 min error, and no forecast may be missing."""
    r = summary.groupBy("site_id", "target").agg(
        F.max(F.when(F.col("horizon") == 1, F.col("mean_rmse"))).alias("rmse_15min"),
        F.max(F.when(F.col("horizon") == 4, F.col("mean_rmse"))).alias("rmse_1h"),
    )
    miss = bt.groupBy("site_id", "target").agg(F.sum("n_missing").alias("n_missing"))
    j = r.join(miss, ["site_id", "target"], "left").fillna({"n_missing": 0})
    horizon_ok = F.coalesce(F.col("rmse_1h") > F.col("rmse_15min"), F.lit(False))
    complete = F.col("n_missing") == 0
    return j.select(
        "site_id", "target", "rmse_15min", "rmse_1h", horizon_ok.alias("horizon_ok"),
        F.col("n_missing").cast("long").alias("n_missing"), complete.alias("complete_ok"), (horizon_ok & complete).alias("passed"),
    )


def stable_clear_window(
    train_rows: DataFrame,
    sites_ok: DataFrame,
    size: int = 8,
    max_zenith: float = 60.0,
    min_mean_ghi: float = 500.0,
    max_cv: float = 0.03,
    max_rel_rmse: float = 0.05,
    chunk_rows: int = 4096,
) -> DataFrame:
    """Earliest window of ``size`` consecutive train rows under a stable clear sky, with its persistence accuracy.

    ``train_rows`` holds a site's train-split rows with ``pos``, ``ghi``,
    ``zenith`` and ``ghi_pred`` (the 15-minute ghi persistence forecast).
    Windows count rows, so they are computed in row chunks with a halo of
    ``size - 1`` rows.
    """
    x = row_chunked(train_rows, "pos", size - 1, chunk_rows)
    w = Window.partitionBy("site_id", "_chunk").orderBy("pos").rowsBetween(-(size - 1), 0)
    err = F.col("ghi_pred") - F.col("ghi")
    x = x.select(
        "site_id", "_halo",
        F.count(F.lit(1)).over(w).alias("_n"),
        F.count("ghi_pred").over(w).alias("_np"),
        F.max("zenith").over(w).alias("_zmax"),
        F.avg("ghi").over(w).alias("mean_ghi"),
        F.stddev_pop("ghi").over(w).alias("_sd"),
        F.avg(err * err).over(w).alias("_mse"),
        F.min("period_end").over(w).alias("window_start"),
        F.col("period_end").alias("window_end"),
    ).filter(~F.col("_halo"))
    q = (F.col("_n") == size) & (F.col("_np") == size) & (F.col("_zmax") < max_zenith) & (F.col("mean_ghi") > min_mean_ghi) & (F.col("_sd") / F.col("mean_ghi") < max_cv)
    best = x.filter(q).groupBy("site_id").agg(
        F.min(F.struct("window_start", "window_end", "mean_ghi", (F.sqrt("_mse") / F.col("mean_ghi")).alias("rel_rmse"))).alias("_b")
    )
    j = sites_ok.select("site_id").join(best, "site_id", "left")
    status = F.when(F.col("_b").isNull(), "no_window").when(F.col("_b.rel_rmse") <= max_rel_rmse, "ok").otherwise("too_inaccurate")
    return j.select("site_id", "_b.window_start", "_b.window_end", "_b.mean_ghi", "_b.rel_rmse", status.alias("status"))


def worst_sites(metrics: DataFrame, k: int = 5) -> DataFrame:
    """Per cell, the ``k`` sites with the largest RMSE (rank 1 largest, ties to the smaller site)."""
    w = Window.partitionBy("target", "horizon").orderBy(F.col("rmse").desc(), F.col("site_id").asc())
    r = metrics.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return r.select("target", "horizon", F.col("rank").cast("int").alias("rank"), "site_id", "n", "mae", "rmse")


def with_train_positions(labelled: DataFrame) -> DataFrame:
    """Train-split rows numbered 0.. by time per site, with the site's train row count."""
    tr = labelled.filter(F.col("split") == "train")
    p = with_positions(tr, ["site_id"], ["period_end"], utc_date(F.col("period_end")))
    n = tr.groupBy("site_id").agg(F.count(F.lit(1)).alias("n_train_rows"))
    return p.join(n, "site_id")
