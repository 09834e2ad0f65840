"""Leak-free features of the clean series: clear sky, clearness index, night
flag, calendar terms, lags and trailing means.

All lags and means look strictly backwards in time, so a row's features never
depend on later rows.  They are computed over time offsets (``t - k * 15 min``)
in weekly chunks per site (see ``operators.windows``), which keeps one
long-lived site from becoming one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helioframe.config import (
    CLEAR_SKY,
    HORIZONS,
    LAG_STEPS,
    LAGGED,
    MEASURES,
    ROLL_STEPS,
    STEP_SECONDS,
    TARGETS,
    FeatureConfig,
    feature_columns,
)
from helioframe.functions.clearsky import with_clear_sky
from helioframe.functions.timecols import clip, utc_day_of_year, utc_hours
from helioframe.operators.windows import time_windows

DEFAULT = FeatureConfig()


def site_params(sites: DataFrame, cfg: FeatureConfig = DEFAULT) -> DataFrame:
    """Site location columns used by the clear-sky model; missing turbidity becomes the default."""
    tl = F.col("linke_turbidity")
    return sites.select(
        "site_id",
        "latitude",
        "longitude",
        "altitude_m",
        F.when(tl.isNull() | F.isnan(tl), F.lit(cfg.default_turbidity)).otherwise(tl).alias("_tl"),
    )


def clear_sky_at(df: DataFrame, sites: DataFrame, ts_col: str = "period_end", cfg: FeatureConfig = DEFAULT) -> DataFrame:
    """Add ``cz, cs_ghi, cs_dni, cs_dhi`` at ``ts_col``; rows of unknown sites are dropped."""
    j = df.join(site_params(sites, cfg), "site_id")
    return with_clear_sky(j, F.col(ts_col)).select(*df.columns, "cz", *CLEAR_SKY.values())


def clearness(y: str, cs: str, cfg: FeatureConfig = DEFAULT):
    """``y / cs`` where ``cs`` exceeds the threshold, else 0; clipped; null ``y`` stays null."""
    ratio = F.when(F.col(y).isNull(), F.lit(None).cast("double")).when(
        F.col(cs) > cfg.cs_threshold, F.col(y) / F.col(cs)
    ).otherwise(F.lit(0.0))
    return clip(ratio, cfg.clip_min, cfg.clip_max)


def night_flag(zenith: str = "zenith", cfg: FeatureConfig = DEFAULT):
    return (F.col(zenith) >= cfg.night_zenith).cast("byte")


def calendar_terms(ts_col: str = "period_end") -> list:
    h = utc_hours(F.col(ts_col))
    doy = utc_day_of_year(F.col(ts_col))
    return [
        F.sin(2 * math.pi * h / 24.0).alias("hour_sin"),
        F.cos(2 * math.pi * h / 24.0).alias("hour_cos"),
        F.sin(2 * math.pi * doy / 365.25).alias("doy_sin"),
        F.cos(2 * math.pi * doy / 365.25).alias("doy_cos"),
    ]


def row_features(clean: DataFrame, sites: DataFrame, cfg: FeatureConfig = DEFAULT, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per-row features (no history): clear sky, ``k_t``, ``is_night`` and calendar terms."""
    base = clean.select("site_id", "period_end", *MEASURES, *keep)
    cs = clear_sky_at(base, sites, cfg=cfg)
    return cs.select(
        "*",
        clearness("ghi", "cs_ghi", cfg).alias("k_t"),
        night_flag("zenith", cfg).alias("is_night"),
        *calendar_terms(),
    )


def lag_specs() -> list[tuple[str, int, str]]:
    return [(v, k, f"{v}_lag{k}") for v in LAGGED for k in LAG_STEPS]


def roll_specs() -> list[tuple[str, int, str]]:
    return [(v, w, f"{v}_roll{w}") for v in LAGGED for w in ROLL_STEPS]


def persistence_lag_specs() -> list[tuple[str, int, str]]:
    """Clearness of each target ``h`` steps before the row, for smart persistence."""
    return [(f"_k_{y}", h, f"_kp_{y}_{h}") for y in TARGETS for h in HORIZONS]


def feature_frame(
    clean: DataFrame,
    sites: DataFrame,
    cfg: FeatureConfig = DEFAULT,
    with_persistence: bool = False,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Every clean row with all 48 feature columns (nulls kept) in one windowed pass; columns named in ``keep`` are passed on.

    With ``with_persistence`` the pass also carries ``_kp_{target}_{h}``, each
    target's clearness ``h`` steps earlier, and ``cz``.
    """
    # What follows from a row's time and zenith alone is added after the pass, so that it isn't shuffled.
    rows = row_features(clean, sites, cfg, keep).drop("is_night", "hour_sin", "hour_cos", "doy_sin", "doy_cos")
    lags = lag_specs()
    if with_persistence:
        for y in TARGETS:
            rows = rows.withColumn(f"_k_{y}", clearness(y, CLEAR_SKY[y], cfg))
        lags = lags + persistence_lag_specs()
    out = time_windows(rows, ["site_id"], "period_end", lags, roll_specs(), STEP_SECONDS, cfg.chunk_seconds)
    out = out.select("*", night_flag("zenith", cfg).alias("is_night"), *calendar_terms())
    extra = ["cz"] + ([c for _, _, c in persistence_lag_specs()] if with_persistence else [])
    return out.select("site_id", *feature_columns(), *extra, *keep)


def complete(df: DataFrame):
    """True when every one of the 48 feature columns is non-null."""
    cond = F.lit(True)
    for c in feature_columns():
        cond = cond & F.col(c).isNotNull()
    return cond


def feature_table(clean: DataFrame, sites: DataFrame, cfg: FeatureConfig = DEFAULT, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 48-column feature table per site, and the columns in ``keep``: rows with every feature present."""
    f = feature_frame(clean, sites, cfg, keep=keep)
    return f.filter(complete(f)).select("site_id", *feature_columns(), *keep)


def persistence_frame(clean: DataFrame, sites: DataFrame, cfg: FeatureConfig = DEFAULT) -> DataFrame:
    """Feature-table rows plus the clearness lags smart persistence needs."""
    f = feature_frame(clean, sites, cfg, with_persistence=True)
    return f.filter(complete(f))
