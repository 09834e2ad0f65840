"""Frozen defaults of the forecasting pipeline."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

# The eight observed measures of a reading, in storage order.
MEASURES = ("ghi", "dni", "dhi", "gti", "air_temp", "wind_speed_100m", "zenith", "azimuth")

# Forecast targets and their clear-sky columns.
TARGETS = ("ghi", "dni", "dhi")
CLEAR_SKY = {"ghi": "cs_ghi", "dni": "cs_dni", "dhi": "cs_dhi"}

# Horizons in 15-minute steps and their labels.
HORIZONS = (1, 4)
HORIZON_LABELS = {1: "15min", 4: "1h"}

# Variables that get lag and trailing-mean features, and their offsets in steps.
LAGGED = ("ghi", "dni", "dhi", "k_t", "air_temp", "wind_speed_100m")
LAG_STEPS = (1, 4, 12)
ROLL_STEPS = (4, 12)

STEP_SECONDS = 900
STEP_MICROS = STEP_SECONDS * 1_000_000

# Reference time of the default splits.
REFERENCE_NOW = datetime(2026, 5, 10, tzinfo=timezone.utc)

# Drift features watched by the population stability index.
DRIFT_FEATURES = ("k_t", "ghi_lag1", "zenith")

# Alert names that may trigger a retrain.
ALLOWED_ALERTS = ("SolarDriftHigh", "SolarSkillScoreLow")


def feature_columns() -> list[str]:
    """The 48 feature-table columns after ``site_id``, in table order."""
    cols = ["period_end", *MEASURES, "cs_ghi", "cs_dni", "cs_dhi", "k_t", "is_night"]
    cols += [f"{v}_lag{k}" for v in LAGGED for k in LAG_STEPS]
    cols += [f"{v}_roll{w}" for v in LAGGED for w in ROLL_STEPS]
    cols += ["hour_sin", "hour_cos", "doy_sin", "doy_cos"]
    return cols


def model_inputs() -> list[str]:
    """The 43 model inputs: every feature column but time and the four irradiance measures."""
    drop = {"period_end", "ghi", "dni", "dhi", "gti"}
    return [c for c in feature_columns() if c not in drop]


@dataclass(frozen=True)
class FeatureConfig:
    clip_min: float = 0.0
    clip_max: float = 1.5
    cs_threshold: float = 1e-3
    night_zenith: float = 90.0
    default_turbidity: float = 3.0
    # Length of the time chunks that feature windows are computed in; each chunk
    # also receives the last ``max(lags, windows)`` steps of the chunk before it.
    chunk_seconds: int = 7 * 86400


@dataclass(frozen=True)
class SplitConfig:
    now: datetime = REFERENCE_NOW
    train_months_back: int = 8
    promo_months_back: int = 6


@dataclass(frozen=True)
class FoldConfig:
    n_folds: int = 3
    val_size: int = 2880
    gap: int = 4


@dataclass(frozen=True)
class SequenceConfig:
    length: int = 24
    max_horizon: int = 4
    years: int = 3


@dataclass(frozen=True)
class MonitorConfig:
    window: int = 96
    min_error_samples: int = 16
    psi_bins: int = 10
    psi_epsilon: float = 1e-4
    psi_threshold: float = 3.0
    skill_threshold: float = 0.0
    hold_steps: int = 1
    scoring_cs_threshold: float = 1e-6
    features: tuple[str, ...] = field(default=DRIFT_FEATURES)


@dataclass(frozen=True)
class RetrainConfig:
    cooldown_seconds: int = 1800
    allowed: tuple[str, ...] = field(default=ALLOWED_ALERTS)


@dataclass(frozen=True)
class PromotionConfig:
    margin: float = 0.02
    newest_runs: int = 50
    # A commit is a candidate once it has a finished run of each of these.
    model_types: tuple[str, ...] = ("persistence", "xgboost", "lstm")
