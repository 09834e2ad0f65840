"""Jobs that need a site with rows in every split, on a made-up year of one site, against their reference SQL and by hand."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from helioframe.operators import registry
from helioframe.plans.context import Tables


@pytest.fixture(scope="module")
def root(tmp_path_factory) -> str:
    """Site 1 reports from May 2025 to May 2026, with a gap, three days on which a sensor is stuck, at night too, and three of far too high irradiance; site 2 is young."""
    r = np.random.default_rng(11)
    t = pd.date_range("2025-05-01", "2026-05-10", freq="15min", tz="UTC")
    t = t[(t < "2025-12-24") | (t > "2025-12-24T02:00")]
    hour = t.hour + t.minute / 60
    sun = np.clip(np.sin((hour - 6) / 12 * np.pi), 0, None)
    stuck = (t >= "2026-02-01") & (t < "2026-02-04")
    sky = np.where((t >= "2026-03-01") & (t < "2026-03-04"), 6.0, 0.4 + 0.6 * r.random(len(t)))
    rows = pd.DataFrame({
        "site_id": 1, "source_file": "site_1/all.csv", "line_no": np.arange(1, len(t) + 1), "period_end": t.strftime("%Y-%m-%dT%H:%M:%SZ"), "period": "PT15M",
        "ghi": np.where(stuck, 1200.0, 900 * sun * sky), "dni": 700 * sun * sky, "dhi": 150 * sun * sky, "gti": 950 * sun * sky, "air_temp": 10 + 5 * r.random(len(t)),
        "wind_speed_100m": 3 + r.random(len(t)), "zenith": 90 - 60 * np.sin((hour - 6) / 12 * np.pi), "azimuth": hour * 15 - 180, "cloud_opacity": 10.0,
    })
    folder = tmp_path_factory.mktemp("history")
    pd.concat([rows, rows.tail(500).assign(site_id=2)]).to_parquet(folder / "readings.parquet", index=False)
    pd.DataFrame({"site_id": [1, 2], "site_name": ["a", "b"], "latitude": [5.0, 6.0], "longitude": [0.0, 0.0], "altitude_m": [100.0, 0.0], "timezone": "UTC",
                  "linke_turbidity": [2.5, None]}).to_parquet(folder / "sites.parquet", index=False)
    return str(folder)


@pytest.fixture(scope="module")
def tables(spark, root) -> Tables:
    return Tables(spark, root)


@pytest.fixture(scope="module")
def frame(tables) -> pd.DataFrame:
    """Features of site 1 in January, by time."""
    rows = tables.features.filter("site_id = 1 and period_end >= '2025-12-20' and period_end < '2026-01-01'").toPandas()
    return rows.sort_values("period_end").set_index("period_end")


def test_audit_lists_when_each_version_served(spark):
    log = spark.createDataFrame(
        [("m", 1, "a", "Production", 0), ("m", 1, "a", "Archived", 86400 * 3), ("m", 2, "b", "Staging", 5), ("m", 3, "c", "Production", 86400 * 3)],
        "model_name string, version int, run_id string, stage string, _s long").selectExpr("model_name", "version", "run_id", "stage", "timestamp_seconds(_s) changed_at")
    runs = spark.createDataFrame([("a", "xgboost")], "run_id string, model_type string")
    assert {r.version: (r.run_id, r.model_type, r.days) for r in registry.registry_audit(log, runs).collect()} == {1: ("a", "xgboost", 3.0), 3: ("c", None, None)}
