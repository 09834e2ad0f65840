"""Scoring with saved models, errors of their forecasts, and which versions served. Models and requests are made up."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from helioframe.operators import registry

T0 = datetime(2026, 1, 1, 12, tzinfo=timezone.utc)
NET = "struct<hidden int, w_input array<double>, w_hidden array<double>, bias array<double>, w_out array<double>, b_out array<double>, x_mean array<double>, x_std array<double>, y_mean array<double>, y_std array<double>>"
MODELS = f"model_id long, site_id long, version int, model_type string, stage string, inputs array<string>, network {NET}"
TREES = "tree_id long, model_id long, target string, horizon string, feature array<string>, threshold array<double>, low array<int>, high array<int>, leaf array<double>"


def network(hidden: int, n: int) -> dict:
    r = np.random.default_rng(3)
    draw = lambda *shape: r.normal(size=shape).ravel().tolist()
    return {"hidden": hidden, "w_input": draw(4 * hidden, n), "w_hidden": draw(4 * hidden, hidden), "bias": draw(4 * hidden), "w_out": draw(6, hidden),
            "b_out": draw(6), "x_mean": draw(n), "x_std": [2.0] * n, "y_mean": [100.0] * 6, "y_std": [10.0] * 6}


def step_by_step(x: np.ndarray, net: dict) -> list[float]:
    """One window through the network, unit by unit."""
    k, n = net["hidden"], x.shape[1]
    sig = lambda v: 1 / (1 + np.exp(-v))
    h, c = [0.0] * k, [0.0] * k
    for row in x:
        z = [(v - m) / s for v, m, s in zip(row, net["x_mean"], net["x_std"])]
        gate = [sum(net["w_input"][g * n + i] * z[i] for i in range(n)) + sum(net["w_hidden"][g * k + i] * h[i] for i in range(k)) + net["bias"][g] for g in range(4 * k)]
        c = [sig(gate[k + u]) * c[u] + sig(gate[u]) * np.tanh(gate[2 * k + u]) for u in range(k)]
        h = [sig(gate[3 * k + u]) * np.tanh(c[u]) for u in range(k)]
    return [(sum(net["w_out"][o * k + i] * h[i] for i in range(k)) + net["b_out"][o]) * net["y_std"][o] + net["y_mean"][o] for o in range(6)]


def test_versions_in_production_when_a_call_was_answered(spark):
    at = lambda hours: T0 + timedelta(hours=hours)
    log = spark.createDataFrame(
        [("site_1_forecaster", 1, "a", "Production", at(1)), ("site_1_forecaster", 2, "b", "Staging", at(2)), ("site_1_forecaster", 2, "b", "Production", at(3)),
         ("site_1_forecaster", 1, "a", "Archived", at(4)), ("site_1_forecaster", 2, "b", "Archived", at(6))],
        "model_name string, version int, run_id string, stage string, changed_at timestamp")
    calls = spark.createDataFrame([(i, 1, at(h), v) for i, (h, v) in enumerate([(0, 1), (1, 1), (2.5, 1), (3, 1), (5, 2), (6, 2), (5, None)])] + [(99, 2, at(5), 1)],
                                  "call_id long, site_id long, logged_at timestamp, model_version int")
    got = {(r.site_id, r.served_version, r.production_version): (r.n_calls, r.in_production) for r in registry.served_versions(calls, log).collect()}
    assert got == {(1, 1, None): (1, False), (1, 1, 1): (2, True), (1, 1, 2): (1, False), (1, 2, 2): (1, True), (1, 2, None): (1, False), (2, 1, None): (1, False)}


def test_a_second_release_promotes_nothing_and_keeps_the_log(spark, data_dir, tmp_path):
    import os

    from helioframe.plans import registryjobs

    root, out = os.path.join(data_dir, "sf0.01"), str(tmp_path)
    before = spark.read.parquet(os.path.join(root, "model_versions.parquet"))
    before.write.parquet(os.path.join(out, "model_versions"))
    first = registryjobs.release_models(spark, root, out=out).collect()
    again = registryjobs.release_models(spark, root, at=datetime(2026, 5, 11, tzinfo=timezone.utc), out=out).collect()
    assert "promote" in {r.decision for r in first} and "promote" not in {r.decision for r in again}
    served = lambda rows: {r.site_id: (r.version, r.run_id, r.git_commit) for r in rows}
    assert served(first) == served(again)
    log = spark.read.parquet(os.path.join(out, "model_versions"))
    promoted = [r for r in first if r.decision == "promote"]
    assert before.exceptAll(log).isEmpty() and log.count() == before.count() + len(promoted) + sum(r.archived_version is not None for r in promoted)
