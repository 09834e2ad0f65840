"""Hand-computed cases for the core operators, on small frames built here."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from helioframe.config import FoldConfig, MonitorConfig, SequenceConfig, SplitConfig
from helioframe.operators import  evaluation, features, monitoring, registry, splits
from helioframe.operators.windows import time_windows, with_positions

T0 = datetime(2025, 1, 1, tzinfo=timezone.utc)


def grid(n, start=T0):
    return [start + timedelta(minutes=15 * i) for i in range(n)]


def test_clearness_index_clips_and_zeroes_below_threshold(spark):
    df = spark.createDataFrame([(2000.0, 1000.0), (1000.0, 1000.0), (100.0, 1000.0), (0.0, 1000.0), (50.0, 0.0), (None, 1000.0)], "ghi double, cs_ghi double")
    got = [r[0] for r in df.select(features.clearness("ghi", "cs_ghi")).collect()]
    assert got == [1.5, 1.0, 0.1, 0.0, 0.0, None]


def test_night_mask_from_zenith(spark):
    df = spark.createDataFrame([(10.0,), (85.0,), (90.0,), (95.0,), (180.0,), (None,)], "zenith double")
    assert [r[0] for r in df.select(features.night_flag()).collect()] == [0, 0, 1, 1, 1, None]


def test_lags_and_trailing_means_look_back_by_time(spark):
    rows = [(1, t, float(i)) for i, t in enumerate(grid(8))]
    df = spark.createDataFrame(rows, "site_id long, period_end timestamp, x double")
    out = time_windows(df, ["site_id"], "period_end", [("x", 4, "x_lag4")], [("x", 4, "x_roll4")], 900, 7 * 86400)
    got = {r["x"]: (r["x_lag4"], r["x_roll4"]) for r in out.collect()}
    assert got[4.0] == (0.0, 1.5)
    assert all(got[float(i)] == (None, None) for i in range(4))


def test_trailing_mean_needs_every_step_present(spark):
    times = grid(8)
    rows = [(1, t, float(i)) for i, t in enumerate(times) if i != 2]  # a gap at row 2
    df = spark.createDataFrame(rows, "site_id long, period_end timestamp, x double")
    out = time_windows(df, ["site_id"], "period_end", [("x", 1, "x_lag1")], [("x", 4, "x_roll4")], 900, 7 * 86400)
    got = {r["x"]: (r["x_lag1"], r["x_roll4"]) for r in out.collect()}
    assert got[3.0] == (None, None)
    assert got[7.0] == (6.0, (3 + 4 + 5 + 6) / 4)


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_means_take_what_lies_in_their_time_series_by_series(spark):
    times = [T0 + timedelta(minutes=m) for m in (0, 15, 20, 30, 45)]
    rows = [(1, k, t, v) for k in ("a", "b") for t, v in zip(times, (1.0, None, 3.0, 5.0, 9.0))]
    df = spark.createDataFrame([*rows, (1, "c", times[4], 7.0)], "site_id long, k string, period_end timestamp, x double")
    out = time_windows(df, ["site_id", "k"], "period_end", [("x", 1, "lag")], [("x", 2, "mean")], 900, 7 * 86400)
    got = {(r["k"], r["x"]): (r["lag"], r["mean"]) for r in out.collect()}
    assert got["a", 5.0] == got["b", 5.0] == got["c", 7.0] == (None, None)
    assert got["a", 9.0] == got["b", 9.0] == (5.0, 4.0)
    assert "Window" not in plan(out)  # no frame per lag and mean


def test_clear_sky_takes_each_term_once(spark):
    sites = spark.createDataFrame([(1, 47.0, 8.0, 400.0, 3.0)], "site_id long, latitude double, longitude double, altitude_m double, linke_turbidity double")
    sky = features.clear_sky_at(spark.createDataFrame([(1, T0)], "site_id long, period_end timestamp"), sites)
    assert plan(sky).count("ACOS(") == 1
    assert [sky.first()[c] for c in ("cs_ghi", "cs_dni", "cs_dhi")] == [0.0, 0.0, 0.0]


def test_sequence_windows_come_straight_from_the_readings(spark, tmp_path):
    from helioframe.plans import featurejobs
    from helioframe.sources.readings import READINGS_SCHEMA

    rows = [(1, "a.csv", i, t.strftime("%Y-%m-%dT%H:%M:%SZ"), "PT15M", *[50.0] * 9) for i, t in enumerate(grid(60))]
    spark.createDataFrame(rows, READINGS_SCHEMA).write.parquet(str(tmp_path / "readings.parquet"))
    site = "site_id long, latitude double, longitude double, altitude_m double, linke_turbidity double"
    spark.createDataFrame([(1, 47.0, 8.0, 400.0, 3.0)], site).write.parquet(str(tmp_path / "sites.parquet"))
    got = featurejobs.sequence_windows(spark, str(tmp_path))
    # 12 steps until features are complete, 23 more for a window, 4 after it for the labels.
    assert got.count() == 60 - 12 - 23 - 4
    assert {path.split("/")[-2] for path in got.inputFiles()} == {"readings.parquet", "sites.parquet"}


def test_windows_agree_across_chunk_borders(spark):
    rows = [(1, t, float(i)) for i, t in enumerate(grid(500))]
    df = spark.createDataFrame(rows, "site_id long, period_end timestamp, x double")
    small = time_windows(df, ["site_id"], "period_end", [("x", 12, "l")], [("x", 12, "r")], 900, 4 * 3600)
    large = time_windows(df, ["site_id"], "period_end", [("x", 12, "l")], [("x", 12, "r")], 900, 30 * 86400)
    assert sorted(small.collect()) == sorted(large.collect())


def test_positions_are_dense_per_key(spark):
    rows = [(k, t) for k in (1, 2) for t in grid(300)]
    df = spark.createDataFrame(rows, "site_id long, period_end timestamp")
    p = with_positions(df, ["site_id"], ["period_end"], F.floor(F.unix_seconds("period_end") / 3600))
    got = p.groupBy("site_id").agg(F.min("pos"), F.max("pos"), F.countDistinct("pos")).collect()
    assert sorted(tuple(r) for r in got) == [(1, 0, 299, 300), (2, 0, 299, 300)]


def test_error_metrics(spark):
    df = spark.createDataFrame([(1, "ghi", 1, 1.0, 1.0), (1, "ghi", 1, 2.0, 2.0), (1, "ghi", 1, 3.0, 3.0), (1, "ghi", 1, 4.0, 5.0), (1, "ghi", 1, 4.0, None)],
                               "site_id long, target string, horizon int, y_true double, y_pred double")
    r = evaluation.error_metrics(df).collect()[0]
    assert (r["n"], r["mae"], r["rmse"]) == (4, 0.25, 0.5)


def test_split_bounds_from_reference_time():
    now, train_end, promo_end = splits.bound_times(SplitConfig())
    assert train_end == datetime(2025, 9, 10, tzinfo=timezone.utc)
    assert promo_end == datetime(2025, 11, 10, tzinfo=timezone.utc)


def test_rolling_origin_folds(spark):
    counts = spark.createDataFrame([(1, 1000), (2, 400)], "site_id long, n_train_rows long")
    f = {(r["site_id"], r["fold"]): r for r in splits.cv_folds_from_counts(counts, FoldConfig(n_folds=5, val_size=100, gap=4)).collect()}
    assert f[(1, 4)]["val_end"] == 1000 and f[(1, 4)]["val_start"] == 900
    assert f[(1, 0)]["train_end"] == 496
    assert f[(2, None)]["status"] == "too_few_rows"


def test_valid_anchors_inside_a_block(spark):
    pos = spark.createDataFrame([(1, i, T0 + timedelta(minutes=15 * i)) for i in range(40)], "site_id long, pos long, period_end timestamp")
    folds = spark.createDataFrame([(1, 0, 0, 20, 24, 40, "ok")], "site_id long, fold int, train_start long, train_end long, val_start long, val_end long, status string")
    a = splits.valid_anchors(pos, folds, SequenceConfig(length=4, max_horizon=2))
    train = sorted(r["pos"] for r in a.filter("role = 'train'").collect())
    assert train == list(range(3, 18))


def test_rolling_error_window(spark):
    cfg = MonitorConfig(window=4, min_error_samples=1)
    rows = [(1, t, "ghi", 1, e, 0.0) for t, e in zip(grid(4), (10.0, -20.0, 30.0, -40.0))]
    df = spark.createDataFrame(rows, "site_id long, origin timestamp, target string, horizon int, residual double, base_residual double")
    last = monitoring.rolling_error(df, cfg).orderBy("origin").collect()[-1]
    assert last["mae"] == 25.0 and math.isclose(last["rmse"], math.sqrt(750))
    assert last["skill"] is None  # a baseline RMSE of 0 leaves skill undefined


def test_population_stability_index_grows_with_shift(spark):
    rnd = random.Random(7)
    ref = [(1, T0 + timedelta(minutes=15 * i), rnd.gauss(0, 1)) for i in range(5000)]
    train = spark.createDataFrame(ref, "site_id long, period_end timestamp, v double")
    # A 2000-value window keeps sampling noise of the unshifted case well below 0.1.
    cfg = MonitorConfig(features=("v",), window=2000)
    sites = spark.createDataFrame([(1,)], "site_id long")
    reference = monitoring.psi_reference(train, sites, cfg)
    psis = []
    for shift in (0.0, 0.5, 1.5):
        cur = [(1, T0 + timedelta(days=100, minutes=15 * i), rnd.gauss(0, 1) + shift) for i in range(2000)]
        rows = spark.createDataFrame(cur, "site_id long, period_end timestamp, v double")
        last = monitoring.rolling_psi(rows, reference, cfg).orderBy("origin").collect()[-1]
        psis.append(last["psi"])
    assert psis[0] < 0.1 < psis[2] and psis[0] < psis[1] < psis[2] and psis[2] > 0.2


def test_psi_of_a_constant_reference_is_finite(spark):
    train = spark.createDataFrame([(1, T0 + timedelta(minutes=15 * i), 3.0) for i in range(200)], "site_id long, period_end timestamp, v double")
    cfg = MonitorConfig(features=("v",))
    reference = monitoring.psi_reference(train, spark.createDataFrame([(1,)], "site_id long"), cfg)
    r = reference.collect()[0]
    assert r["edges"] == [-math.inf, 3.0, math.inf] and r["shares"] == [0.0, 1.0]
    cur = spark.createDataFrame([(1, T0 + timedelta(days=9, minutes=15 * i), 3.0 + (i % 3)) for i in range(96)], "site_id long, period_end timestamp, v double")
    last = monitoring.rolling_psi(cur, reference, cfg).orderBy("origin").collect()[-1]
    assert math.isfinite(last["psi"])


def deliveries(spark, rows):
    return spark.createDataFrame(
        [(i, t, "match", None, "SolarDriftHigh", site, ok) for i, (t, site, ok) in enumerate(rows)],
        "delivery_id long, received_at timestamp, outcome string, reason string, alertname string, site_label string, submit_ok boolean",
    )


def sequential_cooldown(rows, cooldown=1800.0):
    """Plain in-order reference of the cooldown rule."""
    out, last = {}, {}
    for i, (t, site, ok) in sorted(enumerate(rows), key=lambda x: (x[1][0], x[0])):
        prev = last.get(site)
        if prev is not None and (t - prev).total_seconds() < cooldown:
            out[i] = "debounced"
        elif ok:
            out[i] = "submitted"
            last[site] = t
        else:
            out[i] = "submit_failed"
    return out


def registry_frames(spark, incumbent_skill, candidates, train_end=datetime(2025, 9, 1, tzinfo=timezone.utc)):
    runs, metrics = [], []
    base = datetime(2026, 1, 1, tzinfo=timezone.utc)
    runs.append(("inc", 1, "persistence", "FINISHED", base - timedelta(days=30), "c0", "h", train_end))
    metrics.append(("inc", "promo.mean_skill", incumbent_skill))
    for i, (mt, skill) in enumerate(candidates):
        rid = f"r{i}"
        runs.append((rid, 1, mt, "FINISHED", base + timedelta(hours=i), "c1", "h", train_end))
        metrics.append((rid, "promo.mean_skill", skill))
    r = spark.createDataFrame(runs, "run_id string, site_id long, model_type string, status string, start_time timestamp, git_commit string, data_hash string, train_window_end timestamp")
    m = spark.createDataFrame([(a, k, 0, v, base) for a, k, v in metrics], "run_id string, metric_key string, step long, value double, logged_at timestamp")
    v = spark.createDataFrame([("site_1_forecaster", 1, "inc", "Production", base - timedelta(days=20))], "model_name string, version int, run_id string, stage string, changed_at timestamp")
    return r, registry.metric_keys(m), v


def test_promotion_rejects_too_little_skill(spark):
    r, m, v = registry_frames(spark, 0.30, [("persistence", 0.0), ("xgboost", -1.5), ("lstm", -2.0)])
    d = registry.promotion_decision(r, m, v).collect()[0]
    assert d["decision"] == "reject_skill" and d["candidate_run_id"] == "r0"


def test_promotion_promotes_and_archives_incumbent(spark):
    r, m, v = registry_frames(spark, -0.80, [("persistence", 0.0), ("xgboost", 0.25), ("lstm", 0.10)])
    d = registry.promotion_decision(r, m, v)
    assert d.collect()[0]["decision"] == "promote"
    rows = {(x["version"], x["stage"], x["run_id"]) for x in registry.version_transition(d, v, datetime(2026, 2, 1, tzinfo=timezone.utc)).collect()}
    assert rows == {(2, "Production", "r1"), (1, "Archived", "inc")}
    after = v.unionByName(registry.version_transition(d, v, datetime(2026, 2, 1, tzinfo=timezone.utc)))
    prod = registry.resolve_model(after, r, ("Production",)).collect()[0]
    assert (prod["version"], prod["run_id"]) == (2, "r1")


def test_leakage_guard_refuses_train_window_into_promo(spark):
    r, m, v = registry_frames(spark, -0.8, [("persistence", 0.0), ("xgboost", 0.25), ("lstm", 0.1)], train_end=datetime(2025, 10, 1, tzinfo=timezone.utc))
    reasons = {x["run_id"]: x["reason"] for x in registry.leakage_guard(r).collect()}
    assert reasons["r1"] == "train_overlaps_promo"
    assert registry.promotion_decision(r, m, v).collect()[0]["decision"] == "reject_leakage"


def test_missing_candidate_type_is_a_row_not_an_error(spark):
    r, m, v = registry_frames(spark, 0.1, [("persistence", 0.0), ("xgboost", 0.3)])
    c = registry.select_candidate(r, m).filter("git_commit = 'c1'").collect()[0]
    assert c["status"] == "reject_no_candidate" and c["missing"] == ["lstm"]


def test_best_epoch_stops_after_patience(spark):
    curve = [0.10, 0.20, 0.15, 0.19, 0.18, 0.50]
    runs = spark.createDataFrame([("L", 1, "lstm", "FINISHED")], "run_id string, site_id long, model_type string, status string")
    rows = [("L", "fold0.val_skill", i, v, T0) for i, v in enumerate(curve)] + [("L", "fold0.train_loss", 0, 2.0, T0), ("L", "fold0.train_loss", 3, 1.0, T0)]
    m = registry.metric_keys(spark.createDataFrame(rows, "run_id string, metric_key string, step long, value double, logged_at timestamp"))
    r = registry.best_epoch(runs, m).collect()[0]
    assert (r["best_step"], r["best_skill"], r["n_epochs"], r["converged"]) == (1, 0.20, 5, True)


@pytest.mark.parametrize(
    "body,reason",
    [
        ("{not json", "invalid_json"),
        ('{"timestamp_utc": "2026-01-01T00:00:00Z", "timestamps_utc": [], "features": {}}', "both_forms"),
        ('{"features": {}}', "no_form"),
        ('{"timestamps_utc": ["2026-01-01T00:00:00Z"], "features": [{}, {}]}', "length_mismatch"),
        ('{"timestamps_utc": ["2026-01-01T00:00:00Z"], "features": [{}]}', "sequence_too_short"),
        ('{"timestamp_utc": "2026-01-01T00:00:00+00:00", "features": {"k_t": 1}}', "missing_features"),
    ],
)
def test_request_reject_reasons(spark, body, reason):
    from helioframe.sources.requests import validate_requests

    df = spark.createDataFrame([(1, 1, T0, body)], "request_id long, site_id long, received_at timestamp, body string")
    assert validate_requests(df).collect()[0]["reason"] == reason


def test_alert_notices_per_firing_episode(spark):
    fired = spark.createDataFrame([(1, t) for t in grid(3)] + [(1, T0 + timedelta(hours=5))], "site_id long, origin timestamp")
    episodes = monitoring.firing_episodes(fired, "SolarDriftHigh")
    t0 = T0.replace(tzinfo=None)  # collected timestamps are naive UTC in a UTC session
    assert sorted((r["starts_at"], r["n_origins"]) for r in episodes.collect()) == [(t0, 3), (t0 + timedelta(hours=5), 1)]
    notices = monitoring.alert_notifications(episodes).filter(F.col("starts_at") == T0).orderBy("notice_at").collect()
    # Fires from 00:00 to 00:45 (one step after the last origin at 00:30): first notice after 30 s, repeats every 15 min.
    assert [(r["notice_at"], r["kind"]) for r in notices] == [
        (t0 + timedelta(seconds=30), "first"), (t0 + timedelta(minutes=15, seconds=30), "repeat"), (t0 + timedelta(minutes=30, seconds=30), "repeat"),
    ]
