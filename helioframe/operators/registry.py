"""Runs, metrics and the model registry as tables: parse metric keys, compare
candidates with the baseline, pick and guard candidates, decide promotions
and resolve the model that serves each site.

Every rule is a window or grouped aggregation keyed by site, commit, run or
model name, so one query decides for the whole fleet.  Metric logs may
repeat a key; the latest ``logged_at`` wins (ties to the larger value).
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from helioframe.config import HORIZON_LABELS, HORIZONS, TARGETS, PromotionConfig, SplitConfig
from helioframe.operators.splits import bound_times

MODEL_TYPES = ("persistence", "xgboost", "lstm")
LABELS = tuple(HORIZON_LABELS[h] for h in HORIZONS)

# scope.metric[.target.horizon], where scope is foldN, promo or mean.
_KEY = r"^(fold([0-9]+)|promo|mean)\.([A-Za-z0-9_]+)(\.(ghi|dni|dhi)\.(15min|1h))?$"


def model_name(site_id: Column) -> Column:
    """Registry name of a site's model."""
    return F.concat(F.lit("site_"), site_id.cast("string"), F.lit("_forecaster"))


def _ts(t: datetime) -> Column:
    return F.timestamp_micros(F.lit(int(t.timestamp() * 1_000_000)))


def metric_keys(run_metrics: DataFrame) -> DataFrame:
    """One current value per ``(run_id, metric_key, step)`` with the key parsed into typed columns."""
    g = run_metrics.groupBy("run_id", "metric_key", "step").agg(F.max_by("value", F.struct("logged_at", "value")).alias("value"))
    k = F.col("metric_key")
    ok = k.rlike(_KEY)
    head = F.regexp_extract(k, _KEY, 1)
    scope = F.when(ok, F.when(head.startswith("fold"), "fold").otherwise(head))
    fold = F.when(ok & head.startswith("fold"), F.regexp_extract(k, _KEY, 2).cast("int"))
    part = lambda i: F.when(ok, F.nullif(F.regexp_extract(k, _KEY, i), F.lit("")))
    return g.select(
        "run_id", "metric_key", "step", scope.alias("scope"), fold.alias("fold"),
        part(3).alias("metric"), part(5).alias("target"), part(6).alias("horizon"), "value",
    )


def scalar_metrics(mk: DataFrame) -> DataFrame:
    """One value per ``(run_id, metric_key)``: the value at the largest step."""
    return mk.groupBy("run_id", "metric_key", "scope", "fold", "metric", "target", "horizon").agg(F.max_by("value", "step").alias("value"))


def _newest(df: DataFrame, keys: list[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.col("start_time").desc(), F.col("run_id").desc())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def latest_baseline(runs: DataFrame) -> DataFrame:
    """Newest finished persistence run per site carrying both commit and data hash."""
    r = runs.filter(
        (F.col("model_type") == "persistence") & (F.col("status") == "FINISHED") & F.col("git_commit").isNotNull() & F.col("data_hash").isNotNull()
    )
    return _newest(r, ["site_id"]).select("site_id", "run_id", "start_time", "git_commit", "data_hash")


def skill_score(runs: DataFrame, mk: DataFrame) -> DataFrame:
    """Fold-level skill ``1 - rmse / baseline rmse`` of each finished tree or sequence run."""
    s = scalar_metrics(mk).filter((F.col("scope") == "fold") & (F.col("metric") == "rmse") & F.col("target").isNotNull())
    cand = runs.filter((F.col("status") == "FINISHED") & F.col("model_type").isin("xgboost", "lstm")).select("run_id", "site_id")
    base = latest_baseline(runs).select("site_id", F.col("run_id").alias("baseline_run_id"))
    c = cand.join(s, "run_id").join(base, "site_id", "left")
    b = s.select(F.col("run_id").alias("baseline_run_id"), "metric_key", F.col("value").alias("_base"))
    j = c.join(b, ["baseline_run_id", "metric_key"], "left")
    skill = F.when(F.col("_base").isNull(), None).when(F.col("_base") <= 0, F.lit(-math.inf)).otherwise(1 - F.col("value") / F.col("_base"))
    status = F.when(F.col("_base").isNull(), "missing_baseline").otherwise("ok")
    return j.select("run_id", "baseline_run_id", "fold", "target", "horizon", skill.cast("double").alias("skill"), status.alias("status"))


def worst_cells(runs: DataFrame, mk: DataFrame, k: int = 3) -> DataFrame:
    """For finished tree runs with mean skill <= 0, the ``k`` cells with the largest validation / train RMSE ratio."""
    s = scalar_metrics(mk)
    ms = s.filter(F.col("metric_key") == "mean.skill").select("run_id", F.col("value").alias("_ms"))
    r = runs.filter((F.col("status") == "FINISHED") & (F.col("model_type") == "xgboost")).select("run_id").join(ms, "run_id").filter(F.col("_ms") <= 0)
    f = s.filter((F.col("scope") == "fold") & F.col("metric").isin("rmse", "train_rmse") & F.col("target").isNotNull())
    g = f.join(r, "run_id").groupBy("run_id", "target", "horizon").agg(
        F.avg(F.when(F.col("metric") == "rmse", F.col("value"))).alias("_v"),
        F.avg(F.when(F.col("metric") == "train_rmse", F.col("value"))).alias("_t"),
    ).filter(F.col("_v").isNotNull() & F.col("_t").isNotNull())
    ratio = F.when(F.col("_t") == 0, F.lit(math.inf)).otherwise(F.col("_v") / F.col("_t"))
    g = g.withColumn("ratio", ratio)
    w = Window.partitionBy("run_id").orderBy(F.col("ratio").desc(), F.col("target").asc(), F.col("horizon").asc())
    out = g.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return out.select("run_id", F.col("rank").cast("int").alias("rank"), "target", "horizon", "ratio")


def best_epoch(runs: DataFrame, mk: DataFrame, patience: int = 3, min_delta: float = 1e-6) -> DataFrame:
    """Early-stopping epoch per sequence-model run and fold from its logged validation skill curve.

    The curve of one fold is at most the configured epochs long, so it is
    gathered per ``(run, fold)`` and folded in order with ``aggregate``.
    """
    lstm = runs.filter(F.col("model_type") == "lstm").select("run_id")
    curves = mk.filter((F.col("scope") == "fold") & F.col("target").isNull()).join(lstm, "run_id")
    vs = curves.filter((F.col("metric") == "val_skill") & F.col("value").isNotNull())
    g = vs.groupBy("run_id", "fold").agg(F.array_sort(F.collect_list(F.struct("step", "value"))).alias("_c"))
    init = F.struct(
        F.lit(None).cast("double").alias("best"), F.lit(None).cast("long").alias("step"),
        F.lit(0).alias("since"), F.lit(0).alias("n"), F.lit(False).alias("stop"),
    )

    def fold_step(acc, e):
        better = acc["best"].isNull() | (e["value"] > acc["best"] + min_delta)
        since = F.when(better, F.lit(0)).otherwise(acc["since"] + 1)
        moved = F.struct(
            F.when(better, e["value"]).otherwise(acc["best"]).alias("best"),
            F.when(better, e["step"]).otherwise(acc["step"]).alias("step"),
            since.alias("since"), (acc["n"] + 1).alias("n"), (since >= patience).alias("stop"),
        )
        return F.when(acc["stop"], acc).otherwise(moved)

    r = g.select("run_id", "fold", F.aggregate("_c", init, fold_step).alias("_r"))
    tl = curves.filter((F.col("metric") == "train_loss") & F.col("value").isNotNull()).groupBy("run_id", "fold").agg(
        (F.max_by("value", "step") < F.min_by("value", "step")).alias("_conv")
    )
    conv = tl.groupBy("run_id").agg(F.bool_or("_conv").alias("converged"))
    j = r.join(conv, "run_id", "left")
    return j.select(
        "run_id", F.col("fold").cast("int").alias("fold"), F.col("_r.step").alias("best_step"), F.col("_r.best").alias("best_skill"),
        F.col("_r.n").cast("int").alias("n_epochs"), F.coalesce(F.col("converged"), F.lit(False)).alias("converged"),
    )


def training_curves(mk: DataFrame) -> DataFrame:
    """Train loss, validation loss and validation skill per run, fold and step, on the union of steps."""
    names = ("train_loss", "val_loss", "val_skill")
    c = mk.filter((F.col("scope") == "fold") & F.col("target").isNull() & F.col("metric").isin(*names))
    return c.groupBy("run_id", "fold", "step").agg(*[F.max(F.when(F.col("metric") == n, F.col("value"))).alias(n) for n in names])


def chosen_runs(runs: DataFrame) -> DataFrame:
    """Latest finished run per site and model type (ties to the larger run id)."""
    r = runs.filter((F.col("status") == "FINISHED") & F.col("model_type").isin(*MODEL_TYPES))
    return _newest(r, ["site_id", "model_type"])


def leaderboard(runs: DataFrame, mk: DataFrame) -> DataFrame:
    """Cell-by-model table of mean metrics of each site's latest finished runs."""
    ch = chosen_runs(runs).select("site_id", "model_type", "run_id")
    s = scalar_metrics(mk).filter(F.col("scope").isin("mean", "fold") & F.col("metric").isin("mae", "rmse", "skill") & F.col("target").isNotNull())
    v = s.join(ch, "run_id").groupBy("site_id", "model_type", "target", "horizon", "metric").agg(
        F.max(F.when(F.col("scope") == "mean", F.col("value"))).alias("_mean"),
        F.avg(F.when(F.col("scope") == "fold", F.col("value"))).alias("_folds"),
    ).select("site_id", "model_type", "target", "horizon", "metric", F.coalesce("_mean", "_folds").alias("value"))
    cells = F.array(*[F.struct(F.lit(t).alias("target"), F.lit(h).alias("horizon"), F.lit(m).alias("metric")) for t in TARGETS for h in LABELS for m in ("mae", "rmse", "skill")])
    grid = ch.select("site_id").distinct().select("site_id", F.inline(cells))
    p = v.groupBy("site_id", "target", "horizon", "metric").agg(*[F.max(F.when(F.col("model_type") == t, F.col("value"))).alias(t) for t in MODEL_TYPES])
    return grid.join(p, ["site_id", "target", "horizon", "metric"], "left").select("site_id", "target", "horizon", "metric", *MODEL_TYPES)


def provenance_report(runs: DataFrame) -> DataFrame:
    """Short run, commit and data identifiers of the leaderboard's runs."""
    ch = chosen_runs(runs)
    return ch.select(
        "site_id", "model_type", "run_id",
        F.substring("run_id", 1, 8).alias("run_short"), F.substring("git_commit", 1, 8).alias("commit_short"), F.substring("data_hash", 1, 12).alias("data_short"),
    )


def _promo_skill(mk: DataFrame) -> DataFrame:
    return scalar_metrics(mk).filter(F.col("metric_key") == "promo.mean_skill").select("run_id", F.col("value").alias("promo_mean_skill"))


def select_candidate(runs: DataFrame, mk: DataFrame, cfg: PromotionConfig = PromotionConfig()) -> DataFrame:
    """Best of the newest run per model type among each (site, commit)'s newest finished runs."""
    r = runs.filter((F.col("status") == "FINISHED") & F.col("git_commit").isNotNull())
    w = Window.partitionBy("site_id", "git_commit").orderBy(F.col("start_time").desc(), F.col("run_id").desc())
    r = r.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= cfg.newest_runs)
    per_type = _newest(r.filter(F.col("model_type").isin(*cfg.model_types)), ["site_id", "git_commit", "model_type"])
    per_type = per_type.join(_promo_skill(mk), "run_id", "left")
    keys = r.select("site_id", "git_commit").distinct()
    g = per_type.groupBy("site_id", "git_commit").agg(
        F.collect_set("model_type").alias("_types"),
        F.count_if(F.col("promo_mean_skill").isNull()).alias("_noskill"),
        F.max_by(F.struct("run_id", "model_type", "promo_mean_skill"), F.struct("promo_mean_skill", "start_time", "run_id")).alias("_w"),
    )
    j = keys.join(g, ["site_id", "git_commit"], "left")
    all_types = F.array(*[F.lit(t) for t in sorted(cfg.model_types)])
    missing = F.array_sort(F.array_except(all_types, F.coalesce(F.col("_types"), F.array().cast("array<string>"))))
    ok = (F.size(missing) == 0) & (F.col("_noskill") == 0)
    return j.select(
        "site_id", "git_commit",
        F.when(ok, F.col("_w.run_id")).alias("run_id"), F.when(ok, F.col("_w.model_type")).alias("model_type"),
        F.when(ok, F.col("_w.promo_mean_skill")).alias("promo_mean_skill"),
        F.when(ok, "ok").otherwise("reject_no_candidate").alias("status"), missing.alias("missing"),
    )


def leakage_guard(runs: DataFrame, cfg: SplitConfig = SplitConfig()) -> DataFrame:
    """Refuse runs whose training window reaches into the promotion or replay data."""
    _, promo_start, replay_start = bound_times(cfg)
    end = F.col("train_window_end")
    reason = (
        F.when(end.isNull(), "missing_train_window")
        .when(F.col("data_hash").isNull(), "missing_data_hash")
        .when(end > _ts(promo_start), "train_overlaps_promo")
        .when(end > _ts(replay_start), "train_overlaps_replay")
    )
    return runs.select("run_id", reason.isNull().alias("passed"), reason.cast("string").alias("reason"))


def version_states(versions: DataFrame) -> DataFrame:
    """Current stage and run of each (model_name, version): its row with the latest change."""
    return versions.groupBy("model_name", "version").agg(
        F.max_by(F.struct("stage", "run_id"), F.struct("changed_at", "stage")).alias("_s"),
    ).select("model_name", "version", F.col("_s.stage").alias("stage"), F.col("_s.run_id").alias("run_id"))


def resolve_model(versions: DataFrame, runs: DataFrame, stages: tuple[str, ...] = ("Production", "Staging")) -> DataFrame:
    """The highest version currently in each stage, per model name, with its run's provenance."""
    s = version_states(versions).filter(F.col("stage").isin(*stages))
    top = s.groupBy("model_name", "stage").agg(F.max_by("run_id", "version").alias("run_id"), F.max("version").alias("version"))
    r = runs.select("run_id", "model_type", "git_commit", "data_hash")
    return top.join(r, "run_id", "left").select("model_name", "stage", F.col("version").cast("int").alias("version"), "run_id", "model_type", "git_commit", "data_hash")


def served_versions(calls: DataFrame, versions: DataFrame) -> DataFrame:
    """Calls per site, answering version and the version in production at the time of the call.

    A version is in production from a 'Production' row of the log until its next
    row; of rows at one time the alphabetically last stage counts. The few
    periods of a site travel as one array, so calls are joined by site only.
    """
    at = versions.groupBy("model_name", "version", "changed_at").agg(F.max("stage").alias("stage"))
    until = F.lead("changed_at").over(Window.partitionBy("model_name", "version").orderBy("changed_at"))
    spans = at.withColumn("until", until).filter("stage = 'Production'")
    spans = spans.groupBy("model_name").agg(F.collect_list(F.struct("version", "changed_at", "until")).alias("_spans"))
    t = F.col("logged_at")
    live = F.filter("_spans", lambda s: (s["changed_at"] <= t) & (s["until"].isNull() | (t < s["until"])))
    c = calls.filter("model_version is not null").withColumn("model_name", model_name(F.col("site_id"))).join(spans, "model_name", "left")
    c = c.withColumn("production_version", F.array_max(F.transform(live, lambda s: s["version"])).cast("int"))
    g = c.groupBy("site_id", F.col("model_version").cast("int").alias("served_version"), "production_version").agg(
        F.count(F.lit(1)).alias("n_calls"), F.min("logged_at").alias("first_at"), F.max("logged_at").alias("last_at")
    )
    return g.withColumn("in_production", F.coalesce(F.col("served_version") == F.col("production_version"), F.lit(False)))


def newest_commits(runs: DataFrame) -> DataFrame:
    """Per site, the commit of its newest finished run that has one."""
    r = runs.filter((F.col("status") == "FINISHED") & F.col("git_commit").isNotNull())
    return _newest(r, ["site_id"]).select("site_id", "git_commit")


def promotion_decision(
    runs: DataFrame, mk: DataFrame, versions: DataFrame, cfg: PromotionConfig = PromotionConfig(), split_cfg: SplitConfig = SplitConfig()
) -> DataFrame:
    """Per site: promote the newest commit's candidate, or reject it for no candidate, leakage or too little skill."""
    c = newest_commits(runs).join(select_candidate(runs, mk, cfg), ["site_id", "git_commit"], "left")
    c = c.join(leakage_guard(runs, split_cfg), "run_id", "left")
    prod = resolve_model(versions, runs, ("Production",)).select("model_name", F.col("version").alias("incumbent_version"), F.col("run_id").alias("_inc_run"))
    ps = _promo_skill(mk)
    c = c.withColumn("model_name", model_name(F.col("site_id"))).join(prod, "model_name", "left")
    c = c.join(ps.select(F.col("run_id").alias("_inc_run"), F.col("promo_mean_skill").alias("incumbent_skill")), "_inc_run", "left")
    no_inc = F.col("incumbent_version").isNull() | F.col("_inc_run").isNull() | F.col("incumbent_skill").isNull()
    decision = (
        F.when(F.coalesce(F.col("status"), F.lit("")) != "ok", "reject_no_candidate")
        .when(~F.coalesce(F.col("passed"), F.lit(False)), "reject_leakage")
        .when(no_inc | (F.col("promo_mean_skill") - F.col("incumbent_skill") >= cfg.margin), "promote")
        .otherwise("reject_skill")
    )
    return c.select(
        "site_id", "git_commit", F.col("run_id").alias("candidate_run_id"), F.col("promo_mean_skill").alias("candidate_skill"),
        F.col("incumbent_version").cast("int").alias("incumbent_version"), "incumbent_skill", decision.alias("decision"),
        F.col("_inc_run").alias("incumbent_run_id"),
    )


def version_transition(decisions: DataFrame, versions: DataFrame, at: datetime) -> DataFrame:
    """Registry rows that make each promoted run the new production version and archive the old one."""
    p = decisions.filter(F.col("decision") == "promote").withColumn("model_name", model_name(F.col("site_id")))
    top = versions.groupBy("model_name").agg(F.max("version").alias("_top"))
    p = p.join(top, "model_name", "left")
    new = p.select("model_name", (F.coalesce(F.col("_top"), F.lit(0)) + 1).cast("int").alias("version"), F.col("candidate_run_id").alias("run_id"), F.lit("Production").alias("stage"))
    old = p.filter(F.col("incumbent_version").isNotNull()).select(
        "model_name", F.col("incumbent_version").cast("int").alias("version"), F.col("incumbent_run_id").alias("run_id"), F.lit("Archived").alias("stage")
    )
    return new.unionByName(old).withColumn("changed_at", _ts(at))


def staging_pick(runs: DataFrame, mk: DataFrame) -> DataFrame:
    """Older rule: per site, the newest commit's finished run with the best cross-validation mean skill (missing = 0)."""
    r = runs.filter(F.col("status") == "FINISHED").join(newest_commits(runs), ["site_id", "git_commit"])
    ms = scalar_metrics(mk).filter(F.col("metric_key") == "mean.skill").select("run_id", F.col("value").alias("_ms"))
    r = r.join(ms, "run_id", "left").withColumn("mean_skill", F.coalesce(F.col("_ms"), F.lit(0.0)))
    w = Window.partitionBy("site_id").orderBy(F.col("mean_skill").desc(), F.col("start_time").desc(), F.col("run_id").desc())
    best = r.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    return best.select("site_id", "run_id", "model_type", "mean_skill", F.lit("Staging").alias("stage"))


def registry_audit(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Per version that ever served in production: from when, until when, and for how many days."""
    first = versions.filter(F.col("stage") == "Production").groupBy("model_name", "version").agg(F.min("changed_at").alias("prod_from"))
    j = versions.join(first, ["model_name", "version"])
    g = j.groupBy("model_name", "version", "prod_from").agg(
        F.min(F.when((F.col("stage") != "Production") & (F.col("changed_at") > F.col("prod_from")), F.col("changed_at"))).alias("prod_to"),
        F.max_by("run_id", "changed_at").alias("run_id"),
    )
    r = runs.select("run_id", "model_type")
    out = g.join(r, "run_id", "left")
    days = (F.unix_micros("prod_to") - F.unix_micros("prod_from")) / 86_400_000_000.0
    return out.select("model_name", F.col("version").cast("int").alias("version"), "run_id", "model_type", "prod_from", "prod_to", days.alias("days"))
