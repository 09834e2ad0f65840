"""Time splits (train, promotion, replay) and rolling-origin folds.

Split bounds are calendar offsets from a reference time; a boundary row goes
to the later split.  Folds count rows of a site's train-split feature rows;
row positions come from ``operators.windows.with_positions``, which stays
parallel for long series.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helioframe.config import FoldConfig, SequenceConfig, SplitConfig
from helioframe.functions.timecols import utc_date
from helioframe.operators.windows import with_positions

SPLITS = ("train", "promo", "replay")


def months_back(t: datetime, months: int) -> datetime:
    """``t`` minus calendar months, same day and time of day (day capped at month end)."""
    import calendar

    y, m = divmod(t.year * 12 + (t.month - 1) - months, 12)
    day = min(t.day, calendar.monthrange(y, m + 1)[1])
    return t.replace(year=y, month=m + 1, day=day)


def _utc(t: datetime) -> datetime:
    return t if t.tzinfo else t.replace(tzinfo=timezone.utc)


def bound_times(cfg: SplitConfig) -> tuple[datetime, datetime, datetime]:
    now = _utc(cfg.now)
    return now, months_back(now, cfg.train_months_back), months_back(now, cfg.promo_months_back)


def _ts(t: datetime):
    return F.timestamp_micros(F.lit(int(t.timestamp() * 1_000_000)))


def split_bounds(clean: DataFrame, cfg: SplitConfig = SplitConfig()) -> DataFrame:
    """Three rows per site: train, promo and replay bounds with the site's status."""
    now, train_end, promo_end = bound_times(cfg)
    e = clean.groupBy("site_id").agg(F.min("period_end").alias("first"), F.max("period_end").alias("last"))
    first, last = F.col("first"), F.col("last")
    te, pe, nw = _ts(train_end), _ts(promo_end), _ts(now)
    ok = (first < te) & (te < pe) & (pe <= last) & (first < nw) & (nw <= last)
    status = F.when(ok, "ok").when(first >= te, "history_too_short").otherwise("series_ends_before_now")
    rows = F.array(
        F.struct(F.lit("train").alias("split"), first.alias("start"), te.alias("end"), F.lit("left").alias("inclusive")),
        F.struct(F.lit("promo").alias("split"), te.alias("start"), pe.alias("end"), F.lit("left").alias("inclusive")),
        F.struct(F.lit("replay").alias("split"), pe.alias("start"), last.alias("end"), F.lit("both").alias("inclusive")),
    )
    return e.select("site_id", F.inline(rows), status.alias("status"))


def site_bounds(clean: DataFrame, cfg: SplitConfig = SplitConfig()) -> DataFrame:
    """One row per site: ``first, last, train_end, promo_end, status``."""
    now, train_end, promo_end = bound_times(cfg)
    b = split_bounds(clean, cfg)
    return b.groupBy("site_id", "status").agg(
        F.min("start").alias("first"),
        F.max(F.when(F.col("split") == "replay", F.col("end"))).alias("last"),
    ).select("site_id", "status", "first", "last", _ts(train_end).alias("train_end"), _ts(promo_end).alias("promo_end"))


def label_splits(df: DataFrame, bounds: DataFrame, ts_col: str = "period_end") -> DataFrame:
    """Add ``split`` to rows of sites whose bounds are 'ok'; other sites are dropped."""
    ok = bounds.filter(F.col("status") == "ok").select("site_id", "train_end", "promo_end")
    t = F.col(ts_col)
    split = F.when(t < F.col("train_end"), "train").when(t < F.col("promo_end"), "promo").otherwise("replay")
    return df.join(ok, "site_id").withColumn("split", split).drop("train_end", "promo_end")


def assign_splits(clean: DataFrame, cfg: SplitConfig = SplitConfig()) -> DataFrame:
    return label_splits(clean.select("site_id", "period_end"), site_bounds(clean, cfg))


def split_manifest(clean: DataFrame, cfg: SplitConfig = SplitConfig()) -> DataFrame:
    """Bounds and row counts per site and split, checked against the input count."""
    now, _, _ = bound_times(cfg)
    bounds = split_bounds(clean, cfg).filter(F.col("status") == "ok")
    counts = assign_splits(clean, cfg).groupBy("site_id", "split").count()
    ext = clean.groupBy("site_id").agg(F.count(F.lit(1)).alias("_n_input"), F.min("period_end").alias("data_first"), F.max("period_end").alias("data_last"))
    m = bounds.join(counts, ["site_id", "split"], "left").fillna({"count": 0}).withColumnRenamed("count", "n_rows")
    m = m.join(ext, "site_id")
    per_site = m.groupBy("site_id").agg(
        (F.min("n_rows") > 0).alias("_nonempty"), (F.sum("n_rows") == F.first("_n_input")).alias("_sums")
    )
    m = m.join(per_site, "site_id")
    return m.select(
        "site_id", "split", "start", "end", "inclusive", "n_rows", "data_first", "data_last",
        _ts(now).alias("reference_now"), (F.col("_nonempty") & F.col("_sums")).alias("split_ok"),
    )


def train_positions(features_split: DataFrame) -> DataFrame:
    """Train-split feature rows numbered ``pos`` 0.. by time per site, with ``n`` rows per site."""
    tr = features_split.filter(F.col("split") == "train")
    p = with_positions(tr, ["site_id"], ["period_end"], utc_date(F.col("period_end")))
    n = tr.groupBy("site_id").agg(F.count(F.lit(1)).alias("n_train_rows"))
    return p.join(n, "site_id")


def cv_folds_from_counts(counts: DataFrame, cfg: FoldConfig = FoldConfig()) -> DataFrame:
    """Folds from per-site train-row counts ``(site_id, n_train_rows)``."""
    n = F.col("n_train_rows")
    first_val_start = n - cfg.n_folds * cfg.val_size
    too_few = first_val_start - cfg.gap <= 0
    j = F.col("fold")
    val_end = n - (cfg.n_folds - 1 - j) * cfg.val_size
    folds = counts.select("site_id", "n_train_rows", F.when(too_few, F.array(F.lit(None).cast("int"))).otherwise(F.sequence(F.lit(0), F.lit(cfg.n_folds - 1))).alias("_f"), too_few.alias("_few"))
    folds = folds.select("site_id", "n_train_rows", "_few", F.explode("_f").alias("fold"))
    return folds.select(
        "site_id",
        F.col("fold").cast("int").alias("fold"),
        F.when(~F.col("_few"), F.lit(0).cast("long")).alias("train_start"),
        F.when(~F.col("_few"), val_end - cfg.val_size - cfg.gap).cast("long").alias("train_end"),
        F.when(~F.col("_few"), val_end - cfg.val_size).cast("long").alias("val_start"),
        F.when(~F.col("_few"), val_end).cast("long").alias("val_end"),
        F.when(F.col("_few"), "too_few_rows").otherwise("ok").alias("status"),
    )


def val_fold_of(pos: str, n: str, cfg: FoldConfig = FoldConfig()):
    """Fold whose validation block holds position ``pos`` (null if none)."""
    j = F.lit(cfg.n_folds - 1) - F.floor((F.col(n) - 1 - F.col(pos)) / cfg.val_size)
    first_val = F.col(n) - cfg.n_folds * cfg.val_size
    return F.when((F.col(pos) >= first_val) & (first_val - cfg.gap > 0), j.cast("int"))


def train_folds_of(pos: str, n: str, cfg: FoldConfig = FoldConfig()):
    """Folds whose train block holds position ``pos`` (at most ``n_folds``)."""
    first_val = F.col(n) - cfg.n_folds * cfg.val_size
    folds = F.sequence(F.lit(0), F.lit(cfg.n_folds - 1))
    return F.when(
        first_val - cfg.gap > 0,
        F.filter(folds, lambda j: F.col(pos) < F.col(n) - (cfg.n_folds - j) * cfg.val_size - cfg.gap),
    ).otherwise(F.array().cast("array<int>"))


def fold_roles(pos: str, n: str, cfg: FoldConfig = FoldConfig()):
    """Folds that read the row at ``pos`` and what for, as structs of ``fold`` and ``role``.

    'gap' rows lie between a fold's train and validation rows. Rows from ``n`` on
    follow the train split; the last fold reads them as 'promo'.
    """
    first_val = F.col(n) - cfg.n_folds * cfg.val_size

    def role(j):
        val_start = F.col(n) - (cfg.n_folds - j) * cfg.val_size
        kind = F.when(F.col(pos) >= F.col(n), "promo").when(F.col(pos) >= val_start, "val").when(F.col(pos) < val_start - cfg.gap, "train").otherwise("gap")
        return F.struct(j.cast("int").alias("fold"), kind.alias("role"))

    reads = F.filter(F.sequence(F.lit(0), F.lit(cfg.n_folds - 1)), lambda j: (F.col(pos) < F.col(n) - (cfg.n_folds - 1 - j) * cfg.val_size) | (j == cfg.n_folds - 1))
    return F.transform(F.when(first_val - cfg.gap > 0, reads), role)


def fold_summary(positions: DataFrame, folds: DataFrame) -> DataFrame:
    """Sizes and time ranges of each ok fold's train and validation blocks."""
    ok = folds.filter(F.col("status") == "ok")
    p = positions.select("site_id", "pos", "period_end")
    probes = ok.select(
        "site_id", "fold",
        F.inline(F.array(
            F.struct(F.lit("last_train_ts").alias("_what"), (F.col("train_end") - 1).alias("pos")),
            F.struct(F.lit("first_val_ts").alias("_what"), F.col("val_start").alias("pos")),
            F.struct(F.lit("last_val_ts").alias("_what"), (F.col("val_end") - 1).alias("pos")),
        )),
    )
    t = probes.join(p, ["site_id", "pos"], "left").groupBy("site_id", "fold").pivot("_what", ["last_train_ts", "first_val_ts", "last_val_ts"]).agg(F.first("period_end"))
    sizes = ok.select("site_id", "fold", (F.col("train_end") - F.col("train_start")).alias("n_train"), (F.col("val_end") - F.col("val_start")).alias("n_val"))
    return sizes.join(t, ["site_id", "fold"]).select("site_id", "fold", "n_train", "n_val", "last_train_ts", "first_val_ts", "last_val_ts")


def recent_history(train_rows: DataFrame, cfg: SequenceConfig = SequenceConfig()) -> DataFrame:
    """Train rows within ``365 * years`` days of each site's last train row."""
    last = train_rows.groupBy("site_id").agg(F.max("period_end").alias("_last"))
    cutoff = F.timestamp_micros(F.unix_micros(F.col("_last")) - F.lit(365 * cfg.years * 86400 * 1_000_000))
    return train_rows.join(last, "site_id").filter(F.col("period_end") >= cutoff).drop("_last")


def valid_anchors(positions: DataFrame, folds: DataFrame, cfg: SequenceConfig = SequenceConfig()) -> DataFrame:
    """Anchor positions whose whole history window and labels lie inside a fold's block."""
    ok = folds.filter(F.col("status") == "ok")
    blocks = ok.select(
        "site_id", "fold",
        F.inline(F.array(
            F.struct(F.lit("train").alias("role"), F.col("train_start").alias("_s"), F.col("train_end").alias("_e")),
            F.struct(F.lit("val").alias("role"), F.col("val_start").alias("_s"), F.col("val_end").alias("_e")),
        )),
    ).select("site_id", "fold", "role", (F.col("_s") + cfg.length - 1).alias("_a0"), (F.col("_e") - cfg.max_horizon).alias("_a1"))
    p = positions.select("site_id", "pos", "period_end")
    # Blocks are few per site (2 per fold); the range condition is checked after the site equi-join.
    j = p.join(blocks, (p.site_id == blocks.site_id) & (p.pos >= blocks._a0) & (p.pos < blocks._a1))
    return j.select(p.site_id, "fold", "role", "pos", "period_end")


def scoreable_origins(replay_rows: DataFrame, start=None, end=None, cap: int | None = None, max_h: int = 4) -> DataFrame:
    """Replay rows minus each site's last ``max_h`` rows, inside inclusive bounds, optionally the first ``cap`` per site.

    The replay split spans at most a few months per site, so the per-site
    windows here run over a bounded number of rows.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("site_id").orderBy("period_end")
    p = replay_rows.select("site_id", "period_end").withColumn("_later", F.lead("period_end", max_h).over(w)).filter(F.col("_later").isNotNull())
    if start is not None:
        p = p.filter(F.col("period_end") >= F.lit(start).cast("timestamp"))
    if end is not None:
        p = p.filter(F.col("period_end") <= F.lit(end).cast("timestamp"))
    if cap is not None:
        p = p.withColumn("_k", F.row_number().over(w)).filter(F.col("_k") <= cap)
    return p.select("site_id", "period_end")
