"""Mixing sources to target weights along a curriculum."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helioframe.llm.staging import Stage
from helioframe.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Mix:
    """How much of each source a mix takes, and when.

    ``weights`` go to the sources in the order of their names, again and again.
    The mix has ``amount`` times the words of all sources and takes at most
    ``most`` times the words of one. ``slopes`` go round likewise: over the
    training time from 0 to 1 a source's share rises (or falls, below 0) in a
    straight line from ``1 - slope`` to ``1 + slope`` times its mean.
    """

    weights: Sequence[float] = (5, 2, 1)
    slopes: Sequence[float] = (-0.5, 0.0, 0.5)
    amount: float = 1.5
    most: float = 2.0
    bucket_rows: int = 500


def _in_turn(values: Sequence[float], at: Column) -> Column:
    return F.element_at(F.array(*(F.lit(float(v)) for v in values)), (at % len(values) + 1).cast("int"))


def source_targets(sized: DataFrame, cfg: Mix) -> DataFrame:
    """Per ``source``: rows, ``source_size``, ``slope`` and ``target`` words.

    Sources stand in the order of their names by code point, null last. A
    target is the water level times the weight, up to the cap; the level is
    found from running sums over sources in the order in which they reach
    their caps. The windows run over one row for each source.
    """
    sums = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    # Strings compare by their UTF-8 bytes, which is the order of their code points.
    at = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    ranked = sums.select("*", _in_turn(cfg.weights, at).alias("weight"), _in_turn(cfg.slopes, at).alias("slope"))
    all_rows = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_cap = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    full = F.coalesce(F.sum(F.col("source_size") * cfg.most).over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    level = (F.col("total") * cfg.amount - full) / open_weight
    leveled = ranked.withColumn("total", F.sum("source_size").over(all_rows)).withColumn("level", level)
    # The level holds from the first source on that stays under its cap.
    under = F.when(F.col("level") * F.col("weight") <= F.col("source_size") * cfg.most, F.col("level"))
    final = F.coalesce(F.first(under, ignorenulls=True).over(by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)), F.lit(float("inf")))
    return leveled.withColumn("final", final).select("source", "n", "source_size", "slope", F.least(F.col("final") * F.col("weight"), F.col("source_size") * F.lit(cfg.most)).alias("target"))


def curriculum_time(done: Column, slope: Column) -> Column:
    """Training time at which a source has given the share ``done`` of its target.

    The share given by time t is the integral of the schedule,
    ``(1 - slope) t + slope t**2``; this solves it for t.
    """
    start = 1 - slope
    return 2 * done / (start + F.sqrt(start * start + 4 * slope * done))


NEW = ("size", "source_size", "target", "taken", "positions")


def _sized(docs: DataFrame, *carried: Column) -> DataFrame:
    """``doc_id``, ``source`` and the words of the whole text as ``size``, with other columns as one ``_row``, so that their names can't clash with those used here."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select(F.struct(*carried).alias("_row"), "doc_id", "source", size.alias("size"))


def _planned(rows: DataFrame, sizes: DataFrame, cfg: Mix) -> DataFrame:
    """``rows`` as made by ``_sized`` with their place in the mix; all sums come from ``sizes``, the same rows without texts."""
    targets = source_targets(sizes, cfg)
    buckets = F.greatest(F.lit(1), F.ceil(F.col("n") / cfg.bucket_rows)).cast("long")

    def keyed(df: DataFrame) -> DataFrame:
        placed = df.withColumn("_draw", F.xxhash64(F.lit(11), "doc_id", "size")).withColumnRenamed("source", "_source")
        # Sources are few, so their table goes to the texts and not the texts to it.
        placed = placed.join(F.broadcast(targets), F.col("_source").eqNullSafe(F.col("source"))).drop("_source")
        # Numbers stand for the sources here, so that a null source needs no special join.
        return placed.withColumns({"_bucket": F.floor(F.shiftrightunsigned("_draw", 11) / F.lit(2.0**53) * buckets), "_key": F.xxhash64(F.col("source").isNull(), "source")})

    def starts(keys: list[str], order_by: list[str]) -> Column:
        rows_before = Window.partitionBy(*keys).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("size").over(rows_before), F.lit(0))

    before = keyed(sizes).groupBy("_key", "_bucket").agg(F.sum("size").alias("size")).select("_key", "_bucket", starts(["_key"], ["_bucket"]).alias("_before"))
    middle = F.col("_before") + starts(["_key", "_bucket"], ["_draw", "doc_id", "size"]) + F.col("size") / 2
    passes = F.array(*(F.lit(k) for k in range(math.ceil(cfg.most))))
    reads = F.transform(passes, lambda k: F.col("_middle") + k * F.col("source_size"))
    times = F.transform(F.filter(reads, lambda x: (x < F.col("target")) & (F.col("size") > 0)), lambda x: curriculum_time(x / F.col("target"), F.col("slope")))
    return (
        keyed(rows)
        .join(before, ["_key", "_bucket"])
        .withColumn("_middle", middle)
        .withColumn("positions", times)
        .withColumn("taken", F.size("positions") * F.col("size"))
        .select("_row", "doc_id", *NEW)
    )


def _plan(docs: DataFrame, columns: Sequence[str], cfg: Mix) -> DataFrame:
    rows = _sized(docs, *(F.col(c) for c in columns))
    return _planned(rows, Stage(docs.sparkSession, "mix").write(rows.drop("_row")), cfg)


def plan_mix(docs: DataFrame, cfg: Mix = Mix()) -> DataFrame:
    """``docs`` with its place in the mix: ``size``, ``source_size``, ``target``, ``taken`` and ``positions``.

    ``size`` counts the words of the whole text; ``taken`` is ``size`` times the
    number of ``positions``, the training times from 0 to 1 at which the
    document is read, 0 to 2 of them with the default cap. Each source goes
    through its documents in a random order that reruns repeat, as often as its
    target asks, and stops at the document in whose middle the target lies.

    Null or blank texts have size 0 and are never read. A null source is a
    source of its own. Rows with a null id are mixed like others; repeated rows
    are rows of their own. An empty table gives an empty result. Columns of
    ``docs`` with one of the new names are replaced.

    Running sums go over buckets of about ``bucket_rows`` rows and then inside
    each, so no task gets a whole source. Sizes are written to shared storage
    first, so the sums don't read the texts again.
    """
    others = [c for c in docs.columns if c not in NEW]
    return _plan(docs, others, cfg).select(*(F.col("_row")[c].alias(c) for c in others), *NEW)


def in_training_order(planned: DataFrame) -> DataFrame:
    """A row for each time that a row of ``planned`` is read, range-sorted by that time."""
    return planned.withColumn("_time", F.explode("positions")).orderBy("_time", "doc_id")


def mixed(docs: DataFrame, cfg: Mix = Mix()) -> DataFrame:
    """The mix itself: the columns of ``docs``, a row for each time that a document is read, in training order."""
    return in_training_order(_plan(docs, docs.columns, cfg)).select("_row.*")


def mix_places(docs: DataFrame, cfg: Mix = Mix()) -> DataFrame:
    """What the mix reads of each row of ``docs``, and where in the training order.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``,
    ``positions`` as in ``plan_mix`` and ``places``, the numbers of the row's reads in
    the mix, from 0 on. The mix is sorted like ``mixed``, with numbers in place of
    texts, and ``taken`` adds up what is read there.
    """
    stage = Stage(docs.sparkSession, "mix")
    # Ids may repeat, so each row gets a number of its own, which the written table keeps.
    sizes = stage.write(_sized(docs).select("doc_id", "source", "size", F.monotonically_increasing_id().alias("_n")))
    plan = stage.write(_planned(sizes.select(F.struct("_n").alias("_row"), "doc_id", "source", "size"), sizes, cfg).select("_row._n", "doc_id", *NEW))
    # These ids hold the number of the sorted partition and, in the low 33 bits, that of the row in it.
    mix = stage.write(in_training_order(plan).select("_n", "size", F.monotonically_increasing_id().alias("_at")))
    part = F.shiftright("_at", 33).alias("_part")
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = mix.groupBy(part).agg(F.count(F.lit(1)).alias("_rows")).select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_first"))
    numbered = mix.select("_n", "size", part, F.col("_at").bitwiseAND(F.lit(2**33 - 1)).alias("_at")).join(F.broadcast(parts), "_part")
    reads = numbered.groupBy("_n").agg(F.sum("size").alias("taken"), F.sort_array(F.collect_list(F.col("_first") + F.col("_at"))).alias("places"))
    return plan.drop("taken").join(reads, "_n", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "positions", F.coalesce("places", F.array().cast("array<long>")).alias("places")
    )


def mixed_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """How often the mix reads each of ``documents``, and when."""
    return mix_places(read_table(spark, folder, "documents"))
