"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helioframe.llm.staging import Stage


def _large_star(edges: DataFrame) -> DataFrame:
    """Every node links its larger neighbours to the smallest of its neighbourhood."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a <> b").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Every node links itself and its smaller neighbours to the smallest of them."""
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a <> b")
    return moved.union(low.select("a", F.col("low").alias("b"))).distinct()


def _digest(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b").cast("long"))).first()
    return tuple(row)


def connected_components(edges: DataFrame, stage: Stage) -> DataFrame:
    """For each node of ``edges`` (a, b) but the smallest of its component: ``node`` and that smallest as ``component``.

    Ids are longs. A loop of an edge on itself and repeated edges do no harm; a
    table without edges gives no rows. Each round is written to shared storage,
    and only two numbers a round reach the driver. Minima are combined before
    each shuffle, so a node with very many neighbours does not load one task.
    """
    now = stage.write(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct())
    digest = _digest(now)
    while digest[0]:
        large = stage.write(_large_star(now))
        after = stage.write(_small_star(large))
        stage.drop(now, large)
        now, before, digest = after, digest, _digest(after)
        if digest == before:
            break
    return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
