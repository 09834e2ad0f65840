"""Prefix tree of conversations: which beginnings they share, and what a cache of them would save."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helioframe.llm.staging import Stage
from helioframe.session import ship_package
from helioframe.sources.tables import read_table

NODE = ["x", "y", "depth"]  # two independent hashes of all turns so far, and their number
END_BITS = 12  # ends are listed in parts, one for each range of so many bits of the conversation's id
NO_ENDS = sha256(b"").hexdigest()


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """One row a turn: ``conv_id``, its place ``at`` from 0, a digest of role and text, and the bytes of the text.

    Turns stand in order of ``turn``, null first; equal numbers in order of the
    digest. A null role or text counts as empty. Rows without ``conv_id`` belong to
    no conversation and are left out. Other columns are ignored.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    rows = conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").alias("turn"), F.unhex(said).alias("said"), F.octet_length(text).cast("long").alias("bytes"))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "said"))
    return rows.select("conv_id", (place - 1).alias("at"), "said", "bytes")


def with_shared_openings(turns: DataFrame, opener: Column, length: Column, longest: int) -> DataFrame:
    """Conversations whose first ``length`` turns are those of the conversation ``opener``.

    Both are expressions over ``conv_id``, and ``length`` is at most ``longest``.
    Own turns follow after the first ``length``. An opener that has fewer turns
    gives all it has; an absent one gives none. Returns ``turns`` in order of
    (``part``, ``at``), and for each conversation one row of part 0 without a turn.
    """
    ids = turns.select("conv_id").distinct()
    heads = turns.filter(F.col("at") < longest).select(F.col("conv_id").alias("opener"), "at", "said", "bytes")
    opened = ids.select("conv_id", opener.alias("opener"), length.alias("length")).join(heads, "opener").filter("at < length")
    start = ids.select("conv_id", F.lit(0).alias("part"), F.lit(0).alias("at"), F.lit(None).cast("binary").alias("said"), F.lit(0).cast("long").alias("bytes"))
    own = turns.filter(F.col("at") >= length)
    return start.union(opened.select("conv_id", F.lit(1), "at", "said", "bytes")).union(own.select("conv_id", F.lit(2), "at", "said", "bytes"))


def _end_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the joined lists of each node, from a stream sorted by node; only one hash state is held."""
    last, state = None, None

    def row(done: list) -> pa.RecordBatch:
        x, y, depth, prints = zip(*done)
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()), pa.array(y, pa.int64()), pa.array(depth, pa.int64()), pa.array(prints, pa.string())], [*NODE, "ends"])

    for b in batches:
        done = []
        for *node, listed in zip(*(b.column(c).to_pylist() for c in (*NODE, "listed"))):
            if node == last:
                state.update(b",")
            else:
                if state:
                    done.append((*last, state.hexdigest()))
                last, state = node, sha256()
            state.update(listed.encode())
        if done:
            yield row(done)
    if state:
        yield row([(*last, state.hexdigest())])


def prefix_tree(turns: DataFrame) -> DataFrame:
    """The tree of all common beginnings of conversations.

    ``turns`` has for each turn ``conv_id``, ``part`` and ``at`` (its order), ``said``
    (a digest of what is said) and ``bytes``; a conversation has one more row,
    before all others, without ``said``. Each different beginning is a node, from
    the empty one down. Returned for each: ``conv_id``, the smallest conversation
    that begins so; ``depth``, its turns; ``parent_conv_id``; ``n_convs``, how many
    begin so; ``n_children``; ``n_leaves``, the childless nodes below, itself
    included; ``saved_tokens``, the bytes that needn't be read again where a
    beginning is stored once, over the node and all below; ``ends_sha256``, the hash
    of the list of conversations that end here. Without conversations there are
    no nodes.

    Equal conversations are first put together as one sequence with a weight and
    a list of ends. Only sequences are cut into beginnings, so thousands of copies
    cost as much as one. Sequences that are no beginning of another are the leaves.
    """
    spark = turns.sparkSession
    ship_package(spark)
    stage = Stage(spark, "turn-tree")
    so_far = Window.partitionBy("conv_id").orderBy("part", "at")
    turns = turns.withColumn("depth", F.row_number().over(so_far).cast("long") - 1)
    # Which turn stands where, as a set: the hash of a beginning is that of the one before and one more turn.
    x, y = (F.when(F.col("said").isNull(), 0).otherwise(F.xxhash64(*c)) for c in (("depth", "said"), ("said", "depth")))
    turns = turns.withColumn("x0", x).withColumn("y0", y).withColumn("x", F.bit_xor("x0").over(so_far)).withColumn("y", F.bit_xor("y0").over(so_far))
    turns = stage.write(turns.select("conv_id", *NODE, F.col("x").bitwiseXOR(F.col("x0")).alias("px"), F.col("y").bitwiseXOR(F.col("y0")).alias("py"), "bytes"))

    ends = turns.groupBy("conv_id").agg(F.max(F.struct("depth", "x", "y")).alias("end")).select("conv_id", "end.*")
    listed = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    ends = stage.write(ends.groupBy(*NODE, F.shiftright("conv_id", END_BITS).alias("range")).agg(listed.alias("listed"), F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n")))
    sequences = stage.write(ends.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.sum("n").alias("weight")))
    prints = ends.select(*NODE, "range", "listed").repartition(*NODE).sortWithinPartitions(*NODE, "range").mapInArrow(_end_digests, "x long, y long, depth long, ends string")

    of_sequence = sequences.select("conv_id", "weight", F.col("depth").alias("last"))
    paths = stage.write(turns.join(of_sequence, "conv_id"))
    begun = paths.filter("depth < last").select(*NODE).distinct()
    leaves = sequences.join(begun, NODE, "left_anti").select("conv_id", F.lit(1).cast("long").alias("leaf"))
    paths = stage.write(paths.join(leaves, "conv_id", "left"))
    nodes = stage.write(paths.groupBy(*NODE, "px", "py").agg(
        F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"),
        F.min(F.when(F.col("leaf") == 1, F.col("conv_id"))).alias("leaf_id"), F.max("bytes").alias("bytes"),
    ))
    # Each node's own saving is booked on one leaf below it. Sums up the way from each leaf, then over leaves, reach all nodes above.
    booked = nodes.select(F.col("leaf_id").alias("conv_id"), "depth", ((F.col("n_convs") - 1) * F.col("bytes")).alias("saving"))
    upwards = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    below = paths.filter("leaf = 1").select("conv_id", *NODE).join(booked, ["conv_id", "depth"], "left")
    saved = below.withColumn("saving", F.sum(F.coalesce("saving", F.lit(0))).over(upwards)).groupBy(*NODE).agg(F.sum("saving").alias("saved_tokens"))
    children = nodes.filter("depth > 0").groupBy(F.col("px").alias("x"), F.col("py").alias("y"), (F.col("depth") - 1).alias("depth")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("x").alias("px"), F.col("y").alias("py"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id"))
    tree = nodes.join(saved, NODE).join(children, NODE, "left").join(prints, NODE, "left").join(parents, ["px", "py", "depth"], "left")
    return stage.finish(tree.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved_tokens", F.coalesce("ends", F.lit(NO_ENDS)).alias("ends_sha256"),
    ))


def shared_openings(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix tree of all ``conversations``, each opened with up to eight turns of the first of its five neighbours."""
    conv = F.col("conv_id")
    stage = Stage(spark, "turns")
    turns = stage.write(ordered_turns(read_table(spark, folder, "conversations")))
    tree = prefix_tree(with_shared_openings(turns, conv - conv % 5, (F.crc32(conv.cast("string")) % 9).cast("int"), 8))
    stage.drop(turns)
    return tree
