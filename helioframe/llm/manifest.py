"""Merkle manifest of a text corpus: one root for all rows, and a proof for each of them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helioframe.llm.staging import Stage
from helioframe.session import ship_package
from helioframe.sources.tables import read_table

BITS = 4  # a node stands for 2 ** BITS nodes of the level below
FAN = 1 << BITS
BLOCK_LEVELS = 3  # a block of leaves is a whole subtree of so many levels
ALL_SOURCES = -1  # the tree whose leaves are the roots of the sources
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

BLOCK = "tree long, size long, block long"
NODE = "tree long, size long, at long, digest string"
PROOF = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def leaf_digest(**changed: Column) -> Column:
    """SHA-256 over the fields of a row, each with its length in bytes, so that no two rows read alike."""
    parts = []
    for name in FIELDS:
        value = changed.get(name, F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _digest(nodes: Iterable[bytes]) -> bytes:
    return sha256(b"".join(nodes)).hexdigest().encode()


def _width(size: int, level: int) -> int:
    """How many nodes a tree of ``size`` leaves has at a level."""
    return (size + (1 << BITS * level) - 1) >> BITS * level


def _subtree(leaves: list[bytes], size: int) -> list[list[bytes]]:
    """The levels of one block, leaves first, up to its only node."""
    levels = [leaves]
    while len(levels) <= BLOCK_LEVELS and _width(size, len(levels) - 1) > 1:
        below = levels[-1]
        levels.append([_digest(below[i : i + FAN]) for i in range(0, len(below), FAN)])
    return levels


def missing_nodes(tree: int, size: int, block: int, sources: int) -> Iterator[tuple[int, int, int]]:
    """The least set of nodes (tree, level, place) that lead from a whole block to the common root.

    Everything inside the block follows from its own leaves. Above it, only the
    neighbours of the nodes on its way up are missing.
    """
    for name, n, level, at in ((tree, size, BLOCK_LEVELS, block), (ALL_SOURCES, sources, 0, tree)):
        while (width := _width(n, level)) > 1:
            first = at - at % FAN
            yield from ((name, level, i) for i in range(first, min(first + FAN, width)) if i != at)
            at, level = at >> BITS, level + 1


def _block_roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        roots = []
        for size, leaves in zip(b.column("size").to_pylist(), b.column("leaves")):
            roots.append(_subtree([x.hex().encode() for x in leaves.as_py()], size)[-1][0].decode())
        yield pa.RecordBatch.from_arrays([b.column("tree"), b.column("size"), b.column("block"), pa.array(roots, pa.string())], ["tree", "size", "at", "digest"])


def _requests(sources: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.int64()) for n in ("tree", "block", "of", "level", "at")])
        for b in batches:
            rows = [(t, k, *node) for t, n, k in zip(*(b.column(c).to_pylist() for c in ("tree", "size", "block"))) for node in missing_nodes(t, n, k, sources)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 5, schema=schema)

    return run


def _block_proofs(tree: int, size: int, block: int, sources: int, root: bytes, leaves: list[bytes], received: list[bytes | None], known: dict) -> Iterator[tuple]:
    """Leaf, source root, common root, proof, recomputed root and verdict of each leaf of a block."""
    levels = _subtree(leaves, size)
    # From the block's root upwards: the nodes left and right of each node on the way.
    way, subroot, node = [], levels[-1][0], levels[-1][0]
    for name, n, level, at in ((tree, size, BLOCK_LEVELS, block), (ALL_SOURCES, sources, 0, tree)):
        while (width := _width(n, level)) > 1:
            first = at - at % FAN
            left = b"".join(known[name, level, i] for i in range(first, at))
            right = b"".join(known[name, level, i] for i in range(at + 1, min(first + FAN, width)))
            way.append((left, right))
            node = _digest((left, node, right))
            at, level = at >> BITS, level + 1
        if name == tree:
            subroot = node

    def beside(level: int, at: int) -> tuple[bytes, bytes]:
        first = at - at % FAN
        return b"".join(levels[level][first:at]), b"".join(levels[level][at + 1 : first + FAN])

    above = [b"".join(left + right for left, right in way)]
    for level in range(len(levels) - 2, 0, -1):
        above = [b"".join(beside(level, i)) + above[i >> BITS] for i in range(len(levels[level]))]
    inner = len(levels) > 1
    for i, (leaf, other) in enumerate(zip(leaves, received)):
        proof = sha256(b"".join(beside(0, i)) + above[i >> BITS] if inner else above[0]).hexdigest()
        folded = node
        if other is not None:
            folded, at = other, i
            for level in range(len(levels) - 1):
                left, right = beside(level, at)
                folded, at = _digest((left, folded, right)), at >> BITS
            for left, right in way:
                folded = _digest((left, folded, right))
        yield leaf.decode(), subroot.decode(), root.decode(), proof, folded.decode(), folded == root


def _proofs(sources: int, root: str) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string()] * 5 + [pa.bool_()]
        names = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
        for b in batches:
            for i in range(b.num_rows):
                row = {c: b.column(c)[i].as_py() for c in b.schema.names}
                known = {(n["of"], n["level"], n["at"]): n["digest"].encode() for n in row["nodes"] or ()}
                leaves = [x.hex().encode() for x in row["leaves"]]
                received = [x and x.hex().encode() for x in row["received"]]
                out = zip(*_block_proofs(row["tree"], row["size"], row["block"], sources, root.encode(), leaves, received, known))
                yield pa.RecordBatch.from_arrays([pa.array(row["ids"], pa.int64()), *(pa.array(c, k) for c, k in zip(out, kinds))], names)

    return run


def _placed(stage: Stage, leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Number the leaves inside their source, and the sources, without sorting a source in one task.

    Rows are sorted over all tasks. Each task's share of a source is a piece;
    sums over pieces, of which there are no more than tasks and sources, give the
    number of the first row of each.
    """
    order = ["source", "doc_id", "leaf"]
    rows = stage.write(leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id()))
    task = F.shiftright("row", 33)
    pieces = rows.groupBy("source", task.alias("task")).agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    own = Window.partitionBy("source")
    pieces = pieces.withColumn("size", F.sum("n").over(own)).withColumn("before", F.sum("n").over(own.orderBy("task")) - F.col("n"))
    pieces = stage.write(pieces.withColumn("new", (F.col("before") == 0).cast("long")))
    begun = pieces.groupBy("task").agg(F.sum("new").alias("k"))
    begun = begun.select("task", (F.sum("k").over(Window.orderBy("task")) - F.col("k")).alias("earlier"))  # one row a task
    number = F.col("earlier") + F.sum("new").over(Window.partitionBy("task").orderBy("first")) - 1
    pieces = stage.write(pieces.join(begun, "task").select("task", F.col("source").alias("of"), "first", "before", "size", number.alias("tree")))
    placed = rows.withColumn("task", task).join(pieces, "task").filter(F.col("source").eqNullSafe(F.col("of")))
    return placed.withColumn("at", F.col("row") - F.col("first") + F.col("before")), pieces


def _grown(stage: Stage, nodes: DataFrame, level: int, size: int) -> tuple[DataFrame, DataFrame]:
    """All levels above ``nodes`` of trees with up to ``size`` leaves, and the root of each tree."""
    every, roots = [], []

    def width(k: int) -> Column:
        return F.shiftright(F.col("size") + ((1 << BITS * k) - 1), BITS * k)

    while True:
        every.append(nodes.withColumn("level", F.lit(level).cast("long")))
        roots.append(nodes.filter(width(level) == 1))
        if _width(size, level) == 1:
            break
        run = F.array_sort(F.collect_list(F.struct("at", "digest")))
        up = nodes.filter(width(level) > 1).groupBy("tree", "size", F.shiftright("at", BITS).alias("up")).agg(run.alias("run"))
        nodes = stage.write(up.select("tree", "size", F.col("up").alias("at"), F.sha2(F.array_join("run.digest", ""), 256).alias("digest")))
        level += 1

    def together(parts: list[DataFrame]) -> DataFrame:
        out = parts[0]
        for p in parts[1:]:
            out = out.union(p)
        return out

    return together(every), together(roots)


def manifest_proofs(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """The Merkle root of all rows of ``docs``, and for each row its proof and what the proof says.

    A leaf is the SHA-256 of a row's five fields. Leaves of a source stand in
    order of ``doc_id``; 16 neighbours make a node of the next level, up to the
    source's ``subroot``. Subroots, in order of the source, likewise make ``root``.
    ``received`` gives the text as it arrived at a reader, by default ``text``
    itself: ``folded_root`` is the root that this text and the stored neighbours
    lead to, and ``verified`` tells whether that is ``root``. ``proof_sha256`` is
    the hash of all neighbours on the way up.

    Null fields are marked as such and differ from empty ones; a null source is a
    source of its own and comes first, as does a null id. Rows with equal ids
    stand in order of their leaves. Other columns are ignored. An empty table
    gives an empty result.

    Blocks of up to 4,096 leaves are whole subtrees. Each works out which nodes
    it lacks, gets them by one join, and derives everything else, all its proofs
    included, from its own leaves.
    """
    spark = docs.sparkSession
    ship_package(spark)
    stage = Stage(spark, "manifest")
    arrived = F.lit(None) if received is None else F.when(~received.eqNullSafe(F.col("text")), leaf_digest(text=received))
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    leaves = stage.write(docs.select(doc_id, "source", F.unhex(leaf_digest()).alias("leaf"), F.unhex(arrived).alias("received")))
    placed, pieces = _placed(stage, leaves)
    sources, largest = pieces.agg(F.max("tree") + 1, F.max("size")).first()
    if not sources:
        return spark.createDataFrame([], PROOF)

    block = F.shiftright("at", BITS * BLOCK_LEVELS).alias("block")
    rows = F.array_sort(F.collect_list(F.struct("at", "doc_id", "leaf", "received")))
    blocks = placed.groupBy("tree", "size", block).agg(rows.alias("rows"))
    blocks = stage.write(blocks.select("tree", "size", "block", F.col("rows.doc_id").alias("ids"), F.col("rows.leaf").alias("leaves"), F.col("rows.received").alias("received")))
    lowest = stage.write(blocks.select("tree", "size", "block", "leaves").mapInArrow(_block_roots, NODE))
    inner, subroots = _grown(stage, lowest, BLOCK_LEVELS, largest)
    tops = subroots.select(F.lit(ALL_SOURCES).cast("long").alias("tree"), F.lit(sources).cast("long").alias("size"), F.col("tree").alias("at"), "digest")
    outer, top = _grown(stage, stage.write(tops), 0, sources)
    root = top.first().digest

    nodes = inner.union(outer).select(F.col("tree").alias("of"), "level", "at", "digest")
    lacking = blocks.select("tree", "size", "block").mapInArrow(_requests(sources), "tree long, block long, of long, level long, at long")
    fetched = lacking.join(nodes, ["of", "level", "at"]).groupBy("tree", "block").agg(F.collect_list(F.struct("of", "level", "at", "digest")).alias("nodes"))
    return stage.finish(blocks.join(fetched, ["tree", "block"], "left").mapInArrow(_proofs(sources, root), PROOF))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Proofs for all ``documents``, where every fifth arrives with its capitals A-Z in lower case."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return manifest_proofs(read_table(spark, folder, "documents"), F.when(changed, F.translate("text", upper, lower)).otherwise(F.col("text")))
