"""Near-duplicate documents: MinHash with banding, signature verification, exact confirmation, components."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.llm.components import connected_components
from helioframe.llm.groups import in_tiles, smallest_reachable, whole_groups
from helioframe.llm.memory import tidy
from helioframe.llm.staging import Stage
from helioframe.llm.wordhash import U, binary_column, list_column, mix, ngrams, slices, words_of
from helioframe.session import ship_package
from helioframe.sources.tables import read_table


@dataclass(frozen=True)
class NearDedup:
    """Settings of the near-duplicate search.

    Two documents are linked when ``100 * shared >= percent * united`` for
    their sets of ``shingle_words``-word shingles. With 32 bands of 4 minima a
    pair at a similarity of 0.75 shares no band with a chance of 5 in a million,
    more similar pairs with less. ``slack`` is how far the estimate from the
    signatures may fall below the threshold before a pair is given up: four
    standard errors. Ids of documents with likely partners are broadcast up to
    ``broadcast_rows`` of them, 24 bytes each, so that other texts stay where
    they are; beyond that the texts are shuffled.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    rows: int = 4
    slack: float = 0.16
    block_rows: int = 256
    broadcast_rows: int = 1_000_000

    @property
    def minima(self) -> int:
        return self.bands * self.rows


def shingle_sets(column: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending, with the bounds of the texts."""
    w = words_of(column, fold_case=True)
    n = w.counts
    grams = ngrams(w.hash, k)
    owner = w.text
    whole = owner[: len(grams)] == owner[len(w.hash) - len(grams) :]
    grams = grams[whole]
    sizes = np.maximum(n - k + 1, 0)
    short = np.flatnonzero((n > 0) & (n < k))
    if len(short):
        # A text with fewer words is one shingle: all its words, marked by their number.
        only = np.array([mix(ngrams(w.hash[w.first[d] : w.first[d + 1]], int(n[d])) + U(n[d]))[0] for d in short], U)
        grams = np.insert(grams, np.cumsum(sizes)[short], only)
        sizes[short] = 1
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    for a, b in zip(bounds[:-1], bounds[1:]):
        grams[a:b].sort()
    fresh = np.ones(len(grams), bool)
    fresh[1:] = grams[1:] != grams[:-1]
    fresh[bounds[:-1][sizes > 0]] = True
    return grams[fresh], np.concatenate(([0], np.cumsum(fresh)))[bounds]


def sketches(cfg: NearDedup) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per document: size and fingerprint of its shingle set, band keys, and one byte of each minimum."""
    rng = np.random.default_rng(7)
    factor = rng.integers(0, 2**63, cfg.minima, dtype=U) * U(2) + U(1)
    shift = rng.integers(0, 2**64, cfg.minima, dtype=U)
    weights = rng.integers(0, 2**63, cfg.rows, dtype=U) * U(2) + U(1)
    band = np.arange(cfg.bands, dtype=U)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for b in slices(whole, "text"):
                grams, bounds = shingle_sets(b.column("text"), cfg.shingle_words)
                size = np.diff(bounds)
                full = np.flatnonzero(size)
                at = bounds[:-1][full]
                minima = np.empty((len(full), cfg.minima), U)
                prints = np.zeros((2, b.num_rows), U)
                if len(full):
                    room = np.empty_like(grams)
                    for k in range(cfg.minima):
                        np.multiply(grams, factor[k], out=room)
                        np.add(room, shift[k], out=room)
                        minima[:, k] = np.minimum.reduceat(room, at)
                    prints[0, full] = np.add.reduceat(mix(grams), at)
                    prints[1, full] = np.add.reduceat(mix(grams ^ U(0x5851F42D4C957F2D)), at)
                minima >>= U(32)
                keys = mix((minima.reshape(len(full), cfg.bands, cfg.rows) * weights).sum(2, dtype=U) * U(cfg.bands) + band)
                per = np.zeros(b.num_rows + 1, np.int64)
                per[1:][full] = cfg.bands
                low = np.zeros((b.num_rows, cfg.minima), np.uint8)
                low[full] = minima & U(255)
                yield pa.RecordBatch.from_arrays(
                    [b.column("doc_id"), pa.array(size, pa.int64()), *(pa.array(p.view(np.int64)) for p in prints), list_column(keys.ravel().view(np.int64), np.cumsum(per), pa.int64()), binary_column(low)],
                    ["doc_id", "n_shingles", "print_a", "print_b", "keys", "minima"],
                )

    return run


SKETCH = "doc_id long, n_shingles long, print_a long, print_b long, keys array<long>, minima binary"


def _forest(ids: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what a matrix of links connects, one for each member but the smallest."""
    low = smallest_reachable(linked, ids)
    more = ids != low
    return ids[more], low[more]


def _links(cfg: NearDedup, judge: Callable[[pa.Table], np.ndarray]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links among the rows of each tile; ``judge`` tells which rows of one tile are linked."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t, bounds in whole_groups(batches, "tile"):
            ids = t.column("doc_id").to_numpy()
            found = [_forest(ids[a:b], judge(t.slice(a, b - a))) for a, b in zip(bounds[:-1], bounds[1:]) if b - a > 1]
            if found:
                a, b = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return run


def alike_signatures(cfg: NearDedup) -> Callable[[pa.Table], np.ndarray]:
    """Rows whose minima agree about as often as the threshold asks; a byte agrees by chance once in 256."""
    least = (cfg.percent / 100 - cfg.slack) * cfg.minima

    def judge(t: pa.Table) -> np.ndarray:
        m = np.frombuffer(b"".join(t.column("minima").to_pylist()), np.uint8).reshape(t.num_rows, cfg.minima)
        return np.stack([np.count_nonzero(m == row, axis=1) >= least for row in m])

    return judge


def alike_sets(cfg: NearDedup) -> Callable[[pa.Table], np.ndarray]:
    """Rows whose full shingle sets reach the threshold, by exact intersection sizes."""

    def judge(t: pa.Table) -> np.ndarray:
        sets = [np.frombuffer(x, U) for x in t.column("shingles").to_pylist()]
        size = np.array([len(s) for s in sets])
        if len(sets) == 2:
            shared = np.zeros((2, 2), np.int64)
            shared[0, 1] = shared[1, 0] = len(np.intersect1d(*sets, assume_unique=True))
        else:
            _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
            rank = np.cumsum(count > 1) - 1
            row = np.repeat(np.arange(len(sets)), size)
            row, column = row[count[column] > 1], rank[column[count[column] > 1]]
            order = np.argsort(column, kind="stable")
            row, column = row[order], column[order]
            shared = np.zeros((len(sets), len(sets)))
            for low in range(0, int(rank[-1]) + 1, 4096):
                a, b = np.searchsorted(column, (low, low + 4096))
                part = np.zeros((len(sets), 4096), np.float32)
                part[row[a:b], column[a:b] - low] = 1
                shared += part @ part.T
        return 100 * shared >= cfg.percent * (size[:, None] + size[None, :] - shared)

    return judge


def _with_sets(cfg: NearDedup) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for b in slices(whole, "text"):
                grams, bounds = shingle_sets(b.column("text"), cfg.shingle_words)
                raw = pa.Array.from_buffers(pa.binary(), b.num_rows, [None, pa.py_buffer((bounds * 8).astype(np.int32).tobytes()), pa.py_buffer(grams.tobytes())])
                yield pa.RecordBatch.from_arrays([b.column("doc_id"), b.column("cluster"), b.column("n"), raw], ["doc_id", "cluster", "n", "shingles"])

    return run


def _in_tile_order(df: DataFrame) -> DataFrame:
    return df.repartition("tile").sortWithinPartitions("tile")


def near_duplicates(docs: DataFrame, cfg: NearDedup = NearDedup()) -> DataFrame:
    """Groups of near-duplicate documents.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns one
    row per input row: ``doc_id``, ``n_shingles`` (distinct shingles of the whole
    text, A-Z taken as a-z), ``component_id`` (smallest id that links reach, its
    own included) and ``kept`` (whether that is its own).

    - Null or blank text: no shingles, linked with nothing.
    - Null id: such a row counts its shingles, links with nothing, has a null
      component and is kept.
    - Repeated ids: each row is judged by its own text, so of two different
      texts under one id one can be kept and the other not.
    - An empty table gives an empty result.

    Equal shingle sets are first reduced to the smallest id, so copies cost
    nothing later. Documents that share a band are compared by signature in
    tiles of bounded size, and each tile returns at most one link a document,
    not all pairs. What those links join is then compared by full sets in the
    same way, so the links that count are exact.
    """
    spark = docs.sparkSession
    ship_package(spark)
    stage = Stage(spark, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketch = stage.write(texts.mapInArrow(tidy(sketches(cfg)), SKETCH))
    named = sketch.filter("doc_id is not null and n_shingles > 0")
    classes = stage.write(named.groupBy("print_a", "print_b").agg(F.min("doc_id").alias("first_id")))
    firsts = stage.write(
        named.join(classes, ["print_a", "print_b"]).filter("doc_id = first_id").dropDuplicates(["print_a", "print_b"]).select("doc_id", "keys", "minima")
    )

    banded = firsts.select("doc_id", F.explode("keys").alias("key"))
    shared = (
        banded.groupBy("key")
        .agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("low"), F.bit_xor(F.xxhash64("doc_id")).alias("members"))
        .filter("n > 1")
        # The same documents often share several bands; one of them is enough.
        .groupBy("n", "low", "members")
        .agg(F.min("key").alias("key"))
        .select("key", "n")
    )
    members = stage.write(banded.join(shared, "key")).join(firsts.select("doc_id", "minima"), "doc_id")
    tiles = in_tiles(members, "key", "n", F.col("doc_id"), 4 * cfg.block_rows).select("tile", "doc_id", "minima")
    likely = _in_tile_order(tiles).mapInArrow(tidy(_links(cfg, alike_signatures(cfg))), "a long, b long")
    found = connected_components(likely, stage)

    roots = found.select(F.col("component").alias("node"), "component").distinct()
    cluster = found.union(roots).withColumnsRenamed({"node": "doc_id", "component": "cluster"})
    sizes = cluster.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))
    cluster = stage.write(cluster.join(sizes, "cluster"))
    if cluster.count() <= cfg.broadcast_rows:
        cluster = F.broadcast(cluster)
    sets = texts.join(cluster, "doc_id").mapInArrow(tidy(_with_sets(cfg)), "doc_id long, cluster long, n long, shingles binary")
    tiles = in_tiles(sets, "cluster", "n", F.col("doc_id"), cfg.block_rows).select("tile", "doc_id", "shingles")
    sure = _in_tile_order(tiles).mapInArrow(tidy(_links(cfg, alike_sets(cfg))), "a long, b long")
    joined = connected_components(sure, stage).withColumnRenamed("node", "first_id")

    ends = classes.join(joined, "first_id", "left").select("print_a", "print_b", F.coalesce("component", "first_id").alias("component_id"))
    result = (
        sketch.select("doc_id", "n_shingles", "print_a", "print_b")
        .join(ends, ["print_a", "print_b"], "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
    return stage.finish(result)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``."""
    return near_duplicates(read_table(spark, folder, "documents"))
