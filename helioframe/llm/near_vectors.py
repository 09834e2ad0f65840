"""Near-duplicate embeddings by 8-bit tile products with error bounds."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.llm.components import connected_components
from helioframe.llm.groups import in_tiles, whole_groups
from helioframe.llm.staging import Stage
from helioframe.session import ship_package
from helioframe.sources.tables import read_table


@dataclass(frozen=True)
class Alike:
    """Vectors are linked from a cosine of ``least`` on. A tile compares two blocks of about ``block_rows`` vectors."""

    least: float = 0.9
    block_rows: int = 4096


def quantised(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors, their 8-bit codes, the scale of each, and the length of what the codes leave out."""
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    scale = np.abs(unit).max(1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    return unit, codes, scale, np.linalg.norm(unit - codes * scale[:, None], axis=1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of 8-bit codes; 1,024 products of them fit the 24 bits of a float."""
    total = a[:, :1024].astype(np.float32) @ b[:, :1024].astype(np.float32).T
    for k in range(1024, a.shape[1], 1024):
        total = total + (a[:, k : k + 1024].astype(np.float32) @ b[:, k : k + 1024].astype(np.float32).T).astype(np.float64)
    return total


class _Joined:
    """Disjoint sets over positions 0 to n - 1, each known by its smallest position."""

    def __init__(self, n: int):
        self.low = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.low[a], self.low[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.low, np.maximum(x, y), np.minimum(x, y))
            while (self.low[self.low] != self.low).any():
                self.low = self.low[self.low]


def linked_pairs(x: np.ndarray, y: np.ndarray, qx: tuple, qy: tuple, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``x`` and ``y`` of the pairs with a cosine of ``least`` or more.

    With unit vectors u = s q + e, the product of codes is off by at most
    |e_u| + |e_v| + |e_u||e_v|. Only pairs for which that could matter are
    computed in full.
    """
    (_, a, sa, ea), (_, b, sb, eb) = qx, qy
    near = _products(a, b) * sa[:, None].astype(np.float32) * sb[None, :].astype(np.float32)
    ea, eb = ea.astype(np.float32), eb.astype(np.float32)
    off = (1 + ea)[:, None] * (1 + eb)[None, :] - 1 + np.float32(4e-6)
    i, j = np.nonzero(near + off >= least)
    cosine = np.empty(len(i))
    for k in range(0, len(i), 1 << 16):
        p, q = qx[0][i[k : k + (1 << 16)]], qy[0][j[k : k + (1 << 16)]]
        cosine[k : k + (1 << 16)] = np.einsum("ij,ij->i", p, q)
    sure = cosine >= least
    # Where rounding could decide, by the definition itself.
    for k in np.flatnonzero(np.abs(cosine - least) < 1e-12):
        p, q = x[i[k]], y[j[k]]
        sure[k] = p @ q / np.sqrt((p @ p) * (q @ q)) >= least
    return i[sure], j[sure]


def _tile_links(cfg: Alike, step: int = 1024) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each vector of a tile: how many it links with, copies counted, and the smallest id that links reach."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t, bounds in whole_groups(batches, "tile"):
            for low, high in zip(bounds[:-1], bounds[1:]):
                tile = t.slice(low, high - low).sort_by("vec_id").combine_chunks()
                ids, block, copies = (tile.column(c).to_numpy() for c in ("vec_id", "block", "copies"))
                flat = tile.column("embedding").combine_chunks().flatten().to_numpy()
                x = flat.reshape(len(ids), -1).astype(np.float64)
                parts = quantised(x)
                sets, links = _Joined(len(ids)), np.zeros(len(ids), np.int64)
                one = (block == block[0]).all()
                for r in range(0, len(ids), step):
                    for c in range(r, len(ids), step):
                        rows, cols = slice(r, r + step), slice(c, c + step)
                        i, j = linked_pairs(x[rows], x[cols], tuple(p[rows] for p in parts), tuple(p[cols] for p in parts), cfg.least)
                        i, j = i + r, j + c
                        # Each pair once; those inside a block belong to the tile of that block alone.
                        mine = (i < j) & (one | (block[i] != block[j]))
                        i, j = i[mine], j[mine]
                        links += np.bincount(i, copies[j], len(ids)).astype(np.int64) + np.bincount(j, copies[i], len(ids)).astype(np.int64)
                        sets.join(i, j)
                some = links > 0
                yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(links[some]), pa.array(ids[sets.low][some])], ["vec_id", "links", "low"])

    return run


def near_vectors(vectors: DataFrame, cfg: Alike = Alike()) -> DataFrame:
    """Groups of vectors with a high cosine.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Returns one row for each input row: ``vec_id``, ``n_links`` (other vectors
    linked directly, copies counted), ``component_id`` (smallest id that links
    reach, its own included) and ``kept`` (whether that is its own).

    - A vector that is null, empty or zero, or holds null or non-finite
      components, links with nothing. Vectors of unlike length do not link.
    - Null id: links with nothing, null component, kept.
    - Repeated rows: copies of each other, linked like others.
    - An empty table gives an empty result.

    Equal vectors are reduced to the smallest id first. The rest are compared in
    tiles of two blocks; a tile returns at most one row a vector. The work grows
    with the square of the different vectors, divided over all tiles.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    stage = Stage(spark, "near-vectors")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    fit = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("vec_id").isNotNull() & F.coalesce(F.forall("embedding", fit) & F.exists("embedding", lambda x: x != 0), F.lit(False))
    classes = stage.write(rows.filter(usable).groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies")))
    named = classes.select(F.col("first_id").alias("vec_id"), "copies", "embedding", F.size("embedding").cast("long").alias("dim"))
    sizes = named.groupBy("dim").agg(F.count(F.lit(1)).alias("n"))
    tiles = in_tiles(named.join(sizes, "dim"), "dim", "n", F.col("vec_id"), cfg.block_rows).select("tile", "block", "vec_id", "copies", "embedding")
    found = stage.write(tiles.repartition("tile").sortWithinPartitions("tile").mapInArrow(_tile_links(cfg), "vec_id long, links long, low long"))
    joined = connected_components(found.select(F.col("vec_id").alias("a"), F.col("low").alias("b")), stage)
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    ends = (
        classes.join(links.withColumnRenamed("vec_id", "first_id"), "first_id", "left")
        .join(joined.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "first_id").alias("component"))
    )
    keyed = rows.withColumn("key", F.when(usable, F.col("embedding"))).join(ends.withColumnRenamed("embedding", "key"), "key", "left")
    return keyed.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))
    )


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all ``embeddings``."""
    return near_vectors(read_table(spark, folder, "embeddings"))
