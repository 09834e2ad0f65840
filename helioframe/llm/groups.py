"""Whole groups of rows from a sorted Arrow stream, and the split of large groups into pairs of blocks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_tiles(df: DataFrame, group: str, size: str, member: Column, block_rows: int) -> DataFrame:
    """Give each row a ``tile``, such that any two rows of a group share at least one.

    A group of up to two blocks is one tile. A larger one is dealt into blocks
    by the hash of ``member``, and each pair of blocks is a tile, a block with
    itself too: no tile has more than two blocks, and a row is copied once for
    each block of its group. ``block`` tells which one is its own.
    """
    blocks = F.when(F.col(size) <= 2 * block_rows, F.lit(1)).otherwise(F.ceil(F.col(size) / block_rows)).cast("int")
    mine = F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    return (
        df.withColumn("_blocks", blocks)
        .withColumn("block", mine)
        .withColumn("_other", other)
        .withColumn("tile", F.xxhash64(F.col(group), F.least("block", "_other"), F.greatest("block", "_other")))
        .drop("_blocks", "_other")
    )


def whole_groups(batches: Iterable[pa.RecordBatch], key: str, rows: int = 4096) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold only whole groups of a stream sorted by ``key``, with the bounds of the groups."""
    held: list[pa.RecordBatch] = []
    n = 0

    def ready(last: bool) -> tuple[pa.Table, np.ndarray, pa.Table]:
        t = pa.Table.from_batches(held).combine_chunks()
        keys = t.column(key).to_numpy()
        bounds = np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))
        if not last:
            bounds = bounds[:-1]
        return t.slice(0, bounds[-1]), bounds, t.slice(bounds[-1])

    for b in batches:
        if not b.num_rows:
            continue
        held.append(b)
        n += b.num_rows
        if n >= rows:
            t, bounds, rest = ready(False)
            if len(bounds) > 1:
                yield t, bounds
            held, n = rest.to_batches(), 0
    if held:
        t, bounds, _ = ready(True)
        yield t, bounds


def smallest_reachable(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each member of a small group the smallest id that its links reach; ``linked`` is a symmetric matrix."""
    order = np.argsort(ids, kind="stable")
    near = linked[np.ix_(order, order)].copy()
    np.fill_diagonal(near, True)
    label = near.argmax(1)
    while True:
        best = label.copy()
        rows, cols = np.nonzero(near & (label[None, :] < label[:, None]))
        if not len(rows):
            break
        np.minimum.at(best, rows, label[cols])
        label = best[best]
    out = np.empty(len(ids), ids.dtype)
    out[order] = ids[order][label]
    return out
