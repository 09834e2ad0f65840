"""Ordered computations that stay parallel when one series is very long.

A window partitioned by ``site_id`` alone puts a whole site into one task.
The helpers here partition by ``(key, chunk)`` instead:

* ``time_windows`` computes lags and trailing means over time offsets.  Each
  time chunk also receives, as *halo* rows, the last ``lookback`` seconds of
  the chunk before it, so every frame is complete inside its chunk.
* ``running_sums`` gives inclusive running totals (and with them 0-based row
  positions) in two levels: totals per coarse bucket, a running total over
  the small bucket table, then a running total inside each bucket.
* ``row_chunked`` cuts a positioned series into chunks of rows with a halo of
  the previous ``lookback`` rows, for windows that count rows.
* ``previous_row`` fetches the previous row's values in a total order, across
  chunk borders, through a small table of each chunk's last row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def time_chunked(df: DataFrame, seconds_col: str, lookback_seconds: int, chunk_seconds: int, lookahead_seconds: int = 0) -> DataFrame:
    """Add ``_chunk`` and ``_halo``.

    Rows within ``lookback_seconds`` of a chunk's end are repeated into the
    next chunk, and rows within ``lookahead_seconds`` of its start into the
    previous one, so frames reaching that far stay inside one chunk.
    """
    if max(lookback_seconds, lookahead_seconds) >= chunk_seconds:
        raise ValueError("chunk_seconds must exceed the lookback and lookahead")
    t = F.col(seconds_col)
    chunk = F.floor(t / chunk_seconds)
    offset = t - chunk * chunk_seconds
    own = F.struct(chunk.alias("_chunk"), F.lit(False).alias("_halo"))
    nxt = F.struct((chunk + 1).alias("_chunk"), F.lit(True).alias("_halo"))
    prv = F.struct((chunk - 1).alias("_chunk"), F.lit(True).alias("_halo"))
    copies = F.array(own)
    if lookback_seconds > 0:
        copies = F.when(offset >= chunk_seconds - lookback_seconds, F.array_append(copies, nxt)).otherwise(copies)
    if lookahead_seconds > 0:
        copies = F.when(offset < lookahead_seconds, F.array_append(copies, prv)).otherwise(copies)
    return df.select("*", F.inline(copies))


def time_windows(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    lags: Sequence[tuple[str, int, str]],
    rolls: Sequence[tuple[str, int, str]],
    step_seconds: int,
    chunk_seconds: int,
) -> DataFrame:
    """Lags and trailing means by time offset, computed in time chunks.

    ``lags`` holds ``(column, k, name)``: the column's value exactly ``k`` steps
    earlier, null when no row is there.  ``rolls`` holds ``(column, w, name)``:
    the mean over the ``w`` steps before the row (the row itself excluded),
    null unless all ``w`` rows exist with a value.  Keys and times must be unique.
    Each chunk is one group of rows: a frame per lag and mean would visit every
    row dozens of times.  Series with the same first key share their groups.
    """
    steps = [k for _, k, _ in lags] + [w for _, w, _ in rolls]
    lookback = max(steps) * step_seconds
    kinds = {f.name: f.dataType for f in df.schema}
    # Times travel as whole numbers, which have no zone.
    moments = [c for c, kind in kinds.items() if isinstance(kind, T.TimestampType)]
    x = df.withColumn("_t", F.unix_seconds(F.col(ts_col))).withColumns({c: F.unix_micros(c) for c in moments})
    x = time_chunked(x, "_t", lookback, chunk_seconds)
    fields = [T.StructField(c, T.LongType() if c in moments else kind) for c, kind in kinds.items()]
    fields += [T.StructField(name, kinds[src]) for src, _, name in lags] + [T.StructField(name, T.DoubleType()) for _, _, name in rolls]
    run = _looking_back(list(keys), list(df.columns), list(lags), list(rolls), step_seconds)
    out = x.groupBy(keys[0], "_chunk").applyInArrow(run, T.StructType(fields))
    return out.withColumns({c: F.timestamp_micros(c) for c in moments})


def _looking_back(keys: list[str], columns: list[str], lags: list[tuple[str, int, str]], rolls: list[tuple[str, int, str]], step: int) -> Callable[[pa.Table], pa.Table]:
    """The lags and means of one chunk, which may hold several series that differ in the later ``keys``."""

    def run(rows: pa.Table) -> pa.Table:
        t = rows["_t"].to_numpy()
        # Series stand one after the other, further apart than any look back.
        place, span = t - t.min(), int(t.max() - t.min()) + (max(k for _, k, _ in [*lags, *rolls]) + 1) * step
        series = np.zeros(len(t), dtype="int64")
        for key in keys[1:]:
            code = rows[key].combine_chunks().dictionary_encode("encode")
            series = series * len(code.dictionary) + code.indices.to_numpy()
        place = place + np.unique(series, return_inverse=True)[1] * span
        order = np.argsort(place, kind="stable")
        rows, place = rows.take(pa.array(order)), place[order]
        own = np.flatnonzero(~rows["_halo"].to_numpy())
        out, at = rows.select(columns).take(pa.array(own)), place[own]
        earlier = {}
        for k in {k for _, k, _ in lags}:
            found = np.minimum(np.searchsorted(place, at - k * step), len(place) - 1)
            earlier[k] = pa.array(found, mask=place[found] != at - k * step)
        for source, k, name in lags:
            out = out.append_column(name, rows[source].take(earlier[k]))
        for source, n, name in rolls:
            column = rows[source]
            there = np.flatnonzero(column.is_valid().to_numpy())
            values, when = column.drop_null().to_numpy().astype("float64"), place[there]
            first = np.searchsorted(when, at - n * step)
            full = np.searchsorted(when, at - step, side="right") - first == n
            total = np.zeros(len(at))
            for i in range(n):
                total[full] += values[first[full] + i]
            out = out.append_column(name, pa.array(total / n, mask=~full))
        return out

    return run


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    bucket: Column,
    sums: dict[str, Column],
) -> DataFrame:
    """Inclusive running totals of ``sums`` per key in ``order``.

    ``bucket`` must not decrease along ``order`` (a day number of a time, say).
    ``order`` must be a total order inside each key.
    """
    b = df.withColumn("_bk", bucket)
    for name, expr in sums.items():
        b = b.withColumn(f"_v_{name}", expr.cast("long"))
    per = b.groupBy(*keys, "_bk").agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in sums])
    before = Window.partitionBy(*keys).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    per = per.select(*keys, "_bk", *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_o_{n}") for n in sums])
    j = b.join(per, [*keys, "_bk"])
    upto = Window.partitionBy(*keys, "_bk").orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, 0)
    return j.select(*df.columns, *[(F.col(f"_o_{n}") + F.sum(f"_v_{n}").over(upto)).alias(n) for n in sums])


def with_positions(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], bucket: Column, name: str = "pos") -> DataFrame:
    """0-based row position per key in ``order``."""
    r = running_sums(df, keys, order, bucket, {"_rc": F.lit(1)})
    return r.withColumn(name, F.col("_rc") - 1).drop("_rc")


def row_chunked(df: DataFrame, pos_col: str, lookback_rows: int, chunk_rows: int) -> DataFrame:
    """Add ``_chunk`` and ``_halo`` by row position; the last ``lookback_rows`` rows repeat in the next chunk."""
    if lookback_rows >= chunk_rows:
        raise ValueError("chunk_rows must exceed the lookback")
    p = F.col(pos_col)
    chunk = F.floor(p / chunk_rows)
    near_end = F.pmod(p, F.lit(chunk_rows)) >= chunk_rows - lookback_rows
    own = F.struct(chunk.alias("_chunk"), F.lit(False).alias("_halo"))
    nxt = F.struct((chunk + 1).alias("_chunk"), F.lit(True).alias("_halo"))
    return df.select("*", F.inline(F.when(near_end, F.array(own, nxt)).otherwise(F.array(own))))


def previous_row(
    df: DataFrame,
    keys: Sequence[str],
    chunk: str,
    order: Sequence[str],
    values: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<v>``: the values of the row before, per key, in order ``(chunk, *order)``."""
    w = Window.partitionBy(*keys, chunk).orderBy(*order)
    x = df.select("*", F.row_number().over(w).alias("_rn"), *[F.lag(v).over(w).alias(f"{prefix}{v}") for v in values])
    last = df.groupBy(*keys, chunk).agg(F.max_by(F.struct(*values), F.struct(*order)).alias("_last"))
    wc = Window.partitionBy(*keys).orderBy(chunk)
    last = last.select(*keys, chunk, F.lag("_last").over(wc).alias("_pl"))
    j = x.join(last, [*keys, chunk], "left")
    return j.select(
        *df.columns,
        *[F.when(F.col("_rn") == 1, F.col(f"_pl.{v}")).otherwise(F.col(f"{prefix}{v}")).alias(f"{prefix}{v}") for v in values],
    )
