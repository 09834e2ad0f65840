"""Suffix-array dedup: strings of many bytes that occurred before, found as maximal repeats and cut out."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helioframe.llm.groups import whole_groups
from helioframe.llm.staging import Stage
from helioframe.llm.wordhash import U, hash_spans, mix, slices, text_bytes
from helioframe.session import ship_package
from helioframe.sources.tables import read_table

LEAST = 100  # bytes of a repeat
SEED = 24  # bytes of the short string by which equal strings meet
GROUP = 4096  # different stretches that one task puts into a suffix array together

_PLACE_BITS = 21
_PIECE = 1 << 20
_PLACE = U((1 << _PLACE_BITS) - 1)

ROW = ["doc_id", "print"]
STRETCH = "key long, mark long, doc_id long, print int, start int, size int, done boolean"
SPAN = "doc_id long, print int, start int, till int"


def _least_of(x: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours."""
    done = 1
    while 2 * done <= width:
        x, done = np.minimum(x[:-done], x[done:]), 2 * done
    return np.minimum(x[: len(x) - width + done], x[width - done :]) if width > done else x


def joined(owner: np.ndarray, start: np.ndarray, till: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of each owner put together where they touch or overlap."""
    order = np.lexsort((start, owner))
    owner, start, till = owner[order], start[order].astype(np.int64), till[order].astype(np.int64)
    reach = np.maximum.accumulate(owner.astype(np.int64) << 32 | till)
    fresh = np.ones(len(owner), bool)
    fresh[1:] = (owner.astype(np.int64) << 32 | start)[1:] > reach[:-1]
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], len(owner)) - 1
    return owner[first], start[first], reach[last[: len(first)]] & 0xFFFFFFFF


def _stretches_of(data: np.ndarray, offsets: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Stretches of neighbouring ``least``-byte windows whose smallest seed stands at one place: seed, hash, text, start and size."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    for at in range(0, len(data) - least + 1, _PIECE):
        piece = data[at : at + _PIECE + least - 1]
        place = np.arange(len(piece) - SEED + 1)
        seeds = hash_spans(piece, place, place + SEED)
        place = (_least_of(seeds & ~_PLACE | place.astype(U), least - SEED + 1) & _PLACE).astype(np.int64)
        owner = text[at : at + len(place)]
        inside = owner == text[at + least - 1 : at + least - 1 + len(place)]
        edge = np.ones(len(place) + 1, bool)
        edge[1:-1] = (place[1:] != place[:-1]) | (inside[1:] != inside[:-1]) | (owner[1:] != owner[:-1])
        bounds = np.flatnonzero(edge)
        start, till = bounds[:-1], bounds[1:] + least - 1
        whole = inside[start]
        start, till = start[whole], till[whole]
        yield seeds[place[start]], hash_spans(piece, start, till), owner[start], at + start - offsets[owner[start]], till - start


def _stretches(least: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """All windows of all texts, as stretches under the seed that equal windows share.

    Of equal stretches in a batch only the first goes on; the others are spans to
    cut (``done``). So a passage that very many documents share gives one row a
    batch.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            parts, seen = [], 0
            for b in slices(whole, "text"):
                parts += [(key, mark, owner + seen, start, size) for key, mark, owner, start, size in _stretches_of(*text_bytes(b.column("text")), least)]
                seen += b.num_rows
            if not parts:
                continue
            key, mark, owner, start, size = (np.concatenate(p) for p in zip(*parts))
            ids, prints = whole.column("doc_id").to_numpy(), whole.column("print").to_numpy()
            rank = np.empty(len(ids), np.int64)
            rank[np.lexsort((prints, ids))] = np.arange(len(ids))
            order = np.lexsort((start, rank[owner], mark, key))
            key, mark, owner, start, size = (x[order] for x in (key, mark, owner, start, size))
            first = np.ones(len(key), bool)
            first[1:] = (key[1:] != key[:-1]) | (mark[1:] != mark[:-1])
            leader = np.flatnonzero(first)[np.cumsum(first) - 1]
            # Rows that are equal in id and text are one document.
            later = ~first & ((ids[owner] != ids[owner[leader]]) | (prints[owner] != prints[owner[leader]]) | (start != start[leader]))
            cut, begin, till = joined(owner[later], start[later], (start + size)[later])
            spread = mix((ids[cut] * 31 + begin).view(U))  # settled spans need no common key
            keys = np.concatenate((key[first], spread)).view(np.int64)
            of = np.concatenate((owner[first], cut))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), pa.array(np.concatenate((mark[first].view(np.int64), np.zeros(len(cut), np.int64)))), pa.array(ids[of]), pa.array(prints[of]),
                 pa.array(np.concatenate((start[first], begin)), pa.int32()), pa.array(np.concatenate((size[first], till - begin)), pa.int32()), pa.array(np.arange(len(of)) >= first.sum())],
                ["key", "mark", *ROW, "start", "size", "done"],
            )

    return run


def suffix_ranks(data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... bytes, until they tell all strings apart.

    ``bounds`` cuts ``data`` into strings. Each gets an end of its own that sorts
    before all bytes, so no match runs from one string into the next.
    """
    n, count = len(data), len(bounds) - 1
    rank = np.empty(n + count, np.int64)
    ends = bounds[1:] + np.arange(count)
    inner = np.ones(n + count, bool)
    inner[ends] = False
    rank[ends] = np.arange(count)
    rank[inner] = data.astype(np.int64) + count
    ranks, width = [rank], 1
    longest = int(np.diff(bounds).max()) + 1
    while width < longest:
        pair = rank * (int(rank.max()) + 2)
        pair[:-width] += rank[width:] + 1
        order = np.argsort(pair)
        fresh = np.zeros(len(pair), np.int64)
        fresh[1:] = pair[order[1:]] != pair[order[:-1]]
        rank = np.empty(len(pair), np.int64)
        rank[order] = np.cumsum(fresh)
        ranks.append(rank)
        width *= 2
    return ranks


def repeat_intervals(common: np.ndarray, left: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Maximal repeats as (length, from, to) in a suffix array, by one scan with a stack.

    ``common`` are the common prefixes of neighbours and ``left`` the byte before
    each suffix. All suffixes from ``from`` up to ``to`` begin with the repeat. An
    interval whose suffixes all follow the same byte is part of a longer repeat.
    """
    changes = np.concatenate(([0], np.cumsum(left[1:] != left[:-1]))).tolist()
    stack: list[tuple[int, int]] = []
    for i, length in enumerate([*common.tolist(), 0], 1):
        first = i - 1
        while stack and stack[-1][0] > length:
            deeper, first = stack.pop()
            if changes[i - 1] != changes[first]:
                yield deeper, first, i
        if length >= least and (not stack or stack[-1][0] < length):
            stack.append((length, first))


def maximal_repeats(data: np.ndarray, bounds: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All repeats of ``least`` or more bytes that can't be extended: their lengths, the bounds of their groups, and all places where they occur."""
    ranks = suffix_ranks(data, bounds)
    string = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    place = np.flatnonzero(bounds[string + 1] - np.arange(len(data)) >= least)  # suffixes that are long enough
    suffix = place + string[place]  # where they are with an end after each string
    order = np.argsort(ranks[-1][suffix])
    place, suffix = place[order], suffix[order]
    common = np.zeros(max(len(suffix) - 1, 0), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        a, b = suffix[:-1] + common, suffix[1:] + common
        common += (ranks[level][a] == ranks[level][b]).astype(np.int64) << level
    left = np.where(place > bounds[string[place]], data[np.maximum(place - 1, 0)].astype(np.int64), -1 - string[place])
    found = np.array(list(repeat_intervals(common, left, least)), np.int64).reshape(-1, 3)
    size = found[:, 2] - found[:, 1]
    groups = np.concatenate(([0], np.cumsum(size)))
    return found[:, 0], groups, place[np.arange(groups[-1]) + np.repeat(found[:, 1] - groups[:-1], size)]


def _later_repeats(least: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Of each maximal repeat among the stretches of a seed, all occurrences but the first."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t, _ in whole_groups(batches, "key"):
            strings = t.column("bytes").combine_chunks()
            bounds = np.concatenate(([0], np.cumsum(pc.binary_length(strings).to_numpy()))).astype(np.int64)
            data = np.frombuffer(b"".join(strings.to_pylist()), np.uint8)
            length, groups, place = maximal_repeats(data, bounds, least)
            if not len(length):
                continue
            ids, prints, start = (t.column(c).to_numpy() for c in (*ROW, "start"))
            order = np.lexsort((prints, ids))
            fresh = np.zeros(len(ids), np.int64)
            fresh[1:] = (ids[order[1:]] != ids[order[:-1]]) | (prints[order[1:]] != prints[order[:-1]])
            doc = np.empty(len(ids), np.int64)
            doc[order] = np.cumsum(fresh)
            string = np.searchsorted(bounds, place, "right") - 1
            at = start[string] + place - bounds[string]
            when = doc[string] << 32 | at
            later = when > np.repeat(np.minimum.reduceat(when, groups[:-1]), np.diff(groups))
            size = np.repeat(length, np.diff(groups))
            of, begin, till = joined(doc[string[later]], at[later], (at + size)[later])
            row = order[np.flatnonzero(np.concatenate(([1], fresh[1:])))][of]
            yield pa.RecordBatch.from_arrays([pa.array(ids[row]), pa.array(prints[row]), pa.array(begin, pa.int32()), pa.array(till, pa.int32())], [*ROW, "start", "till"])

    return run


def _wanted(least: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The bytes of the stretches asked for; those of a crowded seed as hashes of each single window."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for b in slices(whole, "text"):
                data, offsets = text_bytes(b.column("text"))
                asked = b.column("asked")
                row = np.repeat(np.arange(b.num_rows), asked.value_lengths().to_numpy())
                key, start, size, crowded = (asked.flatten().field(c).to_numpy(zero_copy_only=False) for c in ("key", "start", "size", "crowded"))
                begin = offsets[row] + start
                raw = [data[i : i + n].tobytes() for i, n in zip(begin[~crowded].tolist(), size[~crowded].tolist())]
                windows = (size - least + 1)[crowded]
                step = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
                one = np.repeat(begin[crowded], windows) + step
                of = np.concatenate((row[~crowded], np.repeat(row[crowded], windows)))
                half = one + least // 2
                first, second = hash_spans(data, one, one + least), hash_spans(data, one, half) + U(3) * hash_spans(data, half, one + least)
                none = np.zeros(len(raw), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate((key[~crowded], first.view(np.int64)))), pa.array(np.concatenate((none, second.view(np.int64)))),
                     b.column("doc_id").take(pa.array(of)), b.column("print").take(pa.array(of)), pa.array(np.concatenate((start[~crowded], np.repeat(start[crowded], windows) + step)), pa.int32()),
                     pa.array([*raw, *[None] * len(one)], pa.binary())],
                    ["key", "mark", *ROW, "start", "bytes"],
                )

    return run


def _kept(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of whole texts without their spans."""
    for b in batches:
        data, offsets = text_bytes(b.column("text"))
        rows = []
        for x, y, cuts in zip(offsets[:-1].tolist(), offsets[1:].tolist(), b.column("cuts")):
            spans = []
            if cuts.is_valid:
                start, till = cuts.values.field("start").to_numpy(), cuts.values.field("till").to_numpy()
                _, start, till = joined(np.zeros(len(start), np.int64), start, till)
                spans = list(zip(start.tolist(), till.tolist()))
            edges = [x, *(x + e for span in spans for e in span), y]
            left = b"".join(data[i:j].tobytes() for i, j in zip(edges[::2], edges[1::2]))
            rows.append((y - x, y - x - len(left), len(spans), hashlib.sha256(left).hexdigest(), left))
        size, removed, count, prints, kept = zip(*rows) if rows else ((),) * 5
        longs = [pa.array(c, pa.int64()) for c in (size, removed, count)]
        yield pa.RecordBatch.from_arrays([b.column("doc_id"), *longs, pa.array(prints, pa.string()), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_earlier_strings(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """Texts without the strings of ``least`` or more bytes that an earlier place has too.

    Earlier is a smaller ``doc_id``, or the same document further left; the first
    occurrence stays. Occurrences may overlap. Returns one row for each row of
    ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed
    bytes), ``kept_sha256`` and ``kept``, the bytes that are left; they need not be
    valid UTF-8, since repeats may begin and end inside a character.

    A null text is empty. Null ids come before others; of rows with equal ids the
    one with the smaller hash comes first, and rows that are equal in id and text
    count as one document. Other columns are ignored. An empty table gives an
    empty result.

    Each window of ``least`` bytes travels under its smallest seed of 24 bytes, in
    one stretch with its neighbours of the same seed. Equal stretches are settled by
    their hashes. Only where a seed has different ones do their bytes meet in a
    suffix array, whose intervals are the maximal repeats with all occurrences. A
    seed with more than 4,096 different stretches is taken apart into single
    windows, which meet by their hashes.
    """
    spark = docs.sparkSession
    ship_package(spark)
    stage = Stage(spark, "repeats")
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc_id"), F.hash("text").alias("print"), "text")
    nth = F.rank().over(Window.partitionBy("key", "mark").orderBy(*ROW, "start"))
    seed = Window.partitionBy("key")
    found = texts.mapInArrow(_stretches(least), STRETCH).withColumn("nth", nth).withColumn("mixed", F.min("mark").over(seed) < F.max("mark").over(seed))
    found = found.withColumn("cut", F.col("done") | (F.col("nth") > 1)).filter("cut or mixed")
    found = stage.write(found.select("key", *ROW, "start", "size", "cut"))

    open_ = found.filter("not cut")
    crowded = open_.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > GROUP).select("key", F.lit(True).alias("crowded"))
    asked = open_.join(crowded, "key", "left").withColumn("crowded", F.coalesce("crowded", F.lit(False)))
    asked = asked.groupBy(*ROW).agg(F.collect_list(F.struct("key", "start", "size", "crowded")).alias("asked"))
    wanted = stage.write(texts.join(asked, ROW).select(*ROW, "text", "asked").mapInArrow(_wanted(least), "key long, mark long, doc_id long, print int, start int, bytes binary"))
    repeats = wanted.filter("bytes is not null").select("key", *ROW, "start", "bytes").repartition("key").sortWithinPartitions("key").mapInArrow(_later_repeats(least), SPAN)
    single = wanted.filter("bytes is null").withColumn("nth", nth).filter("nth > 1").select(*ROW, "start", (F.col("start") + least).alias("till"))
    equal = found.filter("cut").select(*ROW, "start", (F.col("start") + F.col("size")).alias("till"))
    cuts = stage.finish(equal.union(repeats).union(single).groupBy(*ROW).agg(F.collect_list(F.struct("start", "till")).alias("cuts")))
    kept = texts.join(cuts, ROW, "left").select("doc_id", "text", "cuts").mapInArrow(_kept, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    return kept.withColumn("doc_id", F.when(F.col("doc_id") != -(2**63), F.col("doc_id")))


def first_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each of ``documents`` stands at an earlier place too, and the hash of what is left."""
    return remove_earlier_strings(read_table(spark, folder, "documents")).drop("kept")
