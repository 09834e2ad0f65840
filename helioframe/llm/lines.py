"""Line dedup: later documents lose the blocks of lines that they share with earlier ones."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.llm.memory import tidy
from helioframe.llm.staging import Stage
from helioframe.session import ship_package
from helioframe.sources.tables import read_table

#: A line of nothing else is blank.
BLANK = " \t\r\x0b\x0c\x85\xa0\u2028\u2029\u3000\ufeff"


@dataclass(frozen=True)
class LineDedup:
    """A block that can bring two documents together has at least ``least_chars`` characters, in one line or in several.

    ``rare`` only says how the work is spread: an earlier document whose block
    occurs more often is copied, once for each ``rare`` occurrences, so that no
    task aligns all later documents with it.
    """

    least_chars: int = 30
    rare: int = 100


def patience(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Aligned equal lines of two documents by patience diff: positions in ``a`` and ``b``, both rising.

    Lines that are unique in both documents are anchors; the longest rising
    chain of anchors is kept, and each anchor grows over equal neighbours up to
    the next one.
    """
    once_a = {x for x, n in Counter(a).items() if n == 1}
    where = {x: j for j, x in enumerate(b)}
    once_b = {x for x, n in Counter(b).items() if n == 1}
    anchors = [(i, where[x]) for i, x in enumerate(a) if x in once_a and x in once_b]
    tops: list[int] = []
    pile: list[int] = []
    back = [-1] * len(anchors)
    from bisect import bisect_left

    for k, (_, j) in enumerate(anchors):
        at = bisect_left(tops, j)
        back[k] = pile[at - 1] if at else -1
        tops[at : at + 1] = [j]
        pile[at : at + 1] = [k]
    chain = []
    k = pile[-1] if pile else -1
    while k >= 0:
        chain.append(anchors[k])
        k = back[k]
    chain.reverse()
    found = []
    low = (-1, -1)
    for n, (i, j) in enumerate(chain):
        high = chain[n + 1] if n + 1 < len(chain) else (len(a), len(b))
        up = 1
        while i - up > low[0] and j - up > low[1] and a[i - up] == b[j - up]:
            up += 1
        down = 1
        while i + down < high[0] and j + down < high[1] and a[i + down] == b[j + down]:
            down += 1
        found += [(i + s, j + s) for s in range(1 - up, down)]
        low = (i + down - 1, j + down - 1)
    return found


def _runs_by_end(sizes: list[int], least: int) -> list[tuple[int, int]]:
    """For each line, the shortest run of lines that ends there and has ``least`` characters: its first line and the one after its last."""
    found = []
    low = total = 0
    for high, n in enumerate(sizes):
        total += n
        while total - sizes[low] >= least:
            total -= sizes[low]
            low += 1
        if total >= least:
            found.append((low, high + 1))
    return found


def runs(sizes: list[int], least: int) -> list[tuple[int, int]]:
    """The shortest runs of lines with ``least`` characters that begin or end at each line.

    Every longer run is made up of such runs. So two documents with a common
    block of that many characters have runs in common that cover all of it,
    however short its lines are.
    """
    n = len(sizes)
    return sorted({*_runs_by_end(sizes, least), *((n - high, n - low) for low, high in _runs_by_end(sizes[::-1], least))})


def _parts(lines: list[int | None]) -> tuple[list[int], list[int]]:
    """Positions of the lines that are not blank, and the bounds of their parts: a blank line belongs to the line before it, or else to the first."""
    at = [i for i, x in enumerate(lines) if x is not None]
    return at, [0, *at[1:], len(lines)]


def _blocks(least: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Hashes of all runs of each document, with the positions that go when the run is removed."""

    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            row, block, low, high = [], [], [], []
            for k, (lines, sizes) in enumerate(zip(b.column("lines").to_pylist(), b.column("sizes").to_pylist())):
                at, bounds = _parts(lines)
                words = [lines[i] for i in at]
                spans = runs([sizes[i] for i in at], least)
                keys = [hash(tuple(words[i:j])) for i, j in spans]
                if words and not spans:  # a text below the least size is one block, and equals only whole texts
                    spans, keys = [(0, len(words))], [hash((0, *words))]
                row += [k] * len(spans)
                block += keys
                low += [bounds[i] for i, _ in spans]
                high += [bounds[j] for _, j in spans]
            own = pa.array(row, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id").take(own), b.column("print").take(own), pa.array(block, pa.int64()), pa.array(low, pa.int32()), pa.array(high, pa.int32())], ["doc_id", "print", "block", "low", "high"]
            )

    return found


def _aligned(earlier: list[int | None], later: list[int | None]) -> list[int]:
    """Positions in ``later`` that are aligned with ``earlier``, with the blank lines that belong to them."""
    at, bounds = _parts(later)
    pairs = patience([x for x in earlier if x is not None], [later[i] for i in at])
    return [i for _, j in pairs for i in range(bounds[j], bounds[j + 1])]


def _shared_positions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        later, earlier = b.column("later_lines").to_pylist(), b.column("earlier_lines").to_pylist()
        cut = [_aligned(x, y) for x, y in zip(earlier, later)]
        yield pa.RecordBatch.from_arrays([b.column("doc_id"), b.column("print"), pa.array(cut, pa.list_(pa.int32()))], ["doc_id", "print", "cut"])


def _filled(line: Column) -> Column:
    return F.btrim(line, F.lit(BLANK)) != ""


def line_hashes(text: Column) -> Column:
    """A hash for each line, null for a blank one."""
    return F.transform(F.split(text, "\n", -1), lambda x: F.when(_filled(x), F.xxhash64(x)))


def remove_shared_lines(docs: DataFrame, cfg: LineDedup = LineDedup()) -> DataFrame:
    """``docs`` with shorter texts, and how many lines each document had (``n_lines``) and lost (``n_removed``).

    Lines end at a line feed. A document loses a line when an earlier document,
    one with a smaller ``doc_id``, has it in a common block; so every line stays
    at least once, in the first document that has it, and the rest of a text is
    unchanged. Short lines form blocks together: verse, lists and dialogue are
    found as prose is, while a short line that only happens to be in two
    otherwise different texts stays. Blank lines go with the line before them. All other columns are passed on; own columns of the names
    ``n_lines`` and ``n_removed`` are replaced.

    - Null text: stays null, with no lines. Empty text: one empty line, kept.
    - Null id: such a row is left as it is.
    - Repeated rows under one id: no earlier document than themselves, so they
      lose nothing to each other.
    - A line that comes more than once inside one document stays there, if no
      earlier document has it.
    - An empty table gives an empty result.

    A shared block goes wherever it stands, in whatever order. Alignment adds
    the short lines between such blocks: each block leads to the first document
    that has it, not to all of them, so pairs grow with the blocks. Only line
    hashes are compared.
    """
    spark = docs.sparkSession
    ship_package(spark)
    stage = Stage(spark, "lines")
    own = F.xxhash64("text").alias("print")
    named = docs.filter("doc_id is not null and text is not null")
    sequences = stage.write(named.select("doc_id", own, line_hashes(F.col("text")).alias("lines"), F.transform(F.split("text", "\n", -1), lambda x: F.char_length(x)).alias("sizes")))
    blocks = sequences.mapInArrow(tidy(_blocks(cfg.least_chars)), "doc_id long, print long, block long, low int, high int")
    shared = stage.write(blocks.groupBy("block").agg(F.count("doc_id").alias("n"), F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("last > first").drop("last"))
    hits = stage.write(blocks.join(shared, "block").filter("doc_id > first").select("doc_id", "print", F.sequence("low", F.col("high") - 1).alias("cut"), "first", "n"))

    common = hits.select("doc_id", "print", "cut")
    copy = F.pmod(F.xxhash64("doc_id", "print"), F.ceil(F.col("n") / cfg.rare)).alias("copy")
    pairs = stage.write(hits.groupBy("doc_id", "print", "first").agg(F.max("n").alias("n")).select("doc_id", "print", "first", copy))
    earlier = pairs.select("first", "copy").distinct().join(sequences.select(F.col("doc_id").alias("first"), F.col("lines").alias("earlier_lines")), "first")
    sides = (
        pairs.join(sequences.select("doc_id", "print", F.col("lines").alias("later_lines")), ["doc_id", "print"])
        .join(earlier, ["first", "copy"])
        .select("doc_id", "print", "later_lines", "earlier_lines")
    )
    aligned = sides.mapInArrow(tidy(_shared_positions), "doc_id long, print long, cut array<int>")
    cuts = stage.finish(common.union(aligned).groupBy("doc_id", "print").agg(F.array_distinct(F.flatten(F.collect_list("cut"))).alias("_cut")))

    kept = F.filter(F.split("text", "\n", -1), lambda _, i: ~F.array_contains("_cut", i))
    gone = F.coalesce(F.size("_cut"), F.lit(0))
    columns = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    # The columns of docs travel as one, so that their names can't clash with those used here.
    return (
        docs.select(F.struct(*(F.col(c) for c in columns if c != "text")).alias("_row"), "doc_id", "text", own)
        .join(cuts, ["doc_id", "print"], "left")
        .select(
            *(F.when(gone > 0, F.array_join(kept, "\n")).otherwise(F.col("text")).alias(c) if c == "text" else F.col("_row")[c].alias(c) for c in columns),
            F.coalesce(F.size(F.split("text", "\n", -1)), F.lit(0)).cast("long").alias("n_lines"), gone.cast("long").alias("n_removed"),
        )
    )


def unshared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` without the line blocks that earlier documents have."""
    return remove_shared_lines(read_table(spark, folder, "documents"))
