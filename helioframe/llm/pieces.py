"""SentencePiece encoding and decoding of whole corpora with a trained BPE model.

The piece table is joined with the substrings of distinct words, so a task
segments a word once however often it occurs.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.llm.groups import whole_groups
from helioframe.llm.memory import give_back
from helioframe.llm.staging import Stage
from helioframe.llm.wordhash import hash_spans, slices, text_bytes
from helioframe.session import ship_package
from helioframe.sources.tables import read_table

SPACE = "▁"  # stands for a space in the pieces of a model
MODEL = "piece_bpe_32k.model"


@dataclass(frozen=True)
class Pieces:
    """The piece table of a model; its size is that of the vocabulary, whatever the corpus."""

    text: tuple[str, ...]
    score: tuple[float, ...]
    byte: tuple[int, ...]  # ids of the 256 single bytes
    normal: tuple[bool, ...]

    @classmethod
    def load(cls, path: str) -> Pieces:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
        return cls(
            tuple(model.id_to_piece(i) for i in ids), tuple(model.get_score(i) for i in ids),
            tuple(model.piece_to_id(f"<0x{b:02X}>") for b in range(256)), tuple(not special(i) for i in ids),
        )


@dataclass(frozen=True)
class Packing:
    """Documents are encoded in packs of about ``pack_bytes``; a run without a space is taken in parts of up to ``longest`` bytes, cut between its pieces.

    Up to ``frequent`` words that many packs share are segmented beforehand and
    sent to all tasks, about 20 bytes each. Only speed depends on it.
    """

    pack_bytes: int = 4 << 20
    longest: int = 400
    frequent: int = 1 << 20


def piece_ends(run: str, rank: dict[str, int]) -> list[int]:
    """Where the pieces of a run end. The neighbours that make the best piece merge first, leftmost on ties, in time that grows little faster than the run."""
    size = len(run)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))  # where the next piece starts, and the one before
    waiting: list[tuple[int, int, int, int]] = []

    def offer(start: int) -> None:
        if start >= 0 and after[start] < size:
            middle = after[start]
            end = after[middle]
            if (best := rank.get(run[start:end])) is not None:
                heappush(waiting, (best, start, middle, end))

    for start in range(size):
        offer(start)
    while waiting:
        _, start, middle, end = heappop(waiting)
        if after[start] != middle or after[middle] != end:
            continue  # one of the two has merged with another since
        after[start], after[middle] = end, -1
        if end < size:
            before[end] = start
        offer(before[start])
        offer(start)
    ends, at = [], 0
    while at < size:
        at = after[at]
        ends.append(at)
    return ends


def _cuts(run: bytes, longest: int, rank: dict[str, int]) -> list[int]:
    """Places between the pieces of a long run, at most ``longest`` bytes apart unless one piece is longer. Each part has the pieces that it has in the whole run."""
    text = run.decode()
    cuts, low, at, last = [], 0, 0, 0
    for end in piece_ends(text, rank):
        size = len(text[last:end].encode())
        if at + size - low > longest and at > low:
            cuts.append(at)
            low = at
        at, last = at + size, end
    return cuts


def _units(column: pa.Array, longest: int, rank: dict[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts, each with a space in front, and their units: start, end, and the first unit of each text.

    A unit is a line feed, or a run of spaces with what follows up to the next
    space or line feed. No piece reaches over the edge of a unit.
    """
    column = column.cast(pa.large_string())
    gap, none = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    blank = pc.equal(pc.fill_null(pc.binary_length(column), 0), 0)
    data, offsets = text_bytes(pc.if_else(blank, column, pc.binary_join_element_wise(gap, column, none)))
    feed, space = data == 10, data == 32
    begins = feed.copy()
    begins[1:] |= feed[:-1] | (space[1:] & ~space[:-1])
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    start = np.flatnonzero(begins)
    end = np.append(start[1:], len(data))
    more = []
    for k in np.flatnonzero(end - start > longest):
        more += [int(start[k]) + at for at in _cuts(data[start[k] : end[k]].tobytes(), longest, rank)]
    if more:
        start = np.unique(np.concatenate((start, more)))
        end = np.append(start[1:], len(data))
    return data, start, end, np.searchsorted(start, offsets)


def _spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The text of each span ``start`` to ``end``."""
    size = end - start
    ends = np.concatenate(([0], np.cumsum(size)))
    flat = data[np.repeat(start - ends[:-1], size) + np.arange(ends[-1])]
    return pa.Array.from_buffers(pa.string(), len(size), [None, pa.py_buffer(ends.astype(np.int32).tobytes()), pa.py_buffer(flat.tobytes())])


@dataclass
class Pack:
    """The distinct units of some documents, and the documents as numbers of these units: document ``d`` has ``number[first[d]:first[d + 1]]``."""

    hash: np.ndarray  # ascending
    unit: pa.Array
    number: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.RecordBatch, longest: int, rank: dict[str, int]) -> Pack:
        # Each slice first gives its own distinct units, so that only these are sorted and kept together.
        hashes, found, numbers, firsts, low = [], [], [], [np.zeros(1, np.int64)], 0
        for b in slices(texts, "text", 1 << 19):
            data, start, end, first = _units(b.column("text"), longest, rank)
            own, at, number = np.unique(hash_spans(data, start, end), return_index=True, return_inverse=True)
            hashes.append(own)
            found.append(_spans(data, start[at], end[at]))
            numbers.append(number.astype(np.int32))
            firsts.append(first[1:] + low)
            low += len(start)
        hashed, at, number = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
        before = np.cumsum([0, *map(len, hashes)])
        number = np.concatenate([number[a:b].astype(np.int32)[own] for a, b, own in zip(before[:-1], before[1:], numbers)])
        return cls(hashed, pa.concat_arrays(found).take(pa.array(at)), number, np.concatenate(firsts))


def _ranks(pieces: Pieces) -> dict[str, int]:
    """The order in which pieces merge."""
    order = np.unique(-np.array(pieces.score), return_inverse=True)[1].tolist()
    return {p.replace(SPACE, " "): order[i] for i, p in enumerate(pieces.text) if pieces.normal[i]}


def _distinct_units(cfg: Packing, pieces: Pieces) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The units of each pack."""
    rank = _ranks(pieces)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for texts in slices(whole, "text", cfg.pack_bytes):
                yield pa.RecordBatch.from_arrays([Pack.of(texts, cfg.longest, rank).unit], ["unit"])
                give_back()

    return run


@dataclass
class Segmented:
    """Ids of some units, by ascending hash."""

    hash: np.ndarray
    ids: pa.ListArray

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Where each hash stands, -1 if nowhere."""
        if not len(self.hash):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.hash, hashes), len(self.hash) - 1)
        return np.where(self.hash[at] == hashes, at, -1)


def _to_bytes(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


PACKED = pa.schema([("number", pa.int64()), ("unit", pa.string()), ("docs", pa.binary()), ("known", pa.binary())])


def _packs(cfg: Packing, pieces: Pieces, frequent: Segmented) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each pack a row for each unit that is not frequent, then one row with its documents and the ids of its frequent units."""
    ranks = _ranks(pieces)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for texts in slices(whole, "text", cfg.pack_bytes):
                pack = Pack.of(texts, cfg.longest, ranks)
                at = frequent.find(pack.hash)
                rare, common = np.flatnonzero(at < 0), np.flatnonzero(at >= 0)
                place = np.empty(len(at), np.int32)
                place[np.concatenate((rare, common))] = np.arange(len(at))
                if len(rare):
                    none = pa.nulls(len(rare), pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(rare))), pack.unit.take(pa.array(rare)), none, none], schema=PACKED)
                nulls = np.append(texts.column("text").is_null().to_numpy(zero_copy_only=False), False)
                lists = pa.ListArray.from_arrays(pa.array(pack.first, pa.int32(), mask=nulls), pa.array(place[pack.number]))
                docs = _to_bytes(pa.RecordBatch.from_arrays([texts.column("doc_id"), lists], ["doc_id", "units"]))
                known = _to_bytes(pa.RecordBatch.from_arrays([frequent.ids.take(pa.array(at[common]))], ["ids"]))
                yield pa.RecordBatch.from_arrays([pa.array([None], pa.int64()), pa.array([None], pa.string()), pa.array([docs]), pa.array([known])], schema=PACKED)
                del pack, at, rare, common, place, lists, docs, known
                give_back()

    return run


def lattice(units: DataFrame, pieces: Pieces) -> DataFrame:
    """Edges of the lattice of each ``unit``: its substrings, up to the longest piece, equi-joined with the piece table.

    ``code`` holds start, end and piece of an edge. Each unit also has one row
    without a code, the only one that keeps the text; a null unit has that row
    alone. Other columns are passed on. Rows are neither shuffled nor reordered,
    so the edges of a unit stay together.
    """
    table = units.sparkSession.createDataFrame([(p.replace(SPACE, " "), i) for i, p in enumerate(pieces.text) if pieces.normal[i]], "found string, id long")
    others = [c for c in units.columns if c != "unit"]
    size, start, n = F.coalesce(F.char_length("unit"), F.lit(1)), F.col("start"), F.col("n")
    starts = units.select("*", F.explode(F.sequence(F.lit(0), F.greatest(size - 2, F.lit(0)))).alias("start"))
    # Single characters need no join; the first of each unit stands for the unit itself.
    least, most = F.when(start == 0, 1).otherwise(2), F.least(F.lit(max(map(len, pieces.text))), F.greatest(size - start, F.lit(1)))
    spans = starts.select("*", F.explode(F.sequence(least, most)).alias("n"))
    parts = spans.select(
        *others, F.when(n == 1, F.col("unit")).alias("unit"), ((start * 65537 + n).cast("long") * 2**32).alias("place"), F.when(n > 1, F.col("unit").substr(start + 1, n)).alias("piece")
    )
    # The piece table has a fixed size, some hundred kilobytes. Spark looks up numbers faster than strings, so hashes are joined and the strings compared after that.
    named = table.withColumn("key", F.xxhash64("found"))
    edges = parts.withColumn("key", F.xxhash64("piece")).join(F.broadcast(named), "key", "left").filter("piece is null or piece = found")
    return edges.select(*others, "unit", F.when(F.col("piece").isNotNull(), F.col("place") + F.col("id")).alias("code"))


def _merger(pieces: Pieces) -> Callable[[np.ndarray, pa.Array, pa.Array], pa.ListArray]:
    """Ids of units, in the order of their numbers, from the edges of their lattices.

    In each unit the neighbours that make the best piece merge first, leftmost on
    ties. All units take a step at a time together, until none has one left.
    """
    far = len(pieces.text)
    rank = np.append(np.unique(-np.array(pieces.score), return_inverse=True)[1], far)  # the last is that of no piece, -1
    wide = max(map(len, pieces.text)) + 1
    single = np.full(0x110000, -1, np.int32)
    for i, p in enumerate(pieces.text):
        if pieces.normal[i] and len(p) == 1:
            single[ord(p.replace(SPACE, " "))] = i

    def cuts(first: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Begin and end of all pieces."""
        begin, who = np.arange(first[-1]), np.repeat(np.arange(len(first) - 1), np.diff(first))
        end = begin + 1
        done = [(begin[:0], end[:0])]
        while len(begin):
            new = who[1:] != who[:-1]
            n = end[1:] - begin[:-1]
            pair = np.full(len(begin), far)
            pair[:-1] = np.where(new | (n >= wide), far, rank[ids[begin[:-1], np.minimum(n, wide - 1)]])
            heads = np.concatenate(([0], np.flatnonzero(new) + 1))
            best, at = np.divmod(np.minimum.reduceat(pair * len(begin) + np.arange(len(begin)), heads), len(begin))
            merges = best < far
            at = at[merges]
            end[at] = end[at + 1]
            live = np.repeat(merges, np.diff(np.append(heads, len(begin))))
            done.append((begin[~live], end[~live]))
            live[at + 1] = False
            begin, end, who = begin[live], end[live], who[live]
        begin, end = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(begin)
        return begin[order], end[order]

    def merge(number: np.ndarray, unit: pa.Array, code: pa.Array) -> pa.ListArray:
        edge = code.is_valid().to_numpy(zero_copy_only=False)
        units, flat = unit.drop_null(), code.drop_null().to_numpy()
        letters = np.frombuffer("".join(units.to_pylist()).encode("utf-32-le"), np.uint32)
        first = np.concatenate(([0], np.cumsum(pc.utf8_length(units).to_numpy(), dtype=np.int64)))
        ids = np.full((len(letters), wide), -1, np.int32)
        start, n = flat >> 48, (flat >> 32 & 0xFFFF) - (flat >> 48)
        ids[first[np.searchsorted(number[~edge], number[edge])] + start, n] = flat & 0xFFFFFFFF
        begin, end = cuts(first, ids)
        found = np.where(end - begin > 1, ids[begin, np.minimum(end - begin, wide - 1)], single[letters[begin]])
        # Characters without a piece become the pieces of their bytes.
        lacking = np.flatnonzero(found < 0)
        raw = [chr(c).encode() for c in letters[begin[lacking]].tolist()]
        size = np.ones(len(found), np.int64)
        size[lacking] = [len(x) for x in raw]
        ends = np.concatenate(([0], np.cumsum(size)))
        out = np.repeat(found, size)
        for at, letter in zip(ends[lacking].tolist(), raw):
            out[at : at + len(letter)] = [pieces.byte[b] for b in letter]
        return pa.ListArray.from_arrays(pa.array(ends[np.searchsorted(begin, first)], pa.int32()), pa.array(out, pa.int32()))

    return merge


def _segmented(pieces: Pieces) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merge = _merger(pieces)
        for t, _ in whole_groups(batches, "number", 1 << 16):
            unit = t.column("unit").combine_chunks()
            ids = merge(t.column("number").to_numpy(), unit, t.column("code").combine_chunks())
            yield pa.RecordBatch.from_arrays([unit.drop_null(), ids], ["unit", "ids"])
        give_back()

    return run


def frequent_units(texts: DataFrame, pieces: Pieces, cfg: Packing, stage: Stage) -> Segmented:
    """Up to ``cfg.frequent`` units that the most packs have, with their ids."""
    counts = texts.mapInArrow(_distinct_units(cfg, pieces), "unit string").groupBy("unit").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    counts = stage.write(counts.select("unit", F.floor(F.log2("n") * 8).cast("int").alias("level")))
    least, room = None, cfg.frequent
    for level, n in sorted(counts.groupBy("level").count().collect(), reverse=True):  # some hundred levels at most
        room -= n
        if room < 0:
            break
        least = level
    chosen = counts.filter(F.col("level") >= F.lit(least)).select("unit", F.monotonically_increasing_id().alias("number"))
    found = lattice(chosen, pieces).mapInArrow(_segmented(pieces), "unit string, ids array<int>").toArrow().combine_chunks()
    stage.drop(counts)
    data, offsets = text_bytes(pa.chunked_array(found.column("unit").chunks, pa.string()).combine_chunks())
    hashes = hash_spans(data, offsets[:-1], offsets[1:])
    order = np.argsort(hashes)
    ids = pa.chunked_array(found.column("ids").chunks, found.schema.field("ids").type).combine_chunks()
    return Segmented(hashes[order], ids.take(pa.array(order)).cast(pa.list_(pa.int32())))


def _encoded(pieces: Pieces) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Ids of each document of a pack, from those of its distinct units."""

    def documents(docs: pa.RecordBatch, known: pa.ListArray, rare: list[pa.ListArray]) -> Iterator[pa.RecordBatch]:
        found = pa.concat_arrays([*rare, known])
        size, ids = found.value_lengths().to_numpy(), found.flatten().to_numpy()
        ends = np.concatenate(([0], np.cumsum(size, dtype=np.int64)))
        # Some documents at a time, so that work arrays stay small.
        row = np.concatenate(([0], np.cumsum(docs.column("units").value_lengths().fill_null(0).to_numpy())))
        low = 0
        while low < docs.num_rows:
            high = max(low + 1, int(np.searchsorted(row, row[low] + 200_000, "right")) - 1)
            units = docs.column("units").slice(low, high - low)
            asked = units.flatten().to_numpy()
            n = size[asked].astype(np.int64)
            till = np.concatenate(([0], np.cumsum(n)))
            flat = ids[np.repeat(ends[asked] - till[:-1], n) + np.arange(till[-1])]
            nulls = np.append(units.is_null().to_numpy(zero_copy_only=False), False)
            bounds = pa.array(till[row[low : high + 1] - row[low]], pa.int32(), mask=nulls)
            yield pa.RecordBatch.from_arrays([docs.column("doc_id").slice(low, high - low), pa.ListArray.from_arrays(bounds, pa.array(flat))], ["doc_id", "ids"])
            low = high

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merge = _merger(pieces)
        rare: list[pa.ListArray] = []
        for t, _ in whole_groups(batches, "number", 1 << 16):
            docs = t.column("docs").combine_chunks()
            low = 0
            for at in [*np.flatnonzero(docs.is_valid().to_numpy(zero_copy_only=False)).tolist(), t.num_rows]:
                if at > low:
                    part = t.slice(low, at - low).combine_chunks()
                    rare.append(merge(part.column("number").to_numpy(), part.column("unit").combine_chunks(), part.column("code").combine_chunks()))
                if at < t.num_rows:
                    known = pa.ipc.open_stream(t.column("known")[at].as_py()).read_next_batch().column("ids")
                    yield from documents(pa.ipc.open_stream(docs[at].as_py()).read_next_batch(), known, rare)
                    rare = []
                    give_back()
                low = at + 1

    return run


def encode(docs: DataFrame, pieces: Pieces, cfg: Packing = Packing()) -> DataFrame:
    """Token ids of whole texts: ``doc_id``, ``ids`` and ``n_tokens``, one row for each row of ``docs``.

    The ids are those that the model's own library gives. Characters that the
    model lacks become their bytes, so ``decode`` gives every text back.

    Null text: null ids, 0 tokens. Empty text: no ids. Null and repeated
    ``doc_id``: rows are encoded like any other. Other columns are ignored. An
    empty table gives an empty result.

    Neither texts nor rare words are shuffled: a task joins the substrings of its
    own words with the piece table. Words that many packs share are segmented
    once for all of them.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select("doc_id", "text")
    frequent = frequent_units(texts, pieces, cfg, Stage(spark, "pieces"))
    packed = texts.mapInArrow(_packs(cfg, pieces, frequent), "number long, unit string, docs binary, known binary")
    # The row with the documents closes a pack and has a number of its own.
    edges = lattice(packed.withColumn("number", F.coalesce("number", F.lit(-1))), pieces)
    return edges.mapInArrow(_encoded(pieces), "doc_id long, ids array<int>").withColumn("n_tokens", F.coalesce(F.size("ids"), F.lit(0)).cast("long"))


def _decoded(pieces: Pieces) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    raw = [p.replace(SPACE, " ").encode() for p in pieces.text]
    for b, i in enumerate(pieces.byte):
        raw[i] = bytes([b])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            text = [None if x is None else b"".join([raw[i] for i in x])[1:].decode(errors="replace") for x in b.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(text, pa.string())], ["doc_id", "text"])

    return run


def decode(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """Texts of token ids: ``doc_id`` and ``text``; null ids give a null text. Undoes ``encode`` exactly."""
    ship_package(encoded.sparkSession)
    return encoded.select("doc_id", "ids").mapInArrow(_decoded(pieces), "doc_id long, text string")


def encoded_documents(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Token ids of all ``documents``; ``model`` defaults to a file in the folder that TOKENIZER_DIR names."""
    return encode(read_table(spark, folder, "documents"), Pieces.load(model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)))
