"""Substring dedup: passages of many words that occur more than once anywhere are removed."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.llm.groups import whole_groups
from helioframe.llm.staging import Stage
from helioframe.llm.wordhash import U, list_column, ngrams, slices, text_bytes, words_of
from helioframe.session import ship_package
from helioframe.sources.tables import read_table

WINDOW = 35
SEED = 8  # words of the short runs of which each window has a least one


def _sliding(x: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) of each ``width`` neighbours, by doubling."""
    if len(x) < width:
        return x[:0]
    done, out = 1, x
    while 2 * done <= width:
        out = pick(out[:-done], out[done:])
        done *= 2
    rest = width - done
    return pick(out[: len(out) - rest], out[rest:]) if rest else out


def _same_text(owner: np.ndarray, n: int) -> np.ndarray:
    """Whether the run of ``n`` words that starts at each word lies in one text."""
    return owner[: max(0, len(owner) - n + 1)] == owner[n - 1 :]


def _seeds(window: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per document the least short run of each of its windows, once for each place where it stands."""
    width = window - SEED + 1

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for b in slices(whole, "text"):
                w = words_of(b.column("text"))
                owner, grams = w.text, ngrams(w.hash, SEED)
                least = _sliding(grams, width, np.minimum)
                # Windows across two texts count for none of them.
                inside = np.where(_same_text(owner, window), least, U(0))
                padded = np.concatenate((np.zeros(width - 1, U), inside, np.zeros(width - 1, U)))
                chosen = np.flatnonzero((_sliding(padded, width, np.maximum)[: len(grams)] == grams) & (grams > 0)) if len(inside) else np.zeros(0, int)
                bounds = np.searchsorted(owner[chosen], np.arange(b.num_rows + 1))
                yield pa.RecordBatch.from_arrays([b.column("doc_id"), b.column("print"), list_column(grams[chosen].view(np.int64), bounds, pa.int64())], ["doc_id", "print", "seeds"])

    return run


PLACES = "key long, check int, doc_id long, print int, start int, till int"


def _windows(window: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rabin-Karp hashes of the windows whose least short run stands elsewhere too.

    Windows that repeat within a batch are settled here, and one of them goes on
    as a witness for other batches. So a passage that very many documents share
    gives one row a batch, not one a document.
    """
    width = window - SEED + 1

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            parts = []
            done = 0
            for b in slices(whole, "text"):
                w = words_of(b.column("text"))
                owner = w.text
                least = _sliding(ngrams(w.hash, SEED), width, np.minimum)
                known = np.unique(b.column("seeds").flatten().to_numpy()).view(U)
                at = np.flatnonzero(_same_text(owner, window) & np.isin(least, known))
                parts.append((ngrams(w.hash, window)[at], ngrams(w.hash, window, 1)[at].astype(np.uint32), owner[at] + done, at - w.first[owner[at]]))
                done += b.num_rows
            key, check, doc, start = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, U),) * 4
            if not len(key):
                continue
            order = np.lexsort((check, key))
            fresh = np.ones(len(key), bool)
            fresh[1:] = (key[order][1:] != key[order][:-1]) | (check[order][1:] != check[order][:-1])
            first = np.flatnonzero(fresh)
            count = np.diff(np.append(first, len(key)))
            again = np.zeros(len(key), bool)
            again[order] = np.repeat(count > 1, count)
            # Settled windows of a document, joined to runs of neighbours.
            d, s = doc[again], start[again]
            edge = np.ones(len(d) + 1, bool)
            edge[1:-1] = (d[1:] != d[:-1]) | (s[1:] != s[:-1] + 1)
            head, tail = np.flatnonzero(edge[:-1]), np.flatnonzero(edge[1:])
            sent = order[first]
            lone = ~again[sent]
            own, prints = whole.column("doc_id"), whole.column("print")
            ask = pa.array(doc[sent])
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[sent].view(np.int64)), pa.array(check[sent].view(np.int32)), own.take(ask), prints.take(ask), pa.array(np.where(lone, start[sent], -1), pa.int32()), pa.array(np.where(lone, start[sent], -1) + 1, pa.int32())],
                ["key", "check", "doc_id", "print", "start", "till"],
            )
            sure = pa.array(d[head])
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[again][head].view(np.int64)), pa.nulls(len(head), pa.int32()), own.take(sure), prints.take(sure), pa.array(s[head], pa.int32()), pa.array(s[tail] + 1, pa.int32())],
                ["key", "check", "doc_id", "print", "start", "till"],
            )

    return run


def _repeated(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of the windows sorted by hash those that come more than once, and all that were settled before."""
    for t, bounds in whole_groups(batches, "key", 50_000):
        settled = t.column("check").is_null().to_numpy()
        start = t.column("start").to_numpy()
        group = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        check = t.column("check").fill_null(0).to_numpy().astype(np.int64)
        _, which, count = np.unique(np.column_stack((group, check))[~settled], axis=0, return_inverse=True, return_counts=True) if (np.bincount(group[~settled], minlength=1) > 1).any() else (None, np.zeros((~settled).sum(), int), np.ones(1))
        hit = settled.copy()
        hit[~settled] = count[which.ravel()] > 1
        yield t.filter(pa.array(hit & (start >= 0))).select(["doc_id", "print", "start", "till"]).combine_chunks().to_batches()[0] if (hit & (start >= 0)).any() else pa.RecordBatch.from_pylist([], pa.schema([("doc_id", pa.int64()), ("print", pa.int32()), ("start", pa.int32()), ("till", pa.int32())]))


def _kept(window: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Whole texts without the words of removed intervals."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            data, offsets = text_bytes(b.column("text"))
            raw = data.tobytes()
            words, removed, prints, texts = [], [], [], []
            for x, y, cuts in zip(offsets[:-1].tolist(), offsets[1:].tolist(), b.column("cuts")):
                own = raw[x:y].split()
                n = len(own)
                if cuts.is_valid:
                    depth = np.zeros(n + 1, np.int64)
                    np.add.at(depth, cuts.values.field("start").to_numpy(), 1)
                    np.add.at(depth, np.minimum(cuts.values.field("till").to_numpy() + window - 1, n), -1)
                    own = [own[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0).tolist()]
                text = b" ".join(own)
                words.append(n)
                removed.append(n - len(own))
                prints.append(hashlib.sha256(text).hexdigest())
                texts.append(text.decode())
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(words, pa.int64()), pa.array(removed, pa.int64()), pa.array(prints, pa.string()), pa.array(texts, pa.string())], ["doc_id", "n_words", "n_removed", "kept_sha256", "text"])

    return run


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Texts without the passages of ``window`` or more words that occur more than once in ``docs``.

    Returns one row for each row of ``docs``: ``doc_id``, ``n_words``,
    ``n_removed``, ``kept_sha256`` and the kept words as ``text``, joined by one
    space. All occurrences go, the first one too; a passage may repeat inside
    one document, and its occurrences may overlap. Case counts.

    Null or blank text: no words. Fewer words than ``window``: nothing goes.
    Repeated rows remove each other. Null ids are treated like others. Other
    columns are ignored. An empty table gives an empty result.

    Every window has a least run of 8 words. Equal windows have equal least runs,
    so a window whose least run stands nowhere else cannot repeat; only the
    others, by their Rabin-Karp hashes of 96 bits, are shuffled and counted.
    """
    spark = docs.sparkSession
    ship_package(spark)
    stage = Stage(spark, "passages")
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc_id"), F.hash("text").alias("print"), "text")
    row = ["doc_id", "print"]
    seeds = stage.write(texts.mapInArrow(_seeds(window), "doc_id long, print int, seeds array<long>").filter(F.size("seeds") > 0))
    each = seeds.select(*row, F.explode("seeds").alias("seed"))
    shared = each.groupBy("seed").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("seed")
    wanted = stage.write(each.join(shared, "seed").groupBy(*row).agg(F.collect_set("seed").alias("seeds")))
    places = texts.join(wanted, row).select(*row, "text", "seeds").mapInArrow(_windows(window), PLACES)
    found = places.repartition("key").sortWithinPartitions("key").mapInArrow(_repeated, "doc_id long, print int, start int, till int")
    cuts = stage.finish(found.groupBy(*row).agg(F.collect_list(F.struct("start", "till")).alias("cuts")))
    kept = texts.join(cuts, row, "left").select("doc_id", "text", "cuts").mapInArrow(_kept(window), "doc_id long, n_words long, n_removed long, kept_sha256 string, text string")
    return kept.withColumn("doc_id", F.when(F.col("doc_id") != -(2**63), F.col("doc_id")))


def unrepeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each of ``documents`` is repeated passages, and the hash of what is left."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).drop("text")
