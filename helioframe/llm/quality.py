"""Quality classifier: gradient-boosted trees over statistics of whole texts.

Trees are grown on histograms of binned statistics and stored as flat arrays,
so that a batch of documents goes down all trees with array lookups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.llm.memory import give_back
from helioframe.llm.wordhash import IS_SPACE, ngrams, slices, words_of
from helioframe.session import ship_package
from helioframe.sources.tables import read_table

STATISTICS = (
    "log_words", "word_bytes", "long_words", "distinct_words", "top_word", "same_as_before", "repeated_triples", "repeated_tens",
    "upper", "digits", "marks", "marks_in_words", "lone_marks", "non_ascii", "lines_per_word", "line_ends_in_mark", "repeated_lines", "capital_words", "vowels",
)


def _kind(chars: bytes) -> np.ndarray:
    table = np.zeros(256, np.float64)
    table[list(chars)] = 1
    return table


_UPPER, _DIGIT, _VOWEL = _kind(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _kind(b"0123456789"), _kind(b"aeiouAEIOU")
_MARK = _kind(bytes(c for c in range(33, 127) if not chr(c).isalnum()))
_ODD_MARK = _kind(bytes(c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,;:?!'\"()-"))
_HIGH = _kind(bytes(range(192, 256)))


def _per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))
    return total[bounds[1:]] - total[bounds[:-1]]


def _repeats(values: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text: how many values occurred before in it, and how often its most frequent one occurs."""
    order = np.lexsort((values, owner))
    v, o = values[order], owner[order]
    fresh = np.ones(len(v), bool)
    fresh[1:] = (v[1:] != v[:-1]) | (o[1:] != o[:-1])
    at = np.flatnonzero(fresh)
    most = np.zeros(n)
    np.maximum.at(most, o[at], np.diff(np.append(at, len(v))))
    return np.bincount(o[~fresh], minlength=n), most


def statistics(column: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` for each text of a string column; a null counts as an empty text."""
    w = words_of(column)
    n, bounds, owner = len(column), w.offsets, w.text
    words, size = np.maximum(w.counts, 1), np.maximum(_per_text(~IS_SPACE[w.data], bounds), 1)
    length = (w.end - w.start).astype(np.float64)
    again, top = _repeats(w.hash, owner, n)
    share = lambda table: _per_text(table[w.data], bounds) / size

    def seen_before(k: int) -> np.ndarray:
        grams = ngrams(w.hash, k)
        whole = owner[: len(grams)] == owner[len(owner) - len(grams) :]
        return _repeats(grams[whole], owner[: len(grams)][whole], n)[0] / np.maximum(w.counts - k + 1, 1)

    same = np.zeros(len(w.hash))
    same[1:] = (w.hash[1:] == w.hash[:-1]) & (owner[1:] == owner[:-1])
    last, first = w.data[w.end - 1] if len(w.end) else w.data[:0], w.data[w.start]
    feeds = np.flatnonzero(w.data == 10)
    lines = _per_text(w.data == 10, bounds) + 1
    # A line is known by the sum of its word hashes.
    row = np.searchsorted(feeds, w.start) + owner
    starts = np.flatnonzero(np.diff(row, prepend=-1)) if len(row) else row
    sums = np.add.reduceat(w.hash, starts) if len(starts) else w.hash
    columns = (
        np.log1p(w.counts), _per_text(length, w.first) / words, _per_text(length > 12, w.first) / words, 1 - again / words, top / words,
        _per_text(same, w.first) / words, seen_before(3), seen_before(10), share(_UPPER), share(_DIGIT), share(_MARK), share(_ODD_MARK),
        _per_text((length == 1) * _MARK[first], w.first) / words, share(_HIGH), lines / words, _per_text(_MARK[last], w.first) / words,
        _repeats(sums, owner[starts], n)[0] / lines, _per_text(_UPPER[first], w.first) / words, share(_VOWEL),
    )
    return np.column_stack(columns)


@dataclass(frozen=True)
class Boosting:
    """``max_rows`` bounds the labelled rows a model is fitted on, whatever the corpus size."""

    trees: int = 120
    depth: int = 4
    bins: int = 64
    rate: float = 0.15
    least_weight: float = 2.0
    ridge: float = 1.0
    max_rows: int = 40_000


@dataclass(frozen=True)
class Forest:
    """Complete binary trees as flat arrays: node ``i`` has children ``2i + 1`` and ``2i + 2``."""

    column: np.ndarray  # trees x inner nodes
    cut: np.ndarray  # a row goes right where its statistic is above the cut
    leaf: np.ndarray  # trees x leaves
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        depth = int(np.log2(self.leaf.shape[1]))
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for column, cut, leaf in zip(self.column, self.cut, self.leaf):
            node = np.zeros(len(x), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (x[rows, column[node]] > cut[node])
            total += leaf[node - len(column)]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, cfg: Boosting = Boosting()) -> Forest:
    """Boost trees on logistic loss. With one label only, or no rows, every score is near that label or 0.5."""
    inner = 2**cfg.depth - 1
    base = float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
    if len(np.unique(y)) < 2:
        return Forest(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)), base)
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, cfg.bins + 1)[1:-1])) for c in x.T]
    binned = np.column_stack([np.searchsorted(q, c, "left") for q, c in zip(cuts, x.T)])
    column, cut, leaf = (np.zeros((cfg.trees, k)) for k in (inner, inner, inner + 1))
    column = column.astype(np.int64)
    margin = np.full(len(y), base)
    gain_of = lambda g, h: g * g / (h + cfg.ridge)
    for t in range(cfg.trees):
        p = 1 / (1 + np.exp(-margin))
        grad, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        cut[t] = np.inf
        for level in range(cfg.depth):
            width, low = 2**level, 2**level - 1
            slot = (node - low) * cfg.bins
            best = np.full(width, 1e-6)
            split = np.full(width, cfg.bins)
            for k, q in enumerate(cuts):
                g, h = (np.bincount(slot + binned[:, k], v, width * cfg.bins).reshape(width, cfg.bins).cumsum(1) for v in (grad, weight))
                left_g, left_h, all_g, all_h = g[:, :-1], h[:, :-1], g[:, -1:], h[:, -1:]
                gain = gain_of(left_g, left_h) + gain_of(all_g - left_g, all_h - left_h) - gain_of(all_g, all_h)
                gain[(left_h < cfg.least_weight) | (all_h - left_h < cfg.least_weight)] = 0
                gain[:, len(q) :] = 0
                at = gain.argmax(1) if gain.shape[1] else np.zeros(width, int)
                better = gain[np.arange(width), at] > best
                best[better] = gain[np.arange(width), at][better]
                column[t, low : low + width][better] = k
                cut[t, low : low + width][better] = q[at[better]]
                split[better] = at[better]
            node = 2 * node + 1 + (binned[np.arange(len(y)), column[t, node]] > split[node - low])
        g, h = (np.bincount(node - inner, v, inner + 1) for v in (grad, weight))
        leaf[t] = cfg.rate * g / (h + cfg.ridge)
        margin += leaf[t][node - inner]
    return Forest(column, cut, leaf, base)


def _statistics_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for b in slices(whole, "text"):
            x = statistics(b.column("text"))
            flat = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * x.shape[1], pa.int32()), pa.array(x.ravel()))
            yield pa.RecordBatch.from_arrays([b.column("quality"), flat], ["quality", "x"])


def train(docs: DataFrame, labels: DataFrame, cfg: Boosting = Boosting()) -> Forest:
    """Fit on the labelled documents of ``docs``; ``labels`` has ``doc_id`` and ``quality`` (0 or 1).

    An id with several labels counts with the larger one; null ids and labels
    are left out. Of more than ``cfg.max_rows`` ids, those with the smallest
    hashes are taken, so reruns fit the same rows. Only their statistics, a few
    numbers a row, reach the driver.
    """
    ship_package(docs.sparkSession)
    known = labels.filter("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("double").alias("quality"))
    taken = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(cfg.max_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(taken), "doc_id").select("quality", "text")
    rows = texts.mapInArrow(_statistics_rows, "quality double, x array<double>").toArrow()
    y = rows.column("quality").to_numpy()
    x = rows.column("x").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(y), len(STATISTICS))
    order = np.lexsort((*x.T, y))
    return fit(x[order], y[order], cfg)


def with_score(docs: DataFrame, forest: Forest, name: str = "score") -> DataFrame:
    """``docs`` with the probability, from 0 to 1, that a document is good. The score depends on the text alone."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        parts = [forest.score(statistics(b.column("text"))) for b in slices(pa.RecordBatch.from_arrays([text], ["text"]), "text")]
        give_back()
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    return docs.withColumn(name, score("text"))


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: one id in five, by its CRC-32. A null id is never held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def classify(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, cfg: Boosting = Boosting()) -> DataFrame:
    """Score every document: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from ``threshold`` on).

    The model learns from labelled documents that are not held out. Null and
    blank texts are scored like any other, from statistics that are all 0; rows
    that repeat get equal scores; an empty table gives an empty result.
    """
    forest = train(docs, labels.filter(~held_out()), cfg)
    scored = with_score(docs.select("doc_id", "text"), forest)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all ``documents``, learnt from ``labels``."""
    return classify(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
