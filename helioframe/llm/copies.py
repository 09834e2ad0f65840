"""Exact dedup with an extendible-hash index on shared files."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.llm.staging import Stage
from helioframe.session import ship_package
from helioframe.sources.tables import read_table

BLANKS = r"[\x20\x09-\x0D]+"


@dataclass(frozen=True)
class HashIndex:
    """A bucket is split while it has more than ``bucket_keys`` keys, up to ``most_bits`` bits of the key.

    A key with more than ``chain_rows`` rows is dealt to several tasks, whose
    first texts are compared once more.
    """

    bucket_keys: int = 2000
    most_bits: int = 16
    chain_rows: int = 500


def directory(keys: np.ndarray, most: int) -> np.ndarray:
    """The bucket of each slot, given how many keys fall into each finest slot (a power of two of them).

    Starts with one slot. While a bucket holds more than ``most`` keys it is
    split in two; when a bucket with a single slot must split, the directory
    doubles first.
    """
    total = np.concatenate(([0], np.cumsum(keys)))
    slots = np.zeros(1, np.int64)
    full = [0]
    buckets = 1
    while full:
        bucket = full.pop()
        mine = np.flatnonzero(slots == bucket)
        width = len(keys) // len(slots)
        if total[(mine[-1] + 1) * width] - total[mine[0] * width] <= most:
            continue
        if len(mine) == 1:
            if width == 1:
                continue
            slots = np.repeat(slots, 2)
            mine = np.array([2 * mine[0], 2 * mine[0] + 1])
        slots[mine[len(mine) // 2 :]] = buckets
        full += [bucket, buckets]
        buckets += 1
    return slots


def _chained(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the different texts under each key of a stream sorted by key, by comparing their bytes."""
    last, chain = None, {}
    for b in batches:
        numbers, prints, heads = [], [], []
        dealt = b.column("parts").to_pylist()
        for key, part, parts, text in zip(b.column("key").to_pylist(), b.column("part").to_pylist(), dealt, b.column("text")):
            if (key, part) != last:
                last, chain = (key, part), {}
            raw = text.as_buffer().to_pybytes()
            fresh = raw not in chain
            if fresh:
                chain[raw] = len(chain), hashlib.sha256(raw).digest()
            number, digest = chain[raw]
            numbers.append(number)
            prints.append(digest)
            heads.append(raw.decode() if fresh and parts > 1 else None)
        kept = [c for c in b.schema.names if c not in ("text", "parts")]
        yield pa.RecordBatch.from_arrays(
            [*(b.column(c) for c in kept), pa.array(numbers, pa.int64()), pa.array(prints, pa.binary()), pa.array(heads, pa.string())], [*kept, "chain", "sha", "head"]
        )


def exact_copies(docs: DataFrame, cfg: HashIndex = HashIndex()) -> DataFrame:
    """Groups of documents with equal texts, white space aside.

    Returns one row for each row of ``docs``: ``doc_id``, ``keep_id`` (the
    document of its group that stays), ``group_size``, ``kept`` and
    ``text_sha256`` of the text without spaces, tabs and line ends. The row with
    the most characters stays, then the one with the smallest id; null ids come
    last, and of rows that are equal in all of this exactly one stays.

    A null text counts as empty, and all empty texts are copies of each other.
    Other columns are ignored. An empty table gives an empty result.

    Keys are 64-bit hashes. The directory of buckets comes from counts of keys,
    at most 2 ** ``most_bits`` numbers. Each task owns whole buckets, or a part
    of one key's rows where copies are many, and compares bytes there. Its
    findings, without the texts, form the index in shared storage.
    """
    spark = docs.sparkSession
    ship_package(spark)
    stage = Stage(spark, "copies")
    text = F.coalesce("text", F.lit(""))
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.char_length(text).alias("chars"), F.regexp_replace(text, BLANKS, "").alias("text"))
    keyed = plain.withColumn("key", F.xxhash64("text"))
    counts = stage.write(keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")))

    finest = np.zeros(2**cfg.most_bits, np.int64)
    for slot, n in counts.groupBy(F.shiftrightunsigned("key", 64 - cfg.most_bits)).count().collect():
        finest[slot] = n
    slots = directory(finest, cfg.bucket_keys)
    bits = len(slots).bit_length() - 1
    # At most one row for each slot, 2 ** most_bits in all.
    index = F.broadcast(spark.createDataFrame(list(enumerate(slots.tolist())), "slot long, bucket long"))
    slot = F.shiftrightunsigned("key", 64 - bits) if bits else F.lit(0).cast("long")

    many = counts.filter(F.col("n") > cfg.chain_rows).select("key", F.ceil(F.col("n") / cfg.chain_rows).alias("parts"))
    if many.count() <= 50_000:
        many = F.broadcast(many)
    parts = F.coalesce("parts", F.lit(1)).cast("long")
    dealt = keyed.join(many, "key", "left").withColumn("parts", parts).withColumn("slot", slot).join(index, "slot").drop("slot")
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("doc_id", "chars"), "parts"))
    owned = dealt.select("bucket", "key", "part", "parts", "doc_id", "chars", "text").repartition("bucket", "part").sortWithinPartitions("key", "part")
    found = owned.mapInArrow(_chained, "bucket long, key long, part long, doc_id long, chars int, chain long, sha binary, head string")
    entries = stage.write(found.withColumn("row", F.monotonically_increasing_id()))

    # First texts of the parts of one key: equal ones get the same number.
    heads = entries.filter("head is not null").select("key", F.lit(0).cast("long").alias("part"), F.lit(1).alias("parts"), F.col("part").alias("own_part"), F.col("chain").alias("own_chain"), F.col("head").alias("text"))
    joined = heads.repartition("key").sortWithinPartitions("key").mapInArrow(_chained, "key long, part long, own_part long, own_chain long, chain long, sha binary, head string")
    joined = joined.select("key", F.col("own_part").alias("part"), F.col("own_chain").alias("chain"), F.col("chain").alias("joint"))
    # The best row has the greatest of these: more characters, then the smaller id.
    best = F.struct("chars", F.col("doc_id").isNotNull().alias("named"), (-F.col("doc_id")).alias("low"), (-F.col("row")).alias("row"))
    partly = entries.groupBy("key", "part", "chain").agg(F.max(best).alias("best"), F.count(F.lit(1)).alias("n")).join(joined, ["key", "part", "chain"], "left")
    partly = stage.write(partly.withColumn("joint", F.coalesce("joint", "chain")))
    groups = partly.groupBy("key", "joint").agg(F.max("best").alias("best"), F.sum("n").alias("group_size"))
    ends = partly.select("key", "part", "chain", "joint").join(groups, ["key", "joint"]).select("key", "part", "chain", "best", "group_size")
    result = entries.join(ends, ["key", "part", "chain"]).select(
        "doc_id", (-F.col("best.low")).alias("keep_id"), "group_size", (F.col("row") == -F.col("best.row")).alias("kept"), F.lower(F.hex("sha")).alias("text_sha256")
    )
    return stage.finish(result)


def copied_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts among all ``documents``."""
    return exact_copies(read_table(spark, folder, "documents"))
