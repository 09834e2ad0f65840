"""From raw documents to token ids: filter, remove repeated lines and near copies, mix, tokenise.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame. ``docs`` is
what the stage before kept; ``folder`` holds the other tables. All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.llm.lines import remove_shared_lines
from helioframe.llm.mixing import mixed
from helioframe.llm.near_text import near_duplicates
from helioframe.llm.pieces import MODEL, Pieces, encode
from helioframe.llm.quality import held_out, train, with_score
from helioframe.llm.staging import Stage
from helioframe.sources.tables import read_table

LEAST_QUALITY = 0.3
#: Up to so many ids, 16 bytes each, go to all tasks, and the texts stay where they are.
BROADCAST_IDS = 1_000_000


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, fitted on ``labels``, does not reject."""
    forest = train(docs, read_table(spark, folder, "labels").filter(~held_out()))
    return with_score(docs, forest, "_score").filter(F.col("_score") >= LEAST_QUALITY).drop("_score")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the line blocks of earlier ones; those that consisted of nothing else go."""
    left = remove_shared_lines(docs).filter("n_removed = 0 or text <> ''")
    return left.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies. Of an id with several texts all stay unless each is a near copy."""
    gone = near_duplicates(docs).groupBy("doc_id").agg(F.max("kept").alias("kept")).filter("not kept").select("doc_id")
    if gone.count() <= BROADCAST_IDS:
        gone = F.broadcast(gone)
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix in reading order: a document comes as often as its source's target asks."""
    return mixed(docs)


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document of the mix, by the model in the folder that TOKENIZER_DIR names."""
    return encode(docs, Pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], MODEL)))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_shared_lines),
    ("near-duplicate removal", keep_one_of_each),
    ("source mixing", mix_sources),
    ("piece encoding", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; each result is written to shared storage and read again."""
    stage = Stage(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for n, (_, step) in enumerate(STAGES):
        docs = step(spark, docs, folder)
        if n + 1 < len(STAGES):
            docs = stage.write(docs)
    return docs
