"""Split and fold jobs."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.operators import splits
from helioframe.plans.context import Tables
from helioframe.session import new_output_dir


def split_bounds(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return splits.split_bounds(t.clean, t.scfg)


def assign_splits(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return splits.label_splits(t.clean.select("site_id", "period_end"), t.bounds)


def split_manifest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per-site split bounds and counts; the manifest is also written as JSON."""
    t = Tables(spark, root)
    m = splits.split_manifest(t.clean, t.scfg)
    out = out or new_output_dir(spark, "split-manifest")
    m.write.mode("overwrite").json(os.path.join(out, "splits.json"))
    return spark.read.schema(m.schema).json(os.path.join(out, "splits.json"))


def cv_folds(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).folds


def fold_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return splits.fold_summary(splits.train_positions(t.features_split), t.folds)


def recent_history(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    train = t.features_split.filter(F.col("split") == "train").select("site_id", "period_end")
    return splits.recent_history(train)


def valid_anchors(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return splits.valid_anchors(splits.train_positions(t.features_split), t.folds)


def scoreable_origins(spark: SparkSession, root: str, start=None, end=None, cap: int | None = None) -> DataFrame:
    t = Tables(spark, root)
    replay = t.features_split.filter(F.col("split") == "replay")
    return splits.scoreable_origins(replay, start, end, cap)
