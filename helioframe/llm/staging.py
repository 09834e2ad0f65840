"""Intermediate tables in the folder that ``spark.checkpoint.dir`` names.

A staged table cuts the lineage: when an executor is lost, later jobs read the
table again from shared storage and nothing upstream is recomputed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from helioframe.session import shared_dir


class Stage:
    """Writes tables into a new folder of its own and removes those that are no longer read."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
        self._n = 0
        self._paths: dict[int, str] = {}
        self._tables: list[DataFrame] = []

    def write(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return the table that reads it back."""
        self._n += 1
        path = f"{self.root}/{self._n}"
        df.write.parquet(path)
        out = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(out)] = path
        self._tables.append(out)  # an id stays unique while its object lives
        return out

    def _remove(self, path: str) -> None:
        """Remove a table that ``write`` made; nothing else is ever passed in."""
        gone = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        gone.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(gone, True)

    def drop(self, *tables: DataFrame) -> None:
        """Remove tables that ``write`` returned, once nothing will read them."""
        for t in tables:
            self._remove(self._paths.pop(id(t)))

    def finish(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the last table, remove all others, and return it."""
        before = list(self._paths.values())
        out = self.write(df)
        for path in before:
            self._remove(path)
        self._paths = {id(out): self._paths[id(out)]}
        return out
