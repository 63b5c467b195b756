"""Intermediate tables of one run, kept in the working folder all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from loanrisk.workspace import work_dir


class Scratch:
    """A new folder for one run; tables written here cut lineage and survive lost executors."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"
        self._tables = 0
        self._kept: dict[int, str] = {}

    def path(self, name: str) -> str:
        """A path in this run's folder that no earlier table has."""
        self._tables += 1
        return f"{self.root}/{self._tables:03d}-{name}"

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return the written table."""
        path = self.path(name)
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self._kept[id(table)] = path
        return table

    def drop(self, table: DataFrame) -> None:
        """Delete a table that ``keep`` returned, once nothing will read it again."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._kept.pop(id(table)))
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
