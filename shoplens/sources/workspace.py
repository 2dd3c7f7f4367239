"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.session import fresh_subdir


class Workspace:
    """Writes intermediate tables of one operator run and removes those it wrote.

    A stored table cuts the lineage: if an executor is lost, later steps read
    the files again instead of repeating the work behind them.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = fresh_subdir(spark, purpose)
        self._paths: dict[int, str] = {}
        self._count = 0

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet under the shared folder and read it back."""
        self._count += 1
        path = f"{self.root}/{self._count}"
        df.write.parquet(path)
        kept = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(kept)] = path
        return kept

    def release(self, table: DataFrame) -> None:
        """Delete the files of a table that this workspace stored."""
        path = self._paths.pop(id(table))
        jvm = self.spark.sparkContext._jvm
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
