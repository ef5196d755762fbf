"""Intermediate tables on the cluster's shared folder, dropped as soon as they are replaced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from venuerec.session import new_run_dir


class Scratch:
    """Tables written by one operator run, each under a fresh folder of its own.

    A written table cuts the lineage, so a lost executor costs one re-read.
    ``drop`` removes a table this object wrote; it never touches other paths.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.label, self.paths = spark, label, {}

    def write(self, df: DataFrame) -> DataFrame:
        path = new_run_dir(self.spark, self.label)
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(table)] = (table, path)
        return table

    def drop(self, *tables: DataFrame) -> None:
        for table in tables:
            _, path = self.paths.pop(id(table))
            target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
