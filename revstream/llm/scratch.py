"""Intermediate tables of one run, as Parquet in the shared work folder.

A written table cuts the lineage: when an executor is lost, later steps read
the table again instead of repeating the work before it. Its measured size
also lets Spark pick the join that fits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revstream.session import new_run_dir


class Scratch:
    """Tables written under a folder that only this object uses."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = new_run_dir(spark, job)
        self._tables: list[tuple[DataFrame, str]] = []
        self._written = 0

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return the table read back."""
        path = f"{self.root}/{self._written:03d}-{name}"
        self._written += 1
        df.write.parquet(path)
        # The schema is given because a table without rows may have no file.
        table = self.spark.read.schema(df.schema).parquet(path)
        self._tables.append((table, path))
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that ``keep`` returned and nothing will read again."""
        for made, name in self._tables:
            if any(made is table for table in tables):
                path = self.spark._jvm.org.apache.hadoop.fs.Path(name)
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        self._tables = [x for x in self._tables if not any(x[0] is table for table in tables)]
