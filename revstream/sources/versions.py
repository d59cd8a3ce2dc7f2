"""Several tables replaced together.

A store holds whole versions of a set of tables, ``version=<n>/<table>``. A
version counts once its mark exists, which is written last, so readers see
either all of the old tables or all of the new ones, whenever a job stops.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

MARK = "_COMPLETE"


def _versions(spark: SparkSession, path: str, mark: str = "") -> list[int]:
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/version=*{mark}")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(int(re.search(r"/version=(\d+)", status.getPath().toString())[1]) for status in found or [])


def replace_together(spark: SparkSession, path: str, tables: dict[str, Callable[[dict[str, DataFrame]], DataFrame]]) -> int:
    """Write a new version of all tables, in the order given, and make it the
    current one; returns its number.

    Each table is made from those written before it, by name. A version that
    a failed job left without its mark is passed over. Earlier versions stay
    for readers that still use them; a retention job may delete them.
    """
    version = max(_versions(spark, path), default=0) + 1
    folder, written = f"{path}/version={version}", {}
    for name, make in tables.items():
        table = make(dict(written))
        table.write.parquet(f"{folder}/{name}")
        written[name] = spark.read.schema(table.schema).parquet(f"{folder}/{name}")
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{MARK}")
    mark.getFileSystem(spark._jsc.hadoopConfiguration()).create(mark, False).close()
    return version


def read_current(spark: SparkSession, path: str, table: str) -> DataFrame | None:
    """A table of the newest complete version; None before the first one."""
    complete = _versions(spark, path, f"/{MARK}")
    return spark.read.parquet(f"{path}/version={complete[-1]}/{table}") if complete else None
