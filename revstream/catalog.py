"""Reading the stored tables and raw captures by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "change_feed", "edit_messages", "poll_responses", "edit_log",
    "article_counts", "minute_stats", "spike_alerts", "wiki_sites",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a folder of Parquet tables (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict) -> DataFrame:
    """Read a stored table from a database; filters and column pruning are
    pushed to the database by Spark's JDBC source."""
    return spark.read.jdbc(url=url, table=table, properties=properties)
