"""Writers: broker messages and replay-safe table writes.

Plain Parquet has no MERGE, so every write a job may repeat after a failure
goes to partitions that only that batch owns (``batch_id``), with dynamic
partition overwrite: writing the same batch again replaces exactly its own
files and leaves the table unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revstream import functions as RF
from revstream.schemas import EDIT_FIELDS


def encode_edit_messages(edits: DataFrame, keep: Sequence[str] = ("seq",)) -> DataFrame:
    """Serialize edits as flat JSON messages with all 11 fields present.

    Nulls are written as JSON null; event_time is ISO-8601 with a UTC offset.
    """
    fields = [RF.iso_time("event_time").alias("event_time") if f == "event_time" else F.col(f)
              for f in EDIT_FIELDS]
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return edits.select(*keep, value.alias("value"))


def publish_messages(messages: DataFrame, fmt: str = "kafka", options: dict | None = None,
                     path: str | None = None, headers: Sequence[str] = ()) -> None:
    """Publish unkeyed messages (a ``value`` column).

    ``fmt="kafka"`` needs the Kafka connector and ``kafka.bootstrap.servers``
    and ``topic`` options (``kafka.compression.type`` for compression). Any
    file format writes ``value`` plus the ``headers`` columns to ``path``.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        messages.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary")) \
            .write.format("kafka").options(**opts).save()
        return
    messages.select(*headers, "value").write.mode("append").format(fmt).options(**opts).save(path)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one batch's rows so that a replay of the batch is a no-op.

    Rows go to ``batch_id=<id>`` partitions (under ``partition_by``) with
    dynamic partition overwrite, so a second write of the same batch
    replaces only what the first one wrote.
    """
    (df.withColumn("batch_id", F.lit(int(batch_id)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by, "batch_id").parquet(path))


def with_event_date(edits: DataFrame) -> DataFrame:
    return edits.withColumn("event_date", RF.utc_date("event_time"))


def store_edits_by_date(edits: DataFrame, path: str, batch_id: int = 0,
                        keep: Sequence[str] = ("seq",)) -> None:
    """Store edits partitioned by UTC event date, stamped with the write
    time as ``ingested_at``; replay-safe per ``batch_id``."""
    rows = with_event_date(edits).select(
        *keep, "event_date", *EDIT_FIELDS, F.current_timestamp().alias("ingested_at"))
    write_batch(rows, path, batch_id, ("event_date",))


def read_written(spark, path: str) -> DataFrame:
    """Read a table written by ``write_batch`` without its bookkeeping column."""
    return spark.read.parquet(path).drop("batch_id")


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict) -> None:
    """Append rows to a database table (the JDBC driver must be on the
    classpath). Not replay-safe by itself: use it from a job whose batch ids
    the target can deduplicate, or write to Parquet with ``write_batch``."""
    df.write.jdbc(url=url, table=table, mode="append", properties=properties)
