"""First sightings of polled changes across the batches of a stream.

What a job stored is also its memory: sightings lie in a folder for each hour
in the changes' own time text, and equal changes have equal texts, so a batch
opens the hours of its own changes and no others. After a restart the memory
is still there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from revstream import functions as RF
from revstream.sources import poll as P
from revstream.sources.sinks import write_batch
from revstream.streaming.tables import read_batches, read_folders

SIGHTINGS = "sightings"
# Stored without rows, the table has no file to take these from.
SIGHTING_SCHEMA = "response_id long, position int, polled_at timestamp, language string, title string, timestamp string"
SIGHTING_COLS = ("response_id", "position", "polled_at", *P.CHANGE_KEY)


def key_hour(timestamp: str) -> Column:
    """The hour in a change's own time text; one value for all other texts."""
    return F.coalesce(F.nullif(F.regexp_extract(timestamp, r"^\d{4}-\d{2}-\d{2}T\d{2}", 0), F.lit("")), F.lit("none"))


def new_sightings(changes: DataFrame, path: str, batch_id: int, stored_key: Sequence[str] = P.CHANGE_KEY, delay: str | None = None) -> DataFrame:
    """The first sighting in this batch of each change that no earlier batch
    stored in the table ``path``, where ``stored_key`` names the key.

    With a ``delay`` such as ``"72 hours"``, a change is forgotten that long
    after the sighting that was kept; the table then has ``polled_at`` and is
    partitioned by its day, ``seen_date``.
    """
    first = P.dedupe_changes(changes)
    opened = changes.agg(F.collect_set(key_hour("timestamp")).alias("hours"), RF.utc_date(_before(F.min("polled_at"), delay)).alias("since")).first()
    stored = read_folders(changes.sparkSession, path, [f"key_hour={hour}" for hour in opened.hours])
    if stored is None:
        return first
    seen = stored.where(F.col("batch_id") < batch_id)
    if delay is not None:
        seen = seen.where(F.col("seen_date") >= F.lit(opened.since))
    seen = seen.select(*[F.col(name).alias(f"_seen_{i}") for i, name in enumerate(stored_key)], *([F.col("polled_at").alias("_seen_at")] if delay else []))
    same = [first[name].eqNullSafe(seen[f"_seen_{i}"]) for i, name in enumerate(P.CHANGE_KEY)]
    if delay is not None:
        same.append(seen["_seen_at"] >= _before(first["polled_at"], delay))
    return first.join(seen, same, "left_anti")


def _before(time: Column, delay: str | None) -> Column:
    return time if delay is None else time - F.expr(f"INTERVAL '{delay}'")


def start_dedupe(responses: DataFrame, target: str, delay: str = "72 hours", trigger: dict | None = None,
                 checkpoint: str | None = None) -> StreamingQuery:
    """Store the first sightings of a stream of landed responses, which come in
    the order of their poll times; a batch written twice counts once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # read twice, decoded once
        try:
            fresh = new_sightings(batch, f"{target}/{SIGHTINGS}", batch_id, delay=delay)
            placed = fresh.withColumn("key_hour", key_hour("timestamp")).withColumn("seen_date", RF.utc_date("polled_at"))
            write_batch(placed, f"{target}/{SIGHTINGS}", batch_id, ("key_hour", "seen_date"))
        finally:
            batch.unpersist()

    return (P.explode_poll_responses(responses).select(*SIGHTING_COLS).writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint or f"{target}/_checkpoint")
            .trigger(**(trigger or {"processingTime": "10 seconds"})).start())


def read_sightings(spark: SparkSession, target: str) -> DataFrame | None:
    """What ``start_dedupe`` stored; None before its first write."""
    stored = read_batches(spark, f"{target}/{SIGHTINGS}", StructType.fromDDL(SIGHTING_SCHEMA))
    return None if stored is None else stored.select(*SIGHTING_COLS)
