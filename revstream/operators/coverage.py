"""Where polling may have missed changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revstream import functions as RF


def poll_coverage_gaps(responses: DataFrame, changes: DataFrame, chunk_minutes: int = 60) -> DataFrame:
    """Stretches of time in an edition that no polled response covers.

    ``changes`` are the responses' exploded changes. A response covers the
    time from its oldest to its newest change. One row for each that starts
    after all that earlier ones of its edition reached: ``response_id``,
    ``language``, ``gap_start``, ``gap_end`` and ``failed_polls``, the
    responses without changes since the one before that had some.

    An edition's history is cut into chunks of time, which are summed up first,
    so no task goes through all of it.
    """
    spans = changes.select("response_id", RF.parse_event_time("timestamp").alias("at")).groupBy("response_id").agg(
        F.min("at").alias("oldest"), F.max("at").alias("newest")).where("oldest is not null")
    rows = responses.select("response_id", "language", "polled_at", F.floor(F.unix_seconds("polled_at") / (60 * chunk_minutes)).alias("chunk")) \
        .join(spans, "response_id", "left")
    chunk = Window.partitionBy("language", "chunk").orderBy("polled_at", "response_id")
    earlier = chunk.rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("place", F.row_number().over(chunk)).withColumn("covering", F.when(F.col("newest").isNotNull(), F.col("place")))
    inside = placed.withColumn("reached", F.max("newest").over(earlier)).withColumn("last", F.max("covering").over(earlier))

    before = Window.partitionBy("language").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = placed.groupBy("language", "chunk").agg(F.count(F.lit(1)).alias("n"), F.max("newest").alias("newest"), F.max("covering").alias("covering"))
    chunks = chunks.withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0)))
    chunks = chunks.select("language", "chunk", "start", F.max("newest").over(before).alias("reached_before"),
                           F.max(F.col("start") + F.col("covering")).over(before).alias("last_before"))
    joined = inside.join(chunks, ["language", "chunk"]).withColumn("gap_start", F.greatest("reached", "reached_before"))
    return joined.where("oldest > gap_start").select(
        "response_id", "language", "gap_start", F.col("oldest").alias("gap_end"),
        (F.col("start") + F.col("place") - F.coalesce(F.col("start") + F.col("last"), "last_before") - 1).cast("long").alias("failed_polls"))
