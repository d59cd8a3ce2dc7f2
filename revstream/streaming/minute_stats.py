"""Streaming per-minute statistics with state across micro-batches.

A minute's row is updated whenever a batch brings edits of that minute,
however late; the output table keeps one row per minute. Distinct editors
are kept as a set per minute in the state store, so with no watermark the
state grows with the minutes seen; a watermark bounds it (and then drops
edits later than the watermark).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revstream import functions as RF
from revstream.schemas import MINUTE_STATS_COLS
from revstream.streaming.tables import DayChange, touched_hours, upsert


def streaming_minute_stats(edits: DataFrame, order: Sequence[str], watermark: str | None = None) -> DataFrame:
    """The running aggregate; emit it in update mode."""
    if watermark:
        # Grouping by the window itself keeps its event-time metadata, so
        # records later than the watermark are dropped and state is evicted.
        edits = edits.withWatermark("event_time", watermark)
        key = F.window("event_time", "1 minute").alias("_w")
    else:
        key = RF.minute_floor("event_time").alias("window_start")
    stats = (edits.groupBy(key)
             .agg(F.count(F.lit(1)).alias("total_edits"),
                  F.count_if(F.col("is_bot")).alias("bot_edits"),
                  F.count_if(~F.col("is_bot")).alias("human_edits"),
                  F.count_if(F.col("is_new_page")).alias("new_pages"),
                  F.size(F.collect_set("user_name")).cast("long").alias("unique_editors"),
                  F.min_by("language", F.struct(*order)).alias("top_language")))
    if watermark:
        stats = stats.withColumn("window_start", F.col("_w.start")).drop("_w")
    return stats


def start_minute_stats(edits: DataFrame, target: str, order: Sequence[str], watermark: str | None = None,
                       trigger: dict | None = None, checkpoint: str | None = None) -> StreamingQuery:
    """Maintain ``<target>/minute_stats`` (one row per minute) from a stream
    of valid edits."""
    table, day_change = f"{target}/minute_stats", DayChange()

    def store(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*MINUTE_STATS_COLS).persist()  # else each use would run the aggregation again
        try:
            upsert(table, rows, batch_id, "window_start")
            if hours := touched_hours(rows, "window_start"):
                day_change.merge(batch.sparkSession, {table: ["window_start"]}, hours, batch_id)
        finally:
            rows.unpersist()
    return (streaming_minute_stats(edits, order, watermark).writeStream.outputMode("update")
            .foreachBatch(store)
            .option("checkpointLocation", checkpoint or f"{target}/_checkpoint_minute_stats")
            .trigger(**(trigger or {"processingTime": "10 seconds"})).start())
