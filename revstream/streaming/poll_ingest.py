"""The poll-path ingest job over landed recent-changes responses.

Per micro-batch of responses it keeps the first sighting of each change
(within the batch by poll time, response and position; across batches by
an anti-join against the keys that earlier batches stored, which are
partitioned by the hour of the change itself, so a batch reads the hours of
its own changes and nothing is ever forgotten), stores the kept changes as edits, recomputes the
poll-path minute counters and per-minute article counts of every minute
the batch touched from the stored edits, and inserts alerts whose key is
not yet stored. Everything a batch writes is in its own partitions or is a
recomputation, and earlier batches are read as ``batch_id < current``, so a
replayed batch leaves all four tables unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revstream import functions as RF
from revstream.operators import rollups, spikes
from revstream.schemas import ARTICLE_COUNT_COLS, MINUTE_STATS_COLS, SPIKE_ALERT_COLS
from revstream.schemas import SPIKE_ALERTS as SPIKE_ALERTS_SCHEMA
from revstream.sources import poll as P
from revstream.sources.sinks import write_batch
from revstream.streaming.dedupe import key_hour, new_sightings
from revstream.streaming.tables import DayChange, read_batches, read_hours, read_keyed, touched_hours, upsert, write_by_hour

EDITS, ARTICLE_COUNTS, SPIKE_ALERTS, MINUTE_STATS = "edits", "article_counts", "spike_alerts", "minute_stats"
SEEN_CHANGES = "seen_changes"
KEY_COLS = ("key_language", "key_title", "key_timestamp")
ARTICLE_MINUTE = ("window_start", "title", "wiki")


def store_kept_edits(fresh: DataFrame, target: str, batch_id: int) -> DataFrame:
    """Store the batch's new sightings as edits, with their change key;
    returns the kept edits."""
    kept = P.normalize_polled(fresh, [F.col(k).alias(c) for k, c in zip(P.CHANGE_KEY, KEY_COLS)])
    write_by_hour(kept.withColumn("ingested_at", F.current_timestamp()), f"{target}/{EDITS}", batch_id, "event_time")
    keys = kept.select(*KEY_COLS).withColumn("key_hour", key_hour("key_timestamp"))
    write_batch(keys, f"{target}/{SEEN_CHANGES}", batch_id, ("key_hour",))
    return kept


def process_poll_batch(spark: SparkSession, changes: DataFrame, target: str, batch_id: int) -> list[int]:
    """Store a batch of changes; returns the hours since the epoch of those kept."""
    fresh = new_sightings(changes, f"{target}/{SEEN_CHANGES}", batch_id, KEY_COLS).persist()
    touched = None
    try:
        if fresh.isEmpty():
            return []
        kept = store_kept_edits(fresh, target, batch_id)

        touched = kept.select(RF.minute_floor("event_time").alias("window_start"), "title", "wiki") \
            .distinct().persist()
        hours = touched_hours(touched, "window_start")
        stored = (read_hours(spark, f"{target}/{EDITS}", hours)
                  .filter(F.col("batch_id") <= batch_id)
                  .withColumn("window_start", RF.minute_floor("event_time")))
        in_minutes = stored.join(touched.select("window_start").distinct(), "window_start", "left_semi")
        upsert(f"{target}/{MINUTE_STATS}", rollups.polled_minute_stats(in_minutes).select(*MINUTE_STATS_COLS), batch_id, "window_start")
        in_articles = stored.join(touched, list(ARTICLE_MINUTE), "left_semi")
        counts = rollups.minute_article_counts(in_articles).withColumn("window_minutes", F.lit(1)).select(*ARTICLE_COUNT_COLS)
        upsert(f"{target}/{ARTICLE_COUNTS}", counts, batch_id, "window_start")

        prior = (in_articles.filter(F.col("batch_id") < batch_id)
                 .groupBy("window_start", "title", "wiki").agg(F.count(F.lit(1)).alias("prior_count")))
        alerts = spikes.polled_spike_alerts(kept, prior=prior).select(*SPIKE_ALERT_COLS)
        earlier = read_hours(spark, f"{target}/{SPIKE_ALERTS}", hours)
        if earlier is not None:
            alerts = alerts.join(earlier.where(F.col("batch_id") < batch_id).select("detected_at", "title", "wiki"),
                                 ["detected_at", "title", "wiki"], "left_anti")
        write_by_hour(alerts.select(*SPIKE_ALERT_COLS), f"{target}/{SPIKE_ALERTS}", batch_id, "detected_at")
        return hours
    finally:
        if touched is not None:
            touched.unpersist()
        fresh.unpersist()


def poll_batch_writer(target: str):
    day_change = DayChange()
    keyed = {f"{target}/{MINUTE_STATS}": ["window_start"], f"{target}/{ARTICLE_COUNTS}": ARTICLE_MINUTE}

    def process(batch_df: DataFrame, batch_id: int) -> None:
        hours = process_poll_batch(batch_df.sparkSession, batch_df, target, batch_id)
        if hours:
            day_change.merge(batch_df.sparkSession, keyed, hours, batch_id)
    return process


def start_poll_ingest(responses: DataFrame, target: str, trigger: dict | None = None,
                      checkpoint: str | None = None, writer=None) -> StreamingQuery:
    """Start the job over a streaming DataFrame of landed responses."""
    # Reported changes per batch appear in the query progress (observedMetrics).
    changes = P.explode_poll_responses(responses).observe(
        "poll_counts", F.count(F.lit(1)).alias("reported_changes"),
        F.count_if(F.col("position") == 0).alias("responses_with_changes"))
    return (changes.writeStream.foreachBatch(writer or poll_batch_writer(target))
            .option("checkpointLocation", checkpoint or f"{target}/_checkpoint")
            .trigger(**(trigger or {"processingTime": "10 seconds"}))
            .start())


def read_stored(spark: SparkSession, target: str, table: str) -> DataFrame | None:
    """A table the job wrote, without bookkeeping columns; None before its first write."""
    if table in (MINUTE_STATS, ARTICLE_COUNTS):
        return read_keyed(spark, f"{target}/{table}", ["window_start"] if table == MINUTE_STATS else ARTICLE_MINUTE)
    stored = read_batches(spark, f"{target}/{table}", SPIKE_ALERTS_SCHEMA if table == SPIKE_ALERTS else None)
    return None if stored is None else stored.drop("batch_id", "event_date", "event_hour")
