"""The stream-path ingest job.

Per micro-batch of valid edits it (1) stores the edits, (2) appends
per-batch article counts with the more-than-10 spike flag, (3) appends an
alert per flagged article and (4) recomputes the minute statistics of every
minute the batch touched from all stored edits of those minutes, so a
minute split across batches, or completed by late edits, has one correct
row. Steps 1-3 write only their batch's own partitions and step 4 is a
recomputation, so a batch replayed after a failure leaves every table as
it was; the checkpoint makes a restart resume where the last run stopped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revstream import functions as RF
from revstream.operators import rollups
from revstream.schemas import EDIT_FIELDS, MINUTE_STATS_COLS
from revstream.schemas import SPIKE_ALERTS as SPIKE_ALERTS_SCHEMA
from revstream.sources import change_feed as CF
from revstream.sources import edit_messages as EM
from revstream.sources.sinks import write_batch
from revstream.streaming.tables import DayChange, read_batches, read_hours, read_keyed, touched_hours, upsert, write_by_hour

EDITS, ARTICLE_COUNTS, SPIKE_ALERTS, MINUTE_STATS = "edits", "article_counts", "spike_alerts", "minute_stats"


def valid_message_edits(records: DataFrame) -> DataFrame:
    """Broker records -> valid edits: decoded against the fixed schema,
    event time parsed, rows without time or title dropped, flags false when
    null. Keeps the broker identity and arrival time."""
    decoded = EM.decode_edit_messages(records, keep=("partition", "offset", "timestamp"))
    return EM.with_flag_defaults(EM.valid_edits(decoded))


def valid_feed_edits(lines: DataFrame) -> DataFrame:
    """Raw feed lines -> valid edits through the producer's rules."""
    records = CF.normalize_changes(CF.decode_and_parse(lines.select("capture_id", "data")))
    return EM.valid_edits(records)


def store_batch_edits(batch: DataFrame, target: str, batch_id: int, ids: Sequence[str],
                      extra: Sequence[str] = ()) -> None:
    rows = batch.select(*ids, *extra, *EDIT_FIELDS, F.current_timestamp().alias("ingested_at"))
    write_by_hour(rows, f"{target}/{EDITS}", batch_id, "event_time")


def store_batch_rollups(spark: SparkSession, batch: DataFrame, target: str, batch_id: int,
                        order: Sequence[str], baseline_minutes: int | None = None) -> list[int]:
    """Store the batch's rollups; returns the hours since the epoch that its edits fall in."""
    counts = (batch.groupBy(*rollups.ARTICLE)
              .agg(F.min("event_time").alias("window_start"), F.count(F.lit(1)).alias("edit_count"))
              .select("window_start", F.lit(rollups.BATCH_WINDOW_LABEL).alias("window_minutes"),
                      *rollups.ARTICLE, "edit_count",
                      (F.col("edit_count") > rollups.BATCH_SPIKE_ABOVE).alias("is_spike")))
    counts = counts.persist()
    write_batch(counts, f"{target}/{ARTICLE_COUNTS}", batch_id)
    flagged = counts.filter("is_spike")
    if baseline_minutes:
        flagged = with_stored_baseline(spark, flagged, target, baseline_minutes)
    else:
        flagged = (flagged.withColumn("baseline_avg", F.lit(None).cast("double"))
                   .withColumn("spike_ratio", F.lit(None).cast("double")))
    alerts = flagged.select(
        F.current_timestamp().alias("detected_at"), *rollups.ARTICLE,
        F.col("edit_count").alias("edits_in_window"), "baseline_avg", "spike_ratio",
        F.lit(True).alias("is_active"))
    write_batch(alerts, f"{target}/{SPIKE_ALERTS}", batch_id)
    counts.unpersist()
    return refresh_minutes(spark, batch, target, batch_id, order)


def with_stored_baseline(spark: SparkSession, flagged: DataFrame, target: str, minutes: int) -> DataFrame:
    """Add baseline_avg (the article's stored edits in the ``minutes`` before
    its first edit in this batch, divided by ``minutes``) and spike_ratio
    (the batch count over it, null when 0) to flagged article counts.

    Only flagged articles are looked up, in the stored edits of the hours
    the look-back covers; edits of this batch start at or after
    the window, and later batches are not stored yet when a batch is
    replayed, so the result does not change on replay.
    """
    span = F.make_dt_interval(mins=F.lit(minutes))
    keys = flagged.select(*rollups.ARTICLE, "window_start")
    hours = touched_hours(keys, *[F.col("window_start") - F.make_dt_interval(mins=F.lit(m)) for m in (*range(0, minutes, 60), minutes)])
    if not hours:
        return flagged.withColumn("baseline_avg", F.lit(None).cast("double")).withColumn(
            "spike_ratio", F.lit(None).cast("double"))
    stored = (read_hours(spark, f"{target}/{EDITS}", hours)
              .select(*rollups.ARTICLE, F.col("event_time").alias("_t")))
    before = (keys.join(stored, list(rollups.ARTICLE))
              .filter((F.col("_t") >= F.col("window_start") - span) & (F.col("_t") < F.col("window_start")))
              .groupBy(*rollups.ARTICLE).agg(F.count(F.lit(1)).alias("_before")))
    base = F.coalesce(F.col("_before"), F.lit(0)).cast("double") / F.lit(float(minutes))
    out = (flagged.join(before, list(rollups.ARTICLE), "left").withColumn("baseline_avg", base)
           .withColumn("spike_ratio", F.try_divide(F.col("edit_count").cast("double"),
                                                   F.nullif("baseline_avg", F.lit(0.0))))
           .drop("_before"))
    return out


def refresh_minutes(spark: SparkSession, batch: DataFrame, target: str, batch_id: int, order: Sequence[str]) -> list[int]:
    """Recompute the minutes a stored batch touched from all edits; returns the hours they lie in.

    The batch at hand gives its own edits, so only those of other batches are
    read from the stored hours.
    """
    hours = touched_hours(batch, "event_time")
    touched = batch.select(RF.minute_floor("event_time").alias("_minute")).distinct()
    columns = [*order, *EDIT_FIELDS]
    others = (read_hours(spark, f"{target}/{EDITS}", hours).where(F.col("batch_id") != batch_id)
              .withColumn("_minute", RF.minute_floor("event_time"))
              .join(touched, "_minute", "left_semi"))
    edits = batch.where("event_time is not null").select(*columns).unionByName(others.select(*columns))
    upsert(f"{target}/{MINUTE_STATS}", rollups.minute_stats(edits, order).select(*MINUTE_STATS_COLS), batch_id, "window_start")
    return hours


def edit_batch_writer(target: str, ids: Sequence[str], order: Sequence[str], extra: Sequence[str] = (),
                      baseline_minutes: int | None = None):
    """The foreachBatch function of the stream-path job. Order columns that
    are not ids are stored with the edits too. With ``baseline_minutes``,
    alerts carry the article's baseline over that look-back and the ratio to
    it; without, both are null."""
    extra = [*extra, *[c for c in order if c not in ids and c not in extra]]
    day_change = DayChange()

    def process(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        batch = batch_df.persist()
        try:
            if batch.isEmpty():
                return
            store_batch_edits(batch, target, batch_id, ids, extra)
            hours = store_batch_rollups(spark, batch, target, batch_id, order, baseline_minutes)
            day_change.merge(spark, {f"{target}/{MINUTE_STATS}": ["window_start"]}, hours, batch_id)
        finally:
            batch.unpersist()
    return process


def start_edit_ingest(edits: DataFrame, target: str, ids: Sequence[str], order: Sequence[str],
                      extra: Sequence[str] = (), trigger: dict | None = None,
                      checkpoint: str | None = None, writer=None,
                      baseline_minutes: int | None = None) -> StreamingQuery:
    """Start the job over a streaming DataFrame of valid edits.

    ``ids`` identify a record (broker partition and offset, or line id);
    ``order`` is arrival order, which picks a minute's first language.
    ``trigger`` defaults to a 10-second processing-time trigger.
    """
    process = writer or edit_batch_writer(target, ids, order, extra, baseline_minutes)
    # Accepted edits per batch appear in the query progress (observedMetrics).
    observed = edits.observe("ingest_counts", F.count(F.lit(1)).alias("accepted"),
                             F.count_if(F.col("is_bot")).alias("bot_edits"))
    return (observed.writeStream.foreachBatch(process)
            .option("checkpointLocation", checkpoint or f"{target}/_checkpoint")
            .trigger(**(trigger or {"processingTime": "10 seconds"}))
            .start())


STORED_SCHEMAS = {SPIKE_ALERTS: SPIKE_ALERTS_SCHEMA}


def read_stored(spark: SparkSession, target: str, table: str) -> DataFrame | None:
    """A table the job wrote, without bookkeeping columns; None before its first write."""
    if table == MINUTE_STATS:
        return read_keyed(spark, f"{target}/{table}")
    stored = read_batches(spark, f"{target}/{table}", STORED_SCHEMAS.get(table))
    return None if stored is None else stored.drop("batch_id", "event_date", "event_hour")
