"""Spike alerts for every ten seconds of broker time, with each article's baseline.

What counts as a batch follows from the broker's timestamps, not from how
files or triggers deliver the records. Each trigger adds its counts by batch
and article to those stored before, judges the batches it touched anew, and
also those later alerts whose baseline its records belong to.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revstream import functions as RF
from revstream.operators.rollups import ARTICLE, BATCH_SECONDS, BATCH_SPIKE_ABOVE
from revstream.schemas import EDIT_FIELDS, SPIKE_ALERT_COLS
from revstream.streaming.tables import read_hours, read_keyed, touched_hours, upsert, write_by_hour

EDITS, ARRIVALS, SPIKE_ALERTS = "edits", "arrivals", "spike_alerts"
ALERT_KEY = ("detected_at", *ARTICLE)
_CANDIDATE = ("bucket", *ARTICLE, "edits_in_window", "first")


def _same(a: DataFrame, b: DataFrame, names: tuple[str, ...] = ARTICLE) -> Column:
    """Equal in all ``names``, nulls equal."""
    condition = F.lit(True)
    for name in names:
        condition &= a[name].eqNullSafe(b[name])
    return condition


def _candidates(spark: SparkSession, arrived: DataFrame, target: str, batch_id: int, lookback: int) -> DataFrame:
    """Batches with enough edits of an article that this trigger touched, or
    whose baseline it may have changed: ``bucket``, article, count, first edit."""
    hours = touched_hours(arrived, "bucket")
    arrivals = read_hours(spark, f"{target}/{ARRIVALS}", hours).where(F.col("batch_id") <= batch_id)
    touched = arrivals.join(arrived, _same(arrivals, arrived, ("bucket", *ARTICLE)), "left_semi")
    flagged = (touched.groupBy("bucket", *ARTICLE).agg(F.sum("n").alias("edits_in_window"), F.min("first").alias("first"))
               .where(F.col("edits_in_window") > BATCH_SPIKE_ABOVE).select(*_CANDIDATE))
    oldest = datetime.fromtimestamp(3600 * hours[0], timezone.utc).date()
    stored = read_keyed(spark, f"{target}/{SPIKE_ALERTS}", ALERT_KEY, since=oldest)
    if stored is None:
        return flagged
    stored = stored.withColumn("bucket", F.col("detected_at") - F.make_dt_interval(secs=F.lit(BATCH_SECONDS)))
    in_range = (arrived["bucket"] < stored["bucket"]) & (arrived["first"] < stored["first"]) & (
        arrived["last"] >= stored["first"] - F.make_dt_interval(mins=F.lit(lookback)))
    others = stored.join(arrived, _same(stored, arrived) & in_range, "left_semi").select(*_CANDIDATE)
    return flagged.unionByName(others.join(flagged, _same(others, flagged, ("bucket", *ARTICLE)), "left_anti"))


def _with_baseline(spark: SparkSession, candidates: DataFrame, target: str, batch_id: int, lookback: int) -> DataFrame:
    """Alerts with the article's edits of earlier batches in the ``lookback`` minutes before their first edit."""
    span, back = 60 * lookback, F.make_dt_interval(mins=F.lit(lookback))
    hours = touched_hours(candidates, *[F.col("first") - F.make_dt_interval(mins=F.lit(m)) for m in (*range(0, lookback, 60), lookback)])
    edits = (read_hours(spark, f"{target}/{EDITS}", hours).where(F.col("batch_id") <= batch_id)
             .groupBy(*ARTICLE, F.col("bucket").alias("arrival"), "event_time").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("block", F.floor(F.unix_seconds("event_time") / span)))
    # A look-back meets two blocks of its own width, so a hot article is spread over its blocks.
    block = F.floor(F.unix_seconds(F.col("first") - back) / span)
    probes = candidates.withColumn("block", F.explode(F.array(block, block + 1)))
    before = (edits["arrival"] < probes["bucket"]) & (edits["event_time"] >= probes["first"] - back) & (edits["event_time"] < probes["first"])
    counted = (probes.join(edits, _same(probes, edits, (*ARTICLE, "block")) & before, "left")
               .groupBy(*[probes[name] for name in _CANDIDATE]).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("before")))
    average = F.col("before") / F.lit(float(lookback))
    return counted.select(
        (F.col("bucket") + F.make_dt_interval(secs=F.lit(BATCH_SECONDS))).alias("detected_at"), *ARTICLE, "edits_in_window",
        average.alias("baseline_avg"), F.try_divide(F.col("edits_in_window").cast("double"), F.nullif(average, F.lit(0.0))).alias("spike_ratio"),
        F.lit(True).alias("is_active"), "first")


def arrival_alert_writer(target: str, lookback: int = 30):
    """The foreachBatch function: stores the edits and keeps the alerts right for all records so far."""

    def process(batch_df: DataFrame, trigger: int) -> None:
        spark = batch_df.sparkSession
        batch = batch_df.withColumn("bucket", RF.floor_time("timestamp", BATCH_SECONDS)).persist()
        candidates = None
        try:
            if batch.isEmpty():
                return
            rows = batch.select("partition", "offset", "timestamp", "bucket", *EDIT_FIELDS, F.current_timestamp().alias("ingested_at"))
            write_by_hour(rows, f"{target}/{EDITS}", trigger, "event_time")
            arrived = batch.groupBy("bucket", *ARTICLE).agg(F.count(F.lit(1)).alias("n"), F.min("event_time").alias("first"), F.max("event_time").alias("last"))
            write_by_hour(arrived, f"{target}/{ARRIVALS}", trigger, "bucket")
            candidates = _candidates(spark, arrived, target, trigger, lookback).persist()
            if not candidates.isEmpty():
                upsert(f"{target}/{SPIKE_ALERTS}", _with_baseline(spark, candidates, target, trigger, lookback), trigger, "detected_at")
        finally:
            batch.unpersist()
            if candidates is not None:
                candidates.unpersist()
    return process


def start_arrival_alerts(edits: DataFrame, target: str, lookback: int = 30, trigger: dict | None = None,
                         checkpoint: str | None = None) -> StreamingQuery:
    """Start the job over a stream of valid edits that keep the broker's ``partition``, ``offset`` and ``timestamp``."""
    return (edits.writeStream.foreachBatch(arrival_alert_writer(target, lookback))
            .option("checkpointLocation", checkpoint or f"{target}/_checkpoint")
            .trigger(**(trigger or {"processingTime": "10 seconds"})).start())


def read_alerts(spark: SparkSession, target: str) -> DataFrame | None:
    """The alerts so far; None while there are none."""
    stored = read_keyed(spark, f"{target}/{SPIKE_ALERTS}", ALERT_KEY)
    return None if stored is None else stored.select(*SPIKE_ALERT_COLS)
