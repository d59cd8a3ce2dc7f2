"""The ingest jobs run over the bundled tables as streams.

Each function reads one raw table as a file stream, runs the job to the end
of the available input into a fresh folder under the work root, and
returns one of the tables the job maintains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampType

from revstream.catalog import table_path
from revstream.schemas import ARTICLE_COUNTS, EDIT_FIELDS, MINUTE_STATS, SPIKE_ALERTS
from revstream.session import new_run_dir
from revstream.sources import poll as P
from revstream.streaming import arrival_alerts, dedupe, edit_ingest, minute_stats, poll_ingest
from revstream.streaming.sources import BROKER_RECORD, FEED_LINE, POLL_RESPONSE, read_landed
from revstream.streaming.tables import read_keyed

UNTIL_DONE = {"availableNow": True}
BROKER_IDS = ("partition", "offset")
BROKER_ORDER = ("timestamp", "partition", "offset")
POLL_EDIT_COLS = ("response_id", "position", "event_time", "title", "wiki", "language", "user_name",
                  "is_bot", "is_new_page", "delta_bytes", "comment")


def _stream(spark, tables_dir, name, schema, files_per_batch=None):
    """A table as a stream, whether it is one file or a folder of part files."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return read_landed(spark, path.toString(), schema, files_per_batch=files_per_batch)
    # A file source reads folders, so a single file is picked out of its own.
    return read_landed(spark, tables_dir, schema, name_glob=path.getName(), files_per_batch=files_per_batch)


def _or_empty(table: DataFrame | None, spark: SparkSession, schema: StructType) -> DataFrame:
    """A table that a job maintains; it is only written once a valid record has arrived."""
    return spark.createDataFrame([], schema) if table is None else table


def _stored_edits(spark, target, ids, edits: DataFrame) -> DataFrame:
    """The stored edits of a job whose stream of valid edits has the schema of ``edits``."""
    empty = StructType([*edits.select(*ids, *EDIT_FIELDS).schema, StructField("ingested_at", TimestampType())])
    return _or_empty(edit_ingest.read_stored(spark, target, edit_ingest.EDITS), spark, empty).select(*ids, *EDIT_FIELDS, "ingested_at")


def run_message_ingest(spark: SparkSession, tables_dir: str, baseline_minutes: int | None = None,
                       files_per_batch: int | None = None) -> str:
    """Run the stream-path job over ``edit_messages``; returns its folder."""
    target = new_run_dir(spark, "stream_edit_ingest")
    records = _stream(spark, tables_dir, "edit_messages", BROKER_RECORD, files_per_batch)
    q = edit_ingest.start_edit_ingest(edit_ingest.valid_message_edits(records), target, BROKER_IDS,
                                      BROKER_ORDER, trigger=UNTIL_DONE, baseline_minutes=baseline_minutes)
    q.awaitTermination()
    return target


def stream_edit_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = run_message_ingest(spark, tables_dir)
    empty = spark.createDataFrame([], BROKER_RECORD)
    return _stored_edits(spark, target, BROKER_IDS, edit_ingest.valid_message_edits(empty))


def stream_batch_article_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-batch article counts the stream-path job appended."""
    target = run_message_ingest(spark, tables_dir)
    return _or_empty(edit_ingest.read_stored(spark, target, edit_ingest.ARTICLE_COUNTS), spark, ARTICLE_COUNTS)


def stream_batch_spike_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts the stream-path job appended for articles above 10 edits in a batch."""
    target = run_message_ingest(spark, tables_dir)
    return _or_empty(edit_ingest.read_stored(spark, target, edit_ingest.SPIKE_ALERTS), spark, SPIKE_ALERTS)


def stream_baselined_alerts(spark: SparkSession, tables_dir: str, baseline_minutes: int = 30) -> DataFrame:
    """Alerts for each ten seconds of broker time in ``peak_messages``, with the
    article's average over the ``baseline_minutes`` before, and the ratio to it."""
    target = new_run_dir(spark, "stream_baselined_alerts")
    records = _stream(spark, tables_dir, "peak_messages", BROKER_RECORD)
    arrival_alerts.start_arrival_alerts(edit_ingest.valid_message_edits(records), target, baseline_minutes, UNTIL_DONE).awaitTermination()
    return _or_empty(arrival_alerts.read_alerts(spark, target), spark, SPIKE_ALERTS)


def change_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw feed lines straight to stored edits, with the rollups kept."""
    target = new_run_dir(spark, "change_feed_ingest")
    lines = _stream(spark, tables_dir, "change_feed", FEED_LINE)
    q = edit_ingest.start_edit_ingest(edit_ingest.valid_feed_edits(lines), target, ("capture_id",),
                                      ("capture_id",), trigger=UNTIL_DONE)
    q.awaitTermination()
    empty = spark.createDataFrame([], FEED_LINE)
    return _stored_edits(spark, target, ("capture_id",), edit_ingest.valid_feed_edits(empty))


def stream_minute_stats(spark: SparkSession, tables_dir: str, watermark: str | None = None) -> DataFrame:
    target = new_run_dir(spark, "stream_minute_stats")
    records = _stream(spark, tables_dir, "edit_messages", BROKER_RECORD)
    q = minute_stats.start_minute_stats(edit_ingest.valid_message_edits(records), target, BROKER_ORDER,
                                        watermark, trigger=UNTIL_DONE)
    q.awaitTermination()
    return _or_empty(read_keyed(spark, f"{target}/minute_stats"), spark, MINUTE_STATS)


def run_poll_ingest(spark: SparkSession, tables_dir: str) -> str:
    target = new_run_dir(spark, "poll_ingest")
    responses = _stream(spark, tables_dir, "poll_responses", POLL_RESPONSE)
    poll_ingest.start_poll_ingest(responses, target, trigger=UNTIL_DONE).awaitTermination()
    return target


def poll_ingest_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = run_poll_ingest(spark, tables_dir)
    empty = P.kept_changes(spark.createDataFrame([], POLL_RESPONSE)).select(*POLL_EDIT_COLS).schema
    return _or_empty(poll_ingest.read_stored(spark, target, poll_ingest.EDITS), spark, empty).select(*POLL_EDIT_COLS)


def stream_poll_article_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = run_poll_ingest(spark, tables_dir)
    return _or_empty(poll_ingest.read_stored(spark, target, poll_ingest.ARTICLE_COUNTS), spark, ARTICLE_COUNTS).select(
        "window_start", "window_minutes", "title", "wiki", "edit_count", "is_spike")


def stream_dedupe_changes(spark: SparkSession, tables_dir: str, delay: str = "72 hours") -> DataFrame:
    """First sightings of polled changes, each remembered for ``delay``."""
    target = new_run_dir(spark, "stream_dedupe_changes")
    responses = _stream(spark, tables_dir, "poll_responses", POLL_RESPONSE)
    dedupe.start_dedupe(responses, target, delay, trigger=UNTIL_DONE).awaitTermination()
    empty = P.explode_poll_responses(spark.createDataFrame([], POLL_RESPONSE)).select(*dedupe.SIGHTING_COLS).schema
    return _or_empty(dedupe.read_sightings(spark, target), spark, empty).select("response_id", "position", *P.CHANGE_KEY)
