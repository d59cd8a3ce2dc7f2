"""Reports and rollups computed from the stored edits (``edit_log``)."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revstream import functions as RF
from revstream.catalog import read_table
from revstream.operators import approx, articles, merge, quality, reports, rollups, sessions, spikes
from revstream.schemas import MINUTE_STATS_COLS
from revstream.plans import DEFAULT_AS_OF
from revstream.session import new_run_dir
from revstream.sources import sinks, versions

# Default start of the ingestion range whose minutes are recomputed.
DEFAULT_REFRESH_SINCE = datetime(2025, 3, 9, 23, 0, 0, tzinfo=timezone.utc)


def _edits(spark, tables_dir):
    return read_table(spark, tables_dir, "edit_log")


def edit_minute_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.minute_stats(_edits(spark, tables_dir))


def batch_article_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.batch_article_counts(_edits(spark, tables_dir))


def minute_article_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.minute_article_counts(_edits(spark, tables_dir))


def windowed_article_counts(spark: SparkSession, tables_dir: str, minutes: int = 5) -> DataFrame:
    return rollups.windowed_article_counts(_edits(spark, tables_dir), minutes)


def dominant_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.dominant_language(_edits(spark, tables_dir))


def hourly_activity_by_wiki(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.hourly_activity_by_wiki(_edits(spark, tables_dir))


def family_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.family_breakdown(_edits(spark, tables_dir), read_table(spark, tables_dir, "wiki_sites"))


def batch_spike_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spikes.batch_spike_alerts(_edits(spark, tables_dir))


def spike_baseline(spark: SparkSession, tables_dir: str, lookback: int = 30) -> DataFrame:
    counts = rollups.minute_article_counts(_edits(spark, tables_dir))
    return spikes.spike_baseline(counts, lookback)


def baselined_spike_alerts(spark: SparkSession, tables_dir: str, lookback: int = 30) -> DataFrame:
    return spikes.baselined_spike_alerts(_edits(spark, tables_dir), lookback)


def recent_top_articles(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF,
                        minutes: float = 15, limit: int = 20) -> DataFrame:
    """Top articles computed from the edits through 10-second batch counts,
    the way the stream path would have stored them.

    Only buckets that can hold a row at or after the cutoff are read: the
    time filter reaches the scan one bucket early, then the exact
    window_start filter applies.
    """
    edits = _edits(spark, tables_dir)
    early = reports.cutoff(as_of, minutes) - F.make_dt_interval(secs=F.lit(rollups.BATCH_SECONDS))
    counts = rollups.batch_article_counts(edits.filter(F.col("event_time") >= early))
    return reports.top_articles(counts, as_of, minutes, limit)


def running_article_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spikes.running_article_count(_edits(spark, tables_dir))


def dedupe_edit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dedupe_edit_log(_edits(spark, tables_dir))


def reconcile_minute_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.reconcile_minute_stats(read_table(spark, tables_dir, "minute_stats"),
                                          _edits(spark, tables_dir))


def late_edit_share(spark: SparkSession, tables_dir: str, threshold_minutes: float = 5) -> DataFrame:
    return quality.late_edit_share(_edits(spark, tables_dir), threshold_minutes)


def ingest_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.ingest_lag_quantiles(_edits(spark, tables_dir))


def approx_unique_editors_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_unique_editors_per_minute(_edits(spark, tables_dir))


def approx_top_articles(spark: SparkSession, tables_dir: str, support: float = 0.001) -> DataFrame:
    return approx.approx_top_articles(_edits(spark, tables_dir), support)


def iso_event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _edits(spark, tables_dir).select("seq", RF.iso_time("event_time").alias("event_time_iso"))


def wiki_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language code of every wiki code seen in the edits or the wiki list."""
    wikis = (_edits(spark, tables_dir).select("wiki")
             .unionByName(read_table(spark, tables_dir, "wiki_sites").select("wiki"))
             .distinct())
    return wikis.select("wiki", RF.language_of("wiki").alias("language"))


def encode_edit_messages(spark: SparkSession, tables_dir: str, fmt: str = "parquet",
                         options: dict | None = None) -> DataFrame:
    """Serialize the stored edits as flat JSON messages and publish them
    unkeyed, one per edit. With ``fmt="kafka"`` they go to the broker named
    in ``options`` and the messages are returned as built; any file format
    writes them under the work folder, with seq as a header column, and the
    published messages are read back."""
    messages = sinks.encode_edit_messages(_edits(spark, tables_dir))
    if fmt == "kafka":
        sinks.publish_messages(messages, "kafka", options)
        return messages
    path = new_run_dir(spark, "encode_edit_messages") + "/messages"
    sinks.publish_messages(messages, fmt, options, path, headers=("seq",))
    return spark.read.format(fmt).load(path).select("seq", F.col("value").cast("string").alias("value"))


def refresh_touched_minutes(spark: SparkSession, tables_dir: str,
                            since: datetime = DEFAULT_REFRESH_SINCE) -> DataFrame:
    """Minute statistics recomputed for every minute that holds an edit
    ingested at or after ``since``, from all edits of those minutes; the
    stored statistics with those minutes replaced are written under the work
    folder (``refreshed_minute_stats`` builds that table).

    The touched minutes are one row per minute; they are joined back to the
    edits (a semi join AQE broadcasts once it has measured them).
    """
    edits = _edits(spark, tables_dir)
    touched = (edits.filter(F.col("ingested_at") >= F.lit(since))
               .select(RF.minute_floor("event_time").alias("_minute")).distinct())
    first, last = touched.agg(F.min("_minute"), F.max("_minute")).collect()[0]
    if first is None:
        return rollups.minute_stats(edits.limit(0))
    # The touched time range reaches the scan, so row groups (or date
    # partitions) outside it are skipped before the semi join.
    in_range = edits.filter((F.col("event_time") >= F.lit(first))
                            & (F.col("event_time") < F.lit(last + timedelta(minutes=1))))
    in_touched = (in_range.withColumn("_minute", RF.minute_floor("event_time"))
                  .join(touched, "_minute", "left_semi").drop("_minute"))
    fresh = rollups.minute_stats(in_touched).select(*MINUTE_STATS_COLS)
    path = new_run_dir(spark, "refresh_touched_minutes") + "/minute_stats"
    refreshed_minute_stats(read_table(spark, tables_dir, "minute_stats"), fresh) \
        .write.mode("overwrite").parquet(path)
    return fresh


def refreshed_minute_stats(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored minute statistics with every minute in ``fresh`` replaced by
    its recomputed row (all stored rows of that minute go)."""
    return merge.merge_replace(stored.select(*MINUTE_STATS_COLS), fresh, ["window_start"])


def store_edits_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the edits to a table partitioned by UTC event date, stamped
    with the write time, and read it back."""
    path = new_run_dir(spark, "store_edits_by_date") + "/edits"
    sinks.store_edits_by_date(_edits(spark, tables_dir).drop("ingested_at"), path, batch_id=0)
    return sinks.read_written(spark, path).select(
        "seq", "event_date", "event_time", "title", "wiki", "language", "user_name", "is_bot",
        "is_new_page", "delta_bytes", "comment", "server_url", "namespace", "ingested_at")


def top_editors(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF,
                minutes: float = 1440, limit: int = 20) -> DataFrame:
    return reports.top_editors(_edits(spark, tables_dir), as_of, minutes, limit)


def editor_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    return rollups.editor_sessions(_edits(spark, tables_dir), gap_minutes)


def edit_rate_trend(spark: SparkSession, tables_dir: str, window_minutes: int = 15) -> DataFrame:
    return rollups.edit_rate_trend(_edits(spark, tables_dir), window_minutes)


def returning_editors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.returning_editors(_edits(spark, tables_dir))


def stored_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys to mend before the stored tables go to a database that enforces them."""
    keys = {"minute_stats": ["window_start"], "article_counts": ["window_start", "title", "wiki"],
            "spike_alerts": ["detected_at", "title", "wiki"]}
    return quality.stored_key_violations({name: (read_table(spark, tables_dir, name), key) for name, key in keys.items()})


def contested_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edit wars in the stored edits, re-inserted copies left out."""
    return articles.contested_articles(quality.dedupe_edit_log(_edits(spark, tables_dir)))


def new_page_followup(spark: SparkSession, tables_dir: str, hours: int = 24) -> DataFrame:
    """What followed each article's creation, re-inserted copies left out."""
    return articles.new_page_followup(quality.dedupe_edit_log(_edits(spark, tables_dir)), hours)


def rebuild_rollups(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Repair job: replace a store's edits by those without re-inserted copies,
    and its minute statistics, article counts and spike alerts by what follows
    from them, all at once. Returns the new minute statistics.

    ``store`` is a folder for ``sources.versions``; by default a new one.
    """
    store = store or new_run_dir(spark, "rebuild_rollups")
    versions.replace_together(spark, store, {
        "edits": lambda _: quality.dedupe_edit_log(_edits(spark, tables_dir)),
        "minute_stats": lambda made: rollups.minute_stats(made["edits"]).select(*MINUTE_STATS_COLS),
        "article_counts": lambda made: rollups.batch_article_counts(made["edits"]),
        "spike_alerts": lambda made: spikes.alerts_from_batch_counts(made["article_counts"])})
    return versions.read_current(spark, store, "minute_stats")
