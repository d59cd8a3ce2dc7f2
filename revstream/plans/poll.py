"""Poll-path reports and merges over landed responses (``poll_responses``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revstream.catalog import read_table
from revstream.operators import coverage, merge, rollups, spikes
from revstream.operators.running import running_total
from revstream.schemas import ARTICLE_COUNT_COLS, MINUTE_STATS_COLS, SPIKE_ALERT_COLS
from revstream.session import new_run_dir
from revstream.sources import poll as P


def _responses(spark, tables_dir):
    return read_table(spark, tables_dir, "poll_responses")


def explode_poll_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.explode_poll_responses(_responses(spark, tables_dir))


def normalize_polled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.normalize_polled(P.explode_poll_responses(_responses(spark, tables_dir)))


def dedupe_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    exploded = P.explode_poll_responses(_responses(spark, tables_dir))
    return P.dedupe_changes(exploded.select("response_id", "position", "polled_at", *P.CHANGE_KEY)) \
        .select("response_id", "position", *P.CHANGE_KEY)


def kept_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The edits the poll path stores: first sightings, flattened."""
    return P.kept_changes(_responses(spark, tables_dir))


def polled_minute_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.polled_minute_stats(kept_changes(spark, tables_dir)).select(*MINUTE_STATS_COLS)


def polled_spike_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spikes.polled_spike_alerts(kept_changes(spark, tables_dir)).select(*SPIKE_ALERT_COLS)


def polled_article_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per minute of poll time and article: kept changes and the 5-or-more
    flag, labelled as one-minute windows."""
    counts = rollups.minute_article_counts(kept_changes(spark, tables_dir))
    return counts.withColumn("window_minutes", F.lit(1)).select(*ARTICLE_COUNT_COLS)


def poll_ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted changes per response and the running total in (polled_at,
    response_id) order; the running sum is chunked by poll minute."""
    responses = _responses(spark, tables_dir).select("response_id", "polled_at", "language")
    accepted = kept_changes(spark, tables_dir).groupBy("response_id").agg(
        F.count(F.lit(1)).alias("accepted"))
    per_response = (responses.join(accepted, "response_id", "left")
                    .withColumn("accepted", F.coalesce("accepted", F.lit(0)).cast("long")))
    return running_total(per_response, ["polled_at", "response_id"], F.floor(F.unix_seconds("polled_at") / F.lit(60)),
                         "accepted", "running_total").select(
        "response_id", "polled_at", "language", "accepted", "running_total")


def merge_minute_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = read_table(spark, tables_dir, "minute_stats")
    return merge.merge_add(current, polled_minute_stats(spark, tables_dir))


def merge_article_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored article counts with those of the polled changes in place of their keys' rows."""
    current = read_table(spark, tables_dir, "article_counts").select(*ARTICLE_COUNT_COLS)
    # The merge reads the new counts twice; written first, they are decoded once.
    path, fresh = new_run_dir(spark, "merge_article_counts"), polled_article_counts(spark, tables_dir)
    fresh.write.parquet(path)
    return merge.merge_replace(current, spark.read.schema(fresh.schema).parquet(path), ["window_start", "title", "wiki"])


def merge_spike_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = read_table(spark, tables_dir, "spike_alerts").select(*SPIKE_ALERT_COLS)
    return merge.merge_ignore(current, polled_spike_alerts(spark, tables_dir),
                              ["detected_at", "title", "wiki"])


def poll_edition_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per polled edition: responses, those with status 200, error statuses,
    200 responses that carried no change, changes reported, and the share of
    reported changes already seen in an earlier response."""
    responses = _responses(spark, tables_dir)
    exploded = P.explode_poll_responses(responses)
    reported = exploded.groupBy("response_id").agg(F.count(F.lit(1)).alias("changes"))
    kept = P.dedupe_changes(exploded.select("response_id", "position", "polled_at", *P.CHANGE_KEY)) \
        .groupBy("response_id").agg(F.count(F.lit(1)).alias("first_seen"))
    per_response = (responses.select("response_id", "language", "status")
                    .join(reported, "response_id", "left").join(kept, "response_id", "left")
                    .fillna(0, ["changes", "first_seen"]))
    return (per_response.groupBy("language")
            .agg(F.count(F.lit(1)).alias("responses"),
                 F.count_if(F.col("status") == 200).alias("ok_responses"),
                 F.count_if(F.col("status") != 200).alias("error_responses"),
                 F.count_if((F.col("status") == 200) & (F.col("changes") == 0)).alias("empty_responses"),
                 F.sum("changes").cast("long").alias("changes"),
                 F.sum("first_seen").cast("long").alias("first_seen"))
            .withColumn("repeat_share", F.try_divide((F.col("changes") - F.col("first_seen")).cast("double"),
                                                     F.col("changes").cast("double"))))


def poll_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of time in which polling may have missed edits of an edition."""
    return coverage.poll_coverage_gaps(_responses(spark, tables_dir), explode_poll_responses(spark, tables_dir))
