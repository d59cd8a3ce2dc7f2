"""Polled recent-changes responses -> one row per change -> edit records.

The poll path stamps each change with the poll time, derives the wiki from
the polled edition and keeps only the first sighting of a change, because
successive polls of an edition overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revstream import functions as RF
from revstream.schemas import POLL_BODY
from revstream.sources.json_text import with_json_object

RESPONSE_COLS = ("response_id", "language", "polled_at")
CHANGE_KEY = ("language", "title", "timestamp")
SIGHTING_ORDER = ("polled_at", "response_id", "position")


def union_editions(feeds: dict[str, DataFrame]) -> DataFrame:
    """Combine per-edition response feeds into one, tagging each row with
    its edition's language."""
    out = None
    for language, df in feeds.items():
        tagged = df.withColumn("language", F.lit(language))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def explode_poll_responses(responses: DataFrame) -> DataFrame:
    """One row per element of ``query.recentchanges`` of each status-200
    response whose body is a JSON object; ``position`` is the 0-based index.

    Other statuses, unparseable or cut-short bodies and bodies without the
    array give no rows. Works on streams (posexplode is stateless).
    """
    ok = responses.filter(F.col("status") == 200)
    parsed = with_json_object(ok, F.col("body"), POLL_BODY, list(RESPONSE_COLS), out="b")
    return (parsed.select(*RESPONSE_COLS, F.posexplode(F.col("b.query.recentchanges")).alias("position", "c"))
            .select("response_id", F.col("position").cast("int").alias("position"),
                    "language", "polled_at", "c.*"))


def normalize_polled(changes: DataFrame, extra=()) -> DataFrame:
    """Flatten exploded changes to the poll path's 9-field edit record.

    event_time is the poll time; title and user '' when absent; the bot mark
    is 'bot' within ``flags``; comments keep 500 code points. ``extra``
    columns (names or Columns) are carried along.
    """
    return changes.select(
        "response_id", "position", *extra,
        F.col("polled_at").alias("event_time"),
        F.coalesce("title", F.lit("")).alias("title"),
        RF.wiki_of("language").alias("wiki"),
        "language",
        F.coalesce("user", F.lit("")).alias("user_name"),
        RF.has_bot_flag("flags").alias("is_bot"),
        RF.is_new_page("type").alias("is_new_page"),
        RF.byte_delta("newlen", "oldlen").alias("delta_bytes"),
        RF.clip_comment("comment", RF.POLL_COMMENT_CHARS).alias("comment"),
    )


def dedupe_changes(changes: DataFrame, key=CHANGE_KEY, order=SIGHTING_ORDER) -> DataFrame:
    """First sighting of each change key, by (polled_at, response_id, position).

    Nulls in the key equal each other. The reduction is a min over a struct,
    so it aggregates partially before the shuffle and a change repeated in
    many polls costs one row per map task.
    """
    first = F.min(F.struct(*order, F.struct(*changes.columns).alias("row")))
    return (changes.groupBy(*key).agg(first.alias("f"))
            .select("f.row.*"))


def kept_changes(responses: DataFrame) -> DataFrame:
    """The poll path's stored edits: exploded, first sightings, flattened."""
    return normalize_polled(dedupe_changes(explode_poll_responses(responses)))
