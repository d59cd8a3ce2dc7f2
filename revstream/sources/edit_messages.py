"""Broker records of flat edits -> typed, validated, conformed edits."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revstream import functions as RF
from revstream.schemas import EDIT_FIELDS, EDIT_RECORD
from revstream.sources.json_text import keep_where, with_json_object

BROKER_ID = ("partition", "offset")
REQUIRED = ("event_time", "title", "wiki", "language")


def decode_edit_messages(records: DataFrame, keep: Iterable[str] = BROKER_ID,
                         value_col: str = "value") -> DataFrame:
    """Decode the UTF-8 JSON ``value`` into the 11 fields of the edit record.

    A value that is null or not one complete JSON object gives 11 nulls;
    ``event_time`` stays text.
    """
    parsed = with_json_object(records, F.col(value_col).cast("string"), EDIT_RECORD, list(keep))
    return parsed.select(*keep, *[F.col("r")[f].alias(f) for f in EDIT_FIELDS])


def parse_edit_times(decoded: DataFrame) -> DataFrame:
    """Replace the event_time text by its instant (null when unparseable)."""
    return decoded.withColumn("event_time", RF.parse_event_time("event_time"))


def valid_edits(decoded: DataFrame) -> DataFrame:
    """Edits with a parseable event time and a non-null title ('' is kept).

    ``decoded`` holds event_time as text.
    """
    return keep_where(parse_edit_times(decoded), F.col("event_time").isNotNull() & F.col("title").isNotNull())


def with_flag_defaults(edits: DataFrame) -> DataFrame:
    """is_bot and is_new_page false when null."""
    return (edits.withColumn("is_bot", F.coalesce("is_bot", F.lit(False)))
            .withColumn("is_new_page", F.coalesce("is_new_page", F.lit(False))))


def conform_edits(edits: DataFrame, keep: Iterable[str] = BROKER_ID) -> DataFrame:
    """Conform parsed edits to the stored schema.

    Fills defaults (flags false, namespace 0) and marks each row
    ``accepted``; a rejected row's ``reason`` names its first null required
    column in the order event_time, title, wiki, language.
    """
    reason = F.lit(None).cast("string")
    for name in reversed(REQUIRED):
        reason = F.when(F.col(name).isNull(), F.lit(name)).otherwise(reason)
    conformed = with_flag_defaults(edits).withColumn(
        "namespace", F.coalesce("namespace", F.lit(0)))
    return conformed.select(*keep, reason.isNull().alias("accepted"), reason.alias("reason"),
                            *EDIT_FIELDS)
