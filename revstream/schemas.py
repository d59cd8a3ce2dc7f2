"""Schemas of the raw inputs, the flat edit record and the stored tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampType,
)

# A raw change event as published on the event stream; only the fields the
# producer reads. timestamp is read as text so epoch seconds keep their digits.
RAW_CHANGE = StructType([
    StructField("type", StringType()),
    StructField("namespace", IntegerType()),
    StructField("title", StringType()),
    StructField("wiki", StringType()),
    StructField("user", StringType()),
    StructField("bot", BooleanType()),
    StructField("comment", StringType()),
    StructField("timestamp", StringType()),
    StructField("server_url", StringType()),
    StructField("meta", StructType([StructField("dt", StringType())])),
    StructField("length", StructType([
        StructField("old", IntegerType()), StructField("new", IntegerType()),
    ])),
])

# The flat 11-field edit record carried by broker messages.
EDIT_RECORD = StructType([
    StructField("event_time", StringType()),
    StructField("title", StringType()),
    StructField("wiki", StringType()),
    StructField("language", StringType()),
    StructField("user_name", StringType()),
    StructField("is_bot", BooleanType()),
    StructField("is_new_page", BooleanType()),
    StructField("delta_bytes", IntegerType()),
    StructField("comment", StringType()),
    StructField("server_url", StringType()),
    StructField("namespace", IntegerType()),
])
EDIT_FIELDS = [f.name for f in EDIT_RECORD.fields]

# One element of a recent-changes response. flags is text: a plain string,
# or the JSON text of a list.
POLLED_CHANGE = StructType([
    StructField("type", StringType()),
    StructField("title", StringType()),
    StructField("user", StringType()),
    StructField("flags", StringType()),
    StructField("oldlen", IntegerType()),
    StructField("newlen", IntegerType()),
    StructField("comment", StringType()),
    StructField("timestamp", StringType()),
])
POLL_BODY = StructType([
    StructField("query", StructType([
        StructField("recentchanges", ArrayType(POLLED_CHANGE)),
    ])),
])

# Stored tables.
EDITS = StructType([
    StructField("seq", LongType(), False),
    StructField("event_time", TimestampType(), False),
    StructField("ingested_at", TimestampType(), False),
    StructField("title", StringType(), False),
    StructField("wiki", StringType(), False),
    StructField("language", StringType(), False),
    StructField("user_name", StringType()),
    StructField("is_bot", BooleanType(), False),
    StructField("is_new_page", BooleanType(), False),
    StructField("delta_bytes", IntegerType()),
    StructField("comment", StringType()),
    StructField("server_url", StringType()),
    StructField("namespace", IntegerType()),
])

MINUTE_STATS = StructType([
    StructField("window_start", TimestampType(), False),
    StructField("total_edits", LongType(), False),
    StructField("bot_edits", LongType(), False),
    StructField("human_edits", LongType(), False),
    StructField("new_pages", LongType(), False),
    StructField("unique_editors", LongType(), False),
    StructField("top_language", StringType()),
])
MINUTE_STATS_COLS = [f.name for f in MINUTE_STATS.fields]

ARTICLE_COUNTS = StructType([
    StructField("window_start", TimestampType(), False),
    StructField("window_minutes", IntegerType(), False),
    StructField("title", StringType(), False),
    StructField("wiki", StringType(), False),
    StructField("edit_count", LongType(), False),
    StructField("is_spike", BooleanType(), False),
])
ARTICLE_COUNT_COLS = [f.name for f in ARTICLE_COUNTS.fields]

SPIKE_ALERTS = StructType([
    StructField("detected_at", TimestampType(), False),
    StructField("title", StringType(), False),
    StructField("wiki", StringType(), False),
    StructField("edits_in_window", LongType(), False),
    StructField("baseline_avg", DoubleType()),
    StructField("spike_ratio", DoubleType()),
    StructField("is_active", BooleanType(), False),
])
SPIKE_ALERT_COLS = [f.name for f in SPIKE_ALERTS.fields]
