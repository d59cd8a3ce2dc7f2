"""Streaming sources for the three raw inputs.

Production reads the broker (``format="kafka"``, which yields partition,
offset, timestamp and value) and folders where responses or captures are
landed. A folder source can be narrowed to one file name pattern.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

BROKER_RECORD = StructType([
    StructField("partition", IntegerType()), StructField("offset", LongType()),
    StructField("timestamp", TimestampType()), StructField("value", BinaryType()),
])
FEED_LINE = StructType([
    StructField("capture_id", LongType()), StructField("received_at", TimestampType()),
    StructField("data", StringType()),
])
POLL_RESPONSE = StructType([
    StructField("response_id", LongType()), StructField("language", StringType()),
    StructField("polled_at", TimestampType()), StructField("status", IntegerType()),
    StructField("body", StringType()),
])


def read_landed(spark: SparkSession, folder: str, schema: StructType, fmt: str = "parquet",
                name_glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """A streaming DataFrame over files landed in ``folder``."""
    reader = spark.readStream.format(fmt).schema(schema)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.load(folder)


def read_broker(spark: SparkSession, bootstrap: str, topic: str, starting: str = "earliest") -> DataFrame:
    """Broker records of one topic; lost offsets do not fail the query."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap).option("subscribe", topic)
            .option("startingOffsets", starting).option("failOnDataLoss", "false").load()
            .select("partition", "offset", "timestamp", "value"))
