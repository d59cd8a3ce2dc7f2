"""Consumer-side reports over broker records of flat edits (``edit_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revstream import functions as RF
from revstream.catalog import read_table
from revstream.session import new_run_dir
from revstream.sources import edit_messages as EM
from revstream.sources.sinks import store_edits_by_date


def _decoded(spark, tables_dir):
    return EM.decode_edit_messages(read_table(spark, tables_dir, "edit_messages"))


def decode_edit_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _decoded(spark, tables_dir)


def parse_event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _decoded(spark, tables_dir).select(
        "partition", "offset", "event_time", RF.parse_event_time("event_time").alias("parsed"))


def valid_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EM.valid_edits(_decoded(spark, tables_dir))


def conform_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conform decoded records to the stored schema; write the accepted rows
    to a stored-edits table (by event date, stamped with the ingestion time)
    and the rejected ones with their reason to a quarantine table. Returns
    the rows of both, read back."""
    conformed = EM.conform_edits(EM.parse_edit_times(_decoded(spark, tables_dir)))
    target = new_run_dir(spark, "conform_edits")
    conformed.persist()
    try:
        store_edits_by_date(conformed.where("accepted"), f"{target}/edits", keep=EM.BROKER_ID)
        conformed.where("not accepted").drop("accepted").write.parquet(f"{target}/quarantine")
    finally:
        conformed.unpersist()
    rejected = conformed.drop("accepted").schema
    accepted = spark.read.schema(StructType([f for f in rejected if f.name != "reason"])).parquet(f"{target}/edits")
    return (accepted.withColumns({"accepted": F.lit(True), "reason": F.lit(None).cast("string")}).select(*conformed.columns)
            .unionByName(spark.read.schema(rejected).parquet(f"{target}/quarantine").withColumn("accepted", F.lit(False))))
