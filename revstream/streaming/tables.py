"""Tables that ingest jobs keep on plain Parquet, at a cost that depends on the batch alone.

Edits, and whatever else a job looks up again, lie in a folder for each UTC
hour, so a batch opens the hours it needs by name and lists no others.

Keyed tables (one row a key) are logs: a batch adds its new rows of the keys it
touched, and readers take the latest row of each key. Once a day is over,
``merge_closed_days`` writes its latest rows as one folder, which stands for
the log up to then. No write removes what is stored: a batch that fails is
written again under the same number, and a merged day counts only once it is
complete.

``<table>/kind=log/part_date=<day>/batch_id=<n>``     rows of batch n
``<table>/kind=merged/part_date=<day>/batch_id=<n>``  rows of all batches up to n
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from revstream import functions as RF
from revstream.sources.sinks import write_batch

DATE_COL = "part_date"
HOUR_COLS = ("event_date", "event_hour")
_FOLDER = re.compile(rf"/kind=(\w+)/{DATE_COL}=([\d-]+)/batch_id=(\d+)")


def _found(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in found or []]


def read_batches(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """A table written batch by batch, or None before its first write. A
    table whose batches all held no rows has no files, so pass ``schema``
    where that can happen; it reads as empty."""
    if not _found(spark, path):
        return None
    if schema is not None:
        full = StructType(list(schema.fields) + [StructField("batch_id", IntegerType())])
        return spark.read.schema(full).parquet(path)
    return spark.read.parquet(path)


def touched_hours(rows: DataFrame, *times: str | F.Column) -> list[int]:
    """The distinct UTC hours of some times, in hours since the epoch."""
    hours = F.explode(F.array(*[F.floor(F.unix_seconds(time) / 3600) for time in times]))
    return sorted(row[0] for row in rows.select(hours.alias("hour")).distinct().collect() if row[0] is not None)


def write_by_hour(rows: DataFrame, path: str, batch_id: int, time_col: str) -> None:
    """Write a batch's rows to the folders of the UTC hours of ``time_col``, so that a replay of the batch is a no-op."""
    hour = F.pmod(F.floor(F.unix_seconds(time_col) / 3600), F.lit(24)).cast("int")
    write_batch(rows.withColumn(HOUR_COLS[0], RF.utc_date(time_col)).withColumn(HOUR_COLS[1], hour), path, batch_id, HOUR_COLS)


def read_hours(spark: SparkSession, path: str, hours: Iterable[int]) -> DataFrame | None:
    """The rows of some hours (since the epoch); None if there are none. Only the folders of these hours are listed."""
    at = [datetime.fromtimestamp(3600 * hour, timezone.utc) for hour in hours]
    return read_folders(spark, path, [f"{HOUR_COLS[0]}={hour:%Y-%m-%d}/{HOUR_COLS[1]}={hour.hour}" for hour in at])


def read_folders(spark: SparkSession, path: str, folders: Iterable[str]) -> DataFrame | None:
    """The rows of some partitions by the names of their folders; None if none of them exists."""
    found = [name for folder in folders for name in _found(spark, f"{path}/{folder}")]
    return spark.read.option("basePath", path).parquet(*found) if found else None


def upsert(path: str, rows: DataFrame, batch_id: int, date_of: str) -> None:
    """Add a batch's rows to a keyed table, each in place of the stored row of its key.

    ``date_of`` is the time among the keys that gives a row's day. Nothing
    stored is read. The same batch written twice counts once.
    """
    write_batch(rows.withColumn("kind", F.lit("log")).withColumn(DATE_COL, RF.utc_date(date_of)), path, batch_id, ("kind", DATE_COL))


def _live_folders(spark: SparkSession, path: str, days: Iterable[str] = ("*",), since: str = "") -> dict[str, list[tuple[int, str]]]:
    """For each day, the folders that hold its rows, with their batch numbers: what was merged last, and the log since."""
    merged: dict[str, tuple[int, str]] = {}
    log: dict[str, list[tuple[int, str]]] = {}
    for wanted in days:
        # Spark writes _SUCCESS last, so a merge that was cut short doesn't count.
        for name in _found(spark, f"{path}/kind=merged/{DATE_COL}={wanted}/batch_id=*/_SUCCESS"):
            _, day, batch = _FOLDER.search(name).groups()
            merged[day] = max(merged.get(day, (-1, "")), (int(batch), name.removesuffix("/_SUCCESS")))
        for name in _found(spark, f"{path}/kind=log/{DATE_COL}={wanted}/batch_id=*"):
            _, day, batch = _FOLDER.search(name).groups()
            log.setdefault(day, []).append((int(batch), name))
    return {day: [*([merged[day]] if day in merged else []), *[x for x in log.get(day, []) if x[0] > merged.get(day, (-1,))[0]]]
            for day in sorted({*merged, *log}) if day >= since}


def _latest(spark: SparkSession, path: str, folders: list[str], keys: Sequence[str]) -> DataFrame:
    rows = spark.read.option("basePath", path).parquet(*folders).drop("kind", DATE_COL)
    columns = [name for name in rows.columns if name != "batch_id"]
    last = F.max_by(F.struct(*columns), "batch_id").alias("row")
    return rows.groupBy(*[F.col(key).alias(f"_{key}") for key in keys]).agg(last).select("row.*")


def read_keyed(spark: SparkSession, path: str, keys: Sequence[str] = ("window_start",), days: Iterable[date] | None = None,
               since: date | None = None) -> DataFrame | None:
    """The latest row of each key, of all days, some days or those ``since`` one; None where there is none."""
    live = _live_folders(spark, path, ["*"] if days is None else [f"{day:%Y-%m-%d}" for day in days], "" if since is None else f"{since:%Y-%m-%d}")
    folders = [name for found in live.values() for _, name in found]
    return _latest(spark, path, folders, keys) if folders else None


def merge_closed_days(spark: SparkSession, path: str, keys: Sequence[str], today: date, batch_id: int) -> list[str]:
    """Merge the log of each day before ``today``, as far as batches before
    ``batch_id`` wrote it; returns the days merged.

    The log stays as it is. A retention job may delete its folders up to the
    number of a complete merged folder, and older merged folders.
    """
    done = []
    for day, folders in _live_folders(spark, path).items():
        earlier = [name for batch, name in folders if batch < batch_id]
        if day < f"{today:%Y-%m-%d}" and any("/kind=log/" in name for name in earlier):
            _latest(spark, path, earlier, keys).write.mode("overwrite").parquet(f"{path}/kind=merged/{DATE_COL}={day}/batch_id={batch_id - 1}")
            done.append(day)
    return done


class DayChange:
    """Tells a running job when to merge: at its first batch, and at the first one of each new day."""

    def __init__(self) -> None:
        self.newest: date | None = None

    def merge(self, spark: SparkSession, tables: dict[str, Sequence[str]], hours: Sequence[int], batch_id: int) -> None:
        """Merge the closed days of keyed tables (path: keys) if the batch's ``hours`` reach a new day."""
        # A time in the future must not pass for the newest day.
        newest = min(datetime.fromtimestamp(3600 * max(hours), timezone.utc), datetime.now(timezone.utc)).date()
        if self.newest is None or newest > self.newest:
            for path, keys in tables.items():
                merge_closed_days(spark, path, keys, newest, batch_id)
            self.newest = newest
