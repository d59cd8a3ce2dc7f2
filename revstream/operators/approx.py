"""Approximate aggregates for dashboards at a scale where exact ones cost
too much."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revstream import functions as RF
from revstream.session import new_run_dir


def approx_unique_editors_per_minute(edits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC minute: exact row count and a HyperLogLog++ estimate of the
    distinct non-null editors (relative standard deviation ``rsd``)."""
    return (edits.groupBy(RF.minute_floor("event_time").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("total_edits"),
                 F.approx_count_distinct("user_name", rsd).alias("approx_editors")))


def _count_articles(counters: int):
    """A task's heavy articles by the summary of Misra and Gries: at most
    ``counters`` of them, each short of its true count by less than
    ``rows / counters``. The last row holds the task's ``rows``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = None, 0
        for batch in batches:
            rows += batch.num_rows
            new = pa.table({"title": batch["title"], "wiki": batch["wiki"], "n": np.ones(batch.num_rows, np.int64)})
            both = new if held is None else pa.concat_tables([held, new])
            held = both.group_by(["title", "wiki"]).aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})
            if held.num_rows > counters:
                # What every counter gives up, counters + 1 different articles give up.
                n = held["n"].to_numpy()
                left = n - np.partition(n, -counters - 1)[-counters - 1]
                held = held.set_column(held.column_names.index("n"), "n", pa.array(left)).filter(pa.array(left > 0))
        total = pa.record_batch({"title": pa.array([None], pa.string()), "wiki": pa.array([None], pa.string()),
                                 "n": pa.array([None], pa.int64()), "rows": pa.array([rows], pa.int64())})
        if held is not None:
            yield from held.select(["title", "wiki", "n"]).append_column("rows", pa.nulls(held.num_rows, pa.int64())).to_batches()
        yield total
    return run


def approx_top_articles(edits: DataFrame, support: float = 0.001) -> DataFrame:
    """Heavy-hitter articles in one pass over the edits.

    With N edits, every approx_edits lies in [true - support * N / 2, true];
    every article above ``support * N`` is reported and none at or below
    ``support * N / 2``. Each task keeps ``2 / support`` counters, however
    many articles there are; these are written to the work folder, from which
    N and the sums are taken.
    """
    path = new_run_dir(edits.sparkSession, "approx_top_articles")
    (edits.select(F.col("title").cast("string"), F.col("wiki").cast("string"))
     .mapInArrow(_count_articles(math.ceil(2 / support)), "title string, wiki string, n long, rows long").write.parquet(path))
    counted = edits.sparkSession.read.parquet(path)
    total = counted.agg(F.sum("rows")).first()[0] or 0
    summed = counted.where("n is not null").groupBy("title", "wiki").agg(F.sum("n").cast("long").alias("approx_edits"))
    return summed.where(F.col("approx_edits") > F.lit(support / 2 * total))
