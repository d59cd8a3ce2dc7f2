"""Running totals that never put a whole ordered sequence in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, order_cols: Sequence[str], chunk: Column, value: str | None = None,
                  name: str = "running_total", partition_cols: Sequence[str] = ()) -> DataFrame:
    """Cumulative sum of ``value`` (or of rows) in ``order_cols`` order,
    within ``partition_cols``, including the current row.

    ``chunk`` must not decrease along the order (a date, a range of ids).
    Chunk totals are summed first; their prefix sums, over one row per
    chunk, give each chunk's offset, and the ordered window runs within a
    chunk only, so no task sees more than one chunk of the sequence.
    """
    parts = list(partition_cols)
    amount = F.col(value) if value else F.lit(1)
    keyed = df.withColumn("_chunk", chunk).withColumn("_amount", amount.cast("long"))
    sizes = keyed.groupBy(*parts, "_chunk").agg(F.sum("_amount").alias("_n"))
    before = Window.partitionBy(*parts).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    within = (Window.partitionBy(*parts, "_chunk").orderBy(*order_cols)
              .rowsBetween(Window.unboundedPreceding, 0))
    return (keyed.join(offsets, [*parts, "_chunk"])
            .withColumn(name, (F.sum("_amount").over(within) + F.col("_before")).cast("long"))
            .drop("_chunk", "_before", "_amount"))
