"""Set-based upserts of a batch of new rows (delta) into a stored table.

Each merge is one pass over the stored rows plus a join against the delta.
The delta of a batch is small next to the store, so AQE turns the join into
a broadcast once it has measured the delta; nothing is broadcast blindly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COUNTERS = ("total_edits", "bot_edits", "human_edits", "new_pages", "unique_editors")


def merge_add(current: DataFrame, delta: DataFrame, key: str = "window_start",
              counters: Sequence[str] = COUNTERS) -> DataFrame:
    """Upsert that adds the delta's counters to the stored ones.

    One row per key present in either side; several stored rows of one key
    merge into one. ``top_language`` keeps a stored value where one exists.
    Adding a delta in parts gives the same result as adding it whole.
    """
    cols = [key, *counters, "top_language"]
    both = current.select(*cols).unionByName(delta.select(*cols))
    return (both.groupBy(key)
            .agg(*[F.sum(c).cast("long").alias(c) for c in counters],
                 F.min("top_language").alias("top_language"))
            .select(*cols))


def merge_replace(current: DataFrame, delta: DataFrame, keys: Sequence[str],
                  order: Sequence[str] | None = None) -> DataFrame:
    """Upsert where the delta's row replaces every stored row of its key.

    When the delta holds several rows of a key, the last by ``order`` wins.
    Stored rows of other keys stay as they are, repeats included. Applying
    the same delta twice gives the same result.
    """
    if order:
        last = F.max(F.struct(*order, F.struct(*delta.columns).alias("row")))
        delta = delta.groupBy(*keys).agg(last.alias("l")).select("l.row.*")
    cols = current.columns
    kept = current.join(delta.select(*keys), list(keys), "left_anti").select(*cols)
    return kept.unionByName(delta.select(*cols))


def merge_ignore(current: DataFrame, delta: DataFrame, keys: Sequence[str],
                 order: Sequence[str] | None = None) -> DataFrame:
    """Insert delta rows whose key matches no stored row; the first write
    wins, and among delta rows of one key the first by ``order``."""
    if order:
        first = F.min(F.struct(*order, F.struct(*delta.columns).alias("row")))
        delta = delta.groupBy(*keys).agg(first.alias("f")).select("f.row.*")
    cols = current.columns
    new = delta.join(current.select(*keys), list(keys), "left_anti")
    return current.unionByName(new.select(*cols))
