"""Derived values of change events and report figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def byte_delta(new_len, old_len) -> Column:
    """New length minus old length; a missing side counts as 0."""
    return (F.coalesce(_col(new_len), F.lit(0)) - F.coalesce(_col(old_len), F.lit(0))).cast("int")


def is_new_page(change_type) -> Column:
    """True exactly when the change type is 'new' (null type -> false)."""
    return F.coalesce(_col(change_type) == F.lit("new"), F.lit(False))


def bot_or_false(bot) -> Column:
    """Stream path: the event's bot field, false when absent or null."""
    return F.coalesce(_col(bot), F.lit(False))


def has_bot_flag(flags) -> Column:
    """Poll path: 'bot' occurs in the flags text or, where the flags are the
    JSON text of a list, is one of its elements; missing flags mean human."""
    text = _col(flags)
    listed = F.array_contains(F.from_json(text, "array<string>"), "bot")
    return F.coalesce(F.when(text.startswith("["), listed).otherwise(F.contains(text, F.lit("bot"))), F.lit(False))


def bot_percent(bot, total) -> Column:
    """Whole percent of bot edits, halves up, dividing first; 0 when the
    total is 0 or null. 29 of 200 gives 14; 1 of 8 gives 13."""
    share = F.try_divide(_col(bot).cast("double"), _col(total).cast("double")) * F.lit(100.0)
    return F.coalesce(F.floor(share + F.lit(0.5)), F.lit(0)).cast("int")
