"""String expressions for edit records and display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Comment lengths kept, in code points: stream path and poll path.
STREAM_COMMENT_CHARS = 200
POLL_COMMENT_CHARS = 500


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def language_of(wiki) -> Column:
    """Language code of a wiki code: every 'wiki' substring removed
    (case-sensitive), 'en' when nothing remains. enwiki -> en,
    wikidatawiki -> data, enwiktionary -> enwiktionary."""
    stripped = F.replace(_col(wiki), F.lit("wiki"), F.lit(""))
    return F.when(stripped == "", F.lit("en")).otherwise(stripped)


def wiki_of(language) -> Column:
    """Wiki code of a polled edition: the language followed by 'wiki'."""
    return F.concat(_col(language), F.lit("wiki"))


def clip_comment(comment, chars: int) -> Column:
    """First ``chars`` code points; null becomes ''."""
    return F.substring(F.coalesce(_col(comment), F.lit("")), 1, chars)


def actor_label(is_bot) -> Column:
    return F.when(_col(is_bot), F.lit("bot")).otherwise(F.lit("human"))


def delta_label(delta) -> Column:
    """'+12B' for growth, '-3B' for shrinkage, null for 0 or null."""
    d = _col(delta)
    return (F.when(d > 0, F.concat(F.lit("+"), d.cast("string"), F.lit("B")))
            .when(d < 0, F.concat(d.cast("string"), F.lit("B"))))


def new_page_label(is_new_page) -> Column:
    return F.when(_col(is_new_page), F.lit("NEW"))
