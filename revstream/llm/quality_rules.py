"""Quality rules as a short-circuit cascade of built-in SQL expressions.

Every rule is an expression over the text alone. A cascade evaluates rules one
after another and stops at the first that rejects the document, so cheap rules
that reject much belong in front. ``order_rules`` finds that order from
measurements on a sample; the order changes the work, never the verdict.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revstream.llm.scratch import Scratch

# Rows on which rules are timed, on average.
SAMPLE_ROWS = 4000
WINDOW = 8

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, where a lambda would repeat it for each element."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def word_chars(words: Column) -> Column:
    return F.char_length(F.array_join(words, "")).cast("long")


def symbol_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(SYMBOLS)), F.lit(0)).cast("long")


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long")


def repeated_words(words: Column) -> Column:
    """Words inside a window of ``WINDOW`` words that occurs twice or more in
    the text, its first occurrence included. Windows are told apart by a
    64-bit hash."""

    def windows(found: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(found) - (WINDOW - 1)),
                           lambda i: F.xxhash64(F.slice(found, i, WINDOW)))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(placed, lambda rows: let(F.sort_array(F.transform(F.filter(rows, twice(rows)), lambda r: r["i"])), union))

    def twice(rows: Column) -> Callable[[Column, Column], Column]:
        return lambda r, k: (F.coalesce(F.get(rows, k - 1)["h"] == r["h"], F.lit(False))
                             | F.coalesce(F.get(rows, k + 1)["h"] == r["h"], F.lit(False)))

    def union(starts: Column) -> Column:
        steps = F.transform(starts, lambda p, k: F.coalesce(F.least(p - F.get(starts, k - 1), F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    none = F.lit(0)
    return let(words, lambda found: F.when(F.size(found) <= WINDOW, none).otherwise(
        let(windows(found), lambda hashes: F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), none)
            .otherwise(covered(hashes))))).cast("long")


@dataclass(frozen=True)
class Rule:
    """``rejects(text, words)`` is true for a document that the rule turns
    down; ``text`` is never null, ``words`` are its words."""

    name: str
    rejects: Callable[[Column, Column], Column]


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _repeats_most_lines(text: Column) -> Column:
    return let(F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
               lambda lines: 2 * F.size(F.array_distinct(lines)) < F.size(lines))


NO_RULE = Rule("none", lambda text, words: F.size(words) < 0)
TOO_SHORT = Rule("too_short", lambda text, words: F.size(words) < 20)
REPETITIVE = Rule("repetitive", lambda text, words: 100 * repeated_words(words) > 30 * F.size(words))
#: Rules on the make-up of a text. Each asks for many bad signs, so that prose with a table, a heading or a list passes.
CONTENT_RULES = (
    Rule("symbols", lambda text, words: 3 * _count(text, SYMBOLS) > F.size(words)),
    Rule("shouting", lambda text, words: 2 * _count(text, r"\p{Lu}{2,}") > F.size(words)),
    Rule("repeated_lines", lambda text, words: _repeats_most_lines(text)),
    Rule("stutter", lambda text, words: 3 * F.size(F.filter(words, lambda x, i: x == F.get(words, i - 1))) > F.size(words)),
    Rule("no_prose", lambda text, words: 5 * _count(text, r"[^\p{L}\s]") > 2 * F.char_length(text)),
)


def order_rules(docs: DataFrame, rules: Sequence[Rule], text_col: str = "text",
                sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Order rules by the documents they reject per second, best first.

    Each rule runs alone over one written sample of about ``sample_rows``
    documents; its cost is the time it adds to that of a rule without work.
    An empty table keeps the given order.
    """
    scratch = Scratch(docs.sparkSession, "quality_rules")
    texts = docs.select(F.col(text_col).alias("text"))
    total = texts.count()
    if not total:
        return list(rules)
    sample = scratch.keep(texts.sample(min(1.0, sample_rows / total), seed=3), "sample")

    def run(rule: Rule) -> tuple[int, float]:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rejected_by("text", [rule]).isNotNull())).first()[0]
        return rejected, time.perf_counter() - began

    # What a rule without work takes is the cost of the job and of splitting texts, which is nobody's own; the first run also opens the files.
    idle = min(run(NO_RULE)[1] for _ in range(3))
    gain = {}
    for rule in rules:
        rejected, seconds = run(rule)
        # Times vary from run to run, so they count by powers of two, from a hundredth of the idle time.
        gain[rule.name] = rejected / 2 ** round(math.log2(max(seconds - idle, idle / 100)))
    scratch.drop(sample)
    return sorted(rules, key=lambda rule: -gain[rule.name])


def rejected_by(text: str | Column, rules: Sequence[Rule], words: Column | None = None) -> Column:
    """Name of the first rule that rejects the text (null: an empty one); null
    if none does. Later rules aren't evaluated. ``words`` saves splitting the
    text where they are at hand."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))

    def verdict(found: Column) -> Column:
        chain = F.lit(None).cast("string")
        for rule in reversed(rules):
            chain = F.when(rule.rejects(text, found), rule.name).otherwise(chain)
        return chain

    return let(words_of(text), verdict) if words is None else verdict(words)


def passes_rules(docs: DataFrame, rules: Sequence[Rule] | None = None, text_col: str = "text") -> DataFrame:
    """The documents that no rule rejects, all columns unchanged.

    A text that is null, empty or blank has no words and is too short.
    """
    ordered = order_rules(docs, rules or (TOO_SHORT, REPETITIVE, *CONTENT_RULES), text_col)
    return docs.where(rejected_by(text_col, ordered).isNull())


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures and verdict for every document.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words`` describe the whole text (0 for null). ``base_failed``
    is true below 20 words or when over 30 % of the words stand in repeated
    windows; only the others go through the ordered content rules, whose
    verdict is ``rejected_by`` (null: none; of several rules that reject, the
    one that was measured to be worth most runs first and is named). ``kept`` is true for a document that
    passed everything.
    """
    rules = order_rules(docs, CONTENT_RULES, text_col)
    rows = docs.select(F.col(id_col), F.col(text_col).alias("text")).withColumn("words", words_of(F.col("text")))
    measured = rows.select(
        F.col(id_col), "text", "words", F.size("words").cast("long").alias("n_words"), word_chars(F.col("words")).alias("word_chars"),
        symbol_count(F.col("text")).alias("n_symbols"), duplicate_lines(F.col("text")).alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"))
    failed = measured.withColumn("base_failed", F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words"))
    judged = failed.withColumn("rejected_by", F.when(~F.col("base_failed"), rejected_by("text", rules, F.col("words"))))
    return judged.select(id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & F.col("rejected_by").isNull()).alias("kept"), "rejected_by")
