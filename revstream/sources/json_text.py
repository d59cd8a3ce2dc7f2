"""Parsing JSON text that may be cut short, junk, or not an object."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CORRUPT = "_corrupt_record"


def is_one_value(text: Column) -> Column:
    """The text is a single JSON value with nothing after it. The parser
    itself stops at the end of the first value; inside an array, anything
    that follows makes a second element or an error."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when ``text`` is one complete JSON object.

    ``json_object_keys`` is null for invalid JSON, text cut short and JSON
    that is not an object; ``is_one_value`` rejects trailing text.
    """
    return F.coalesce(
        F.json_object_keys(text).isNotNull() & is_one_value(text),
        F.lit(False),
    )


def with_json_object(df: DataFrame, text: Column, schema: StructType, keep, out: str = "r") -> DataFrame:
    """``keep`` columns plus ``out``: ``text`` parsed against ``schema`` when
    it is one complete JSON object, else null.

    The parse is its own column, computed once per row: the parser's
    corrupt-record column is empty for a well-formed object, and only the
    rows it flags (cut short, not an object, or a field of another type)
    are checked a second time. An object whose only fault is a field's
    type keeps its other fields.
    """
    full = StructType(list(schema.fields) + [StructField(CORRUPT, StringType())])
    parsed = df.select(*keep, text.alias("_text"), F.from_json(text, full).alias("_parsed"))
    p = F.col("_parsed")
    ok = (F.when(p.isNull(), F.lit(False))
          .when(p[CORRUPT].isNull(), is_one_value(F.col("_text")))
          .otherwise(is_json_object(F.col("_text"))))
    fields = F.struct(*[p[f.name].alias(f.name) for f in schema.fields])
    return parsed.select(*keep, F.when(ok, fields).alias(out))


def keep_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds.

    Written as an inline of a zero- or one-element array rather than a
    filter: a filter would be pushed beneath the projections that parse the
    row and repeat the parse inside the predicate, while a generator keeps
    the predicate above them, so each row is parsed once.
    """
    one = F.array(F.struct(*[F.col(c) for c in df.columns]))
    return df.select(F.inline(F.when(F.coalesce(condition, F.lit(False)), one).otherwise(F.slice(one, 1, 0))))
