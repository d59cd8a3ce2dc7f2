"""Language identification by compression.

A text compresses best against other text of its own language. Each language
is represented by a zstandard raw-content dictionary made of excerpts of its
labelled texts; a text belongs to the language whose dictionary gives the
fewest bytes, and is rejected when the runner-up is about as good.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The bound on what a language is learned from: so many excerpts of so many characters.
EXCERPTS, EXCERPT_CHARS = 128, 512
# Texts are compressed in blocks, so that their own past doesn't outweigh the dictionary.
BLOCK_BYTES = 2048
# The share of its compressed size by which the best language must win. Of labelled texts of 20 words or
# more 98.7 % do; texts in a language that was not learned mostly stay below it, random letters always.
MARGIN = 0.06

UNDETERMINED = "und"
RESULT = "struct<lang_pred:string,score:double,accepted:boolean>"

_LETTER = re.compile(r"[^\W\d_]")
_LETTERS_ONLY = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))
_SPACES = re.compile(rb"  +")


@dataclass(frozen=True)
class LanguageModel:
    """Dictionary text by language."""

    dictionaries: dict[str, bytes]


def plain(text: str) -> bytes:
    """Lower-cased letters of ``text`` with single spaces between."""
    return _SPACES.sub(b" ", text.lower().encode("utf-8", "replace").translate(_LETTERS_ONLY))


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn each language from a fixed number of excerpts of its texts.

    Rows are dealt into ``EXCERPTS`` slots a language by the hash of their
    text, and the row with the smallest hash of each slot gives the excerpt.
    Rows with a null text or language are left out. What reaches the driver is
    at most ``EXCERPTS * EXCERPT_CHARS`` characters a language.
    """
    text, draw = F.col(text_col), F.xxhash64(F.col(text_col))
    start = F.pmod(F.shiftright(draw, 20), F.greatest(F.length(text) - EXCERPT_CHARS, F.lit(1))) + 1
    rows = (labelled.where(text.isNotNull() & F.col(lang_col).isNotNull())
            .select(F.col(lang_col).alias("lang"), F.pmod(draw, F.lit(EXCERPTS)).alias("slot"), draw.alias("draw"),
                    F.substring(text, start.cast("int"), F.lit(EXCERPT_CHARS)).alias("excerpt"))
            .groupBy("lang", "slot").agg(F.min_by("excerpt", "draw").alias("excerpt"))
            .orderBy("lang", "slot").collect())
    dictionaries: dict[str, bytes] = {}
    for row in rows:
        dictionaries[row.lang] = dictionaries.get(row.lang, b"") + plain(row.excerpt) + b" "
    # A dictionary of fewer than 8 bytes holds nothing to compress with.
    return LanguageModel({lang: text.ljust(8) for lang, text in dictionaries.items()})


def identify_language(text: str | Column, model: LanguageModel, margin: float = MARGIN) -> Column:
    """The language of a text column, as a struct.

    ``lang_pred`` is the language whose dictionary compresses the whole text
    best (the first by name on a tie), or ``und`` for a text that is null or
    has no letter, or when no language was learned. ``score`` is the share of
    that language when every byte saved counts as a factor of e; 0 for
    ``und``. ``accepted`` is false for ``und`` and where the best language
    saves less than ``margin`` times its compressed size over the runner-up,
    as in a text of a language that was not learned. With a single language
    there is no runner-up, and every text with letters is accepted.
    """

    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        languages = sorted(model.dictionaries)
        compressors = [_compressor(model.dictionaries[lang]) for lang in languages]
        for texts in batches:
            found = [_identify(value.as_py(), languages, compressors, margin) for value in texts]
            langs, scores, accepted = zip(*found) if found else ((), (), ())
            yield pa.StructArray.from_arrays(
                [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())],
                ["lang_pred", "score", "accepted"])

    identify.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(identify, RESULT)(text)


def with_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", margin: float = MARGIN) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``accepted`` of
    ``identify_language``, in place of columns of these names."""
    found = docs.withColumn("lang_pred", identify_language(F.col(text_col), model, margin))
    return found.withColumns({"score": F.col("lang_pred.score"), "accepted": F.col("lang_pred.accepted"),
                              "lang_pred": F.col("lang_pred.lang_pred")})


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY, min_match=4, search_log=4, window_log=18, hash_log=16, chain_log=16,
        write_content_size=0, write_checksum=0, write_dict_id=0)
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(compression_params=parameters, dict_data=data)


def _identify(text: str | None, languages: list[str], compressors: list, margin: float) -> tuple[str, float, bool]:
    if not text or not languages or not _LETTER.search(text):
        return UNDETERMINED, 0.0, False
    letters, sizes = plain(text), [0] * len(languages)
    for at in range(0, len(letters), BLOCK_BYTES):
        block = letters[at:at + BLOCK_BYTES]
        for i, compressor in enumerate(compressors):
            sizes[i] += len(compressor.compress(block))
    best = min(sizes)
    runner_up = sorted(sizes)[1] if len(sizes) > 1 else math.inf
    share = 1 / sum(math.exp(max(best - size, -700)) for size in sizes)
    return languages[sizes.index(best)], share, runner_up - best >= margin * best
