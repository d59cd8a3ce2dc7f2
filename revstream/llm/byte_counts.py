"""Words, distinct words, capitals, characters and marked symbols of texts, in one pass over their bytes.

A finite-state transducer reads UTF-8. ``CLASSES`` puts each byte in a class;
``ACTIONS`` holds, for the state before a byte (between words or inside one)
and its class, what the byte counts for. The state after a byte depends on its
class alone, so numpy applies both tables to whole slices of texts at once.
Each word's span then goes into a hash table with open addressing, which
compares the words themselves before it calls them equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

MEASURES = ("n_words", "n_distinct_words", "n_capitals", "n_chars", "n_symbols")
SPACES = b" \t\n\v\f\r"
# About so many bytes of text are counted at a time; a longer text is one slice.
SLICE_BYTES = 1 << 18

_SPACE, _CONTINUATION, _CAPITAL, _SYMBOL, _OTHER = range(5)
_WORD_START, _WORD_END, _CHARACTER, _IS_CAPITAL, _IS_SYMBOL = (1 << i for i in range(5))
_BETWEEN, _INSIDE = 0, 1


def _classes(symbols: bytes) -> bytes:
    table = np.full(256, _OTHER, np.uint8)
    table[0x80:0xC0] = _CONTINUATION
    table[ord("A"):ord("Z") + 1] = _CAPITAL
    table[list(symbols)] = _SYMBOL
    table[list(SPACES)] = _SPACE
    return table.tobytes()


def _actions() -> np.ndarray:
    """Indexed by 8 * state + class."""
    table = np.zeros(16, np.uint8)
    for state in (_BETWEEN, _INSIDE):
        starts = _WORD_START if state == _BETWEEN else 0
        table[8 * state + _SPACE] = _CHARACTER | (_WORD_END if state == _INSIDE else 0)
        table[8 * state + _CONTINUATION] = starts
        table[8 * state + _CAPITAL] = starts | _CHARACTER | _IS_CAPITAL
        table[8 * state + _SYMBOL] = starts | _CHARACTER | _IS_SYMBOL
        table[8 * state + _OTHER] = starts | _CHARACTER
    return table


ACTIONS = _actions()
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(8)] + [(1 << 64) - 1], np.uint64)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


class _Spans:
    """Words as places in a byte buffer, readable eight bytes at a time."""

    def __init__(self, data: bytes, starts: np.ndarray, lengths: np.ndarray, texts: np.ndarray):
        self.starts, self.lengths, self.texts = starts, lengths, texts
        padded = data + bytes(8)
        self._eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def part(self, spans: np.ndarray, at: int) -> np.ndarray:
        """Bytes ``at`` to ``at + 8`` of some words as integers, zero after their end."""
        left = np.minimum(self.lengths[spans] - at, 8)
        return self._eights[self.starts[spans] + at] & _FIRST_BYTES[left]

    def hashes(self) -> np.ndarray:
        spans, at = np.arange(len(self.starts)), 0
        out = _mix(self.texts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + self.lengths.astype(np.uint64))
        while len(spans):
            out[spans] = _mix(out[spans] + self.part(spans, at))
            at += 8
            spans = spans[self.lengths[spans] > at]
        return out

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether words ``a`` and ``b``, pair by pair, are the same word of the same text."""
        same = (self.texts[a] == self.texts[b]) & (self.lengths[a] == self.lengths[b])
        pairs, at = np.flatnonzero(same), 0
        while len(pairs):
            found = self.part(a[pairs], at) == self.part(b[pairs], at)
            same[pairs[~found]] = False
            at += 8
            pairs = pairs[found & (self.lengths[a[pairs]] > at)]
        return same


def _first_of_each(spans: _Spans) -> np.ndarray:
    """Insert all spans into a hash table; returns one span for each distinct word of each text."""
    n = len(spans.starts)
    last = (1 << max(4, (2 * n).bit_length())) - 1
    table = np.full(last + 1, -1, np.int64)
    waiting, slots, owners = np.arange(n), (spans.hashes() & np.uint64(last)).astype(np.int64), []
    while len(waiting):
        free = table[slots] < 0
        table[slots[free]] = waiting[free]
        found = table[slots]
        owners.append(waiting[found == waiting])
        other = ~spans.equal(found, waiting)
        waiting, slots = waiting[other], (slots[other] + 1) & last
    return np.concatenate(owners) if owners else np.zeros(0, np.int64)


def count_slice(texts: list[bytes], classes: bytes) -> list[np.ndarray]:
    """The measures of some texts, in the order of ``MEASURES``."""
    data = b"\n".join(texts) + b"\n"  # a space after each text ends its last word
    bounds = np.cumsum([0] + [len(text) + 1 for text in texts])
    found = np.frombuffer(data.translate(classes), np.uint8)
    states = np.zeros(len(found), np.uint8)
    np.not_equal(found[:-1], _SPACE, out=states[1:].view(bool))
    actions = ACTIONS[(states << 3) | found]

    def places(action: int) -> np.ndarray:
        return np.flatnonzero(actions & action)

    def per_text(at: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(at, bounds))

    starts, ends = places(_WORD_START), places(_WORD_END)
    n_words = per_text(starts)
    spans = _Spans(data, starts, ends - starts, np.repeat(np.arange(len(texts)), n_words))
    distinct = np.bincount(spans.texts[_first_of_each(spans)], minlength=len(texts))
    n_chars = np.diff(bounds) - 1 - per_text(np.flatnonzero((actions & _CHARACTER) == 0))
    return [n_words, distinct, per_text(places(_IS_CAPITAL)), n_chars, per_text(places(_IS_SYMBOL))]


def with_byte_counts(docs: DataFrame, text_col: str = "text", symbols: str = "#$%&*|") -> DataFrame:
    """Replace the text of each row by its counts, the long columns ``MEASURES``.

    Words are runs of characters other than ASCII white space, capitals are
    A-Z, characters are code points, and ``symbols`` are ASCII. Null and empty
    texts count 0 of everything. Other columns stay; one that has the name of
    a measure gives way to it.
    """
    classes = _classes(symbols.encode("ascii"))
    others = [f for f in docs.schema if f.name != text_col and f.name not in MEASURES]
    schema = StructType([*others, *[StructField(name, LongType()) for name in MEASURES]])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_col)
            first, held, size = 0, [], 0
            for i, text in enumerate(texts):
                held.append(text.as_buffer().to_pybytes() if text.is_valid else b"")
                size += len(held[-1])
                if size >= SLICE_BYTES or i + 1 == len(texts):
                    counts = [pa.array(x, pa.int64()) for x in count_slice(held, classes)]
                    kept = [batch.column(f.name).slice(first, len(held)) for f in others]
                    yield pa.RecordBatch.from_arrays([*kept, *counts], names=schema.names)
                    first, held, size = i + 1, [], 0

    return docs.select(*[f.name for f in others], text_col).mapInArrow(count, schema)
