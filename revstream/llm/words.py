"""Word and shingle hashes of whole Arrow batches of texts, in numpy.

A word is a maximal run of bytes other than ASCII white space (space and the
controls 9 to 13). Texts are handled in slices of about ``SLICE_BYTES``, so
the working memory does not grow with the batch. Hashes are the same in every
process and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 17

_rng = np.random.Generator(np.random.PCG64(20250308))
_SPACES = np.frombuffer(b" \t\n\v\f\r", np.uint8)
_CODE = _rng.integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_CODE[_SPACES] = 0
_FOLDED_CODE = _CODE.copy()
_FOLDED_CODE[ord("A"):ord("Z") + 1] = _CODE[ord("a"):ord("z") + 1]
# Words of letters and digits alone: ASCII punctuation parts them too.
_BARE_CODE = _FOLDED_CODE.copy()
_BARE_CODE[[c for c in range(128) if not chr(c).isalnum()]] = 0
_PLACE = _rng.integers(1, 2**63, 4096, np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(32))


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string array into runs of whole texts: (index of the first text,
    their bytes, byte offset of each text and of the end). Null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        at = offsets[first:last + 1]
        yield first, data[at[0]:at[-1]], at - at[0]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, bare: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash the words of some texts: (hash of each word, index of each text's
    first word and of the end, first byte of each word, byte after each word).
    A-Z count as a-z. ``bare`` leaves ASCII punctuation and controls out of words."""
    n = len(data)
    code = _BARE_CODE if bare else _FOLDED_CODE
    space = np.ones(n + 2, bool)
    space[1:-1] = (code == 0)[data]
    word = ~space[1:-1]
    bounds = offsets[(offsets > 0) & (offsets < n)]
    before, after = space[:-2].copy(), space[2:].copy()
    before[bounds] = True
    after[bounds - 1] = True
    starts, ends = np.flatnonzero(word & before), np.flatnonzero(word & after) + 1
    firsts = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), firsts, starts, ends
    body = data[starts[0]:]
    place = np.arange(len(body)) - np.repeat(starts - starts[0], np.diff(starts, append=n))
    codes = code[body]
    codes *= _PLACE[place & 4095]
    return mix(np.add.reduceat(codes, starts - starts[0])), firsts, starts, ends


def shingle_hashes(words: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``size`` words within a text: (hashes, offsets by
    text). A text with fewer words has its whole sequence as one shingle; a
    text without words has none."""
    counts = np.diff(firsts)
    n_out = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(n_out)])
    at = np.arange(offsets[-1]) - np.repeat(offsets[:-1] - firsts[:-1], n_out)
    length = np.repeat(np.minimum(counts, size), n_out)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    out = length.astype(np.uint64)
    for j in range(size):
        out = np.where(j < length, out * _STEP + padded[at + j], out)
    return mix(out), offsets
