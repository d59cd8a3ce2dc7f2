"""Encoding of texts unit by unit, remembering units seen before.

Byte-level BPE vocabularies split a text before every space that a visible
character follows, so the stretches between such spaces encode independently.
Most of them recur. Ids are handled as packed little-endian 32-bit integers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

# Units remembered in one Python worker (about 200 bytes each).
MOST_UNITS = 200_000
# Longer units are encoded anew each time.
LONGEST_UNIT = 64
# Texts encoded at a time, by characters.
SLICE_CHARS = 1 << 18


class Memory(dict):
    """Encoded texts by text. Forgets those not met while ``most / 2`` others came in."""

    def __init__(self, most: int = MOST_UNITS):
        super().__init__()
        self.most, self.older = most, {}

    def make_room(self) -> None:
        if len(self) > self.most // 2:
            self.older = self.copy()
            self.clear()

    def unknown(self, texts: Iterable[str]) -> list[str]:
        """The texts that are not remembered; the others can be looked up until there is new room."""
        older, missing = self.older.get, []
        for text in texts:
            if text not in self:
                if (ids := older(text)) is None:
                    missing.append(text)
                else:
                    self[text] = ids
        return missing

    def forget_long(self, texts: list[str]) -> None:
        """Forget those of the texts that are too long to keep."""
        for text in texts:
            if len(text) > LONGEST_UNIT:
                del self[text]


class UnitEncoder(Memory):
    """Ids of texts from those of their units. ``encode_units`` encodes a list of units in full."""

    def __init__(self, encode_units: Callable[[list[str]], list[bytes]], most: int = MOST_UNITS):
        super().__init__(most)
        self.encode_units = encode_units

    def packed(self, units: list[str]) -> list[bytes]:
        """The ids of each of some different units."""
        self.make_room()
        found = list(map(self.get, units))
        unmet = [i for i, ids in enumerate(found) if ids is None]
        missing = self.unknown([units[i] for i in unmet])
        self.update(zip(missing, self.encode_units(missing)))
        for i in unmet:
            found[i] = self[units[i]]
        self.forget_long(missing)
        return found

    def encode(self, texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some UTF-8 texts, one after the other, and where each text's ids start, with the end."""
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        if offsets[0] == offsets[-1]:
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        starts = _unit_starts(np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]) + offsets[0]
        cuts = np.insert(starts, np.searchsorted(starts, offsets), offsets)
        cuts = cuts[np.diff(cuts, prepend=-1) > 0]
        units = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), data).dictionary_encode()
        packed = self.packed(units.dictionary.to_numpy(zero_copy_only=False).tolist())
        # Each unit's ids are copied from where they lie among those of the units met.
        known, lengths = np.frombuffer(b"".join(packed), np.uint32), np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        order = units.indices.to_numpy()
        ends = np.cumsum(lengths[order])
        shifts = (np.cumsum(lengths) - lengths)[order] - (ends - lengths[order])
        ids = known[np.arange(ends[-1]) + np.repeat(shifts, lengths[order])]
        return ids, np.append(0, ends)[np.searchsorted(cuts, offsets)]


# UTF-8 of the white space beyond ASCII, as numbers; two-byte characters are followed by a zero here.
_WIDE_SPACES = np.array([int.from_bytes(c.encode().ljust(3, b"\0")) for c in map(chr, range(128, 1 << 16)) if c.isspace()])
_PLAIN_SPACE = np.zeros(256, bool)
_PLAIN_SPACE[[i for i in range(128) if chr(i).isspace()]] = True


def _unit_starts(data: np.ndarray) -> np.ndarray:
    """Places of the spaces that a visible character follows."""
    at = np.flatnonzero(data[:-1] == 32)
    following = data[at + 1]
    at = at[~_PLAIN_SPACE[following]]
    doubtful = np.flatnonzero(np.isin(data[at + 1], _WIDE_SPACES >> 16))
    if not len(doubtful):
        return at
    padded = np.append(data, np.zeros(3, np.uint8)).astype(np.int64)
    first, second, third = (padded[at[doubtful] + i] for i in (1, 2, 3))
    codes = first << 16 | second << 8 | np.where(first < 0xE0, 0, third)
    return np.delete(at, doubtful[np.isin(codes, _WIDE_SPACES)])


def encoded_slices(texts: pa.Array, encode: Callable[[list[str]], list[bytes]]) -> Iterator[tuple[int, list[bytes]]]:
    """Packed ids of each text of a string array (null: of the empty text), a
    bounded slice of texts at a time, with the index of the slice's first text."""
    at, held, chars = 0, [], 0
    for i, text in enumerate(texts):
        held.append(text.as_py() or "")
        chars += len(held[-1])
        if chars >= SLICE_CHARS:
            yield at, encode(held)
            at, held, chars = i + 1, [], 0
    if held:
        yield at, encode(held)


def id_lists(packed: list[bytes]) -> pa.ListArray:
    """Packed ids as a list array of 32-bit integers."""
    offsets = np.concatenate([[0], np.cumsum([len(ids) // 4 for ids in packed])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), np.int32)))
