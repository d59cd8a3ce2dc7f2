"""Byte-level BPE encoding and decoding from a table of merge ranks.

The merges are driven by a queue over ranks: a hierarchy of bitmaps marks the
ranks that have candidates, find-first-set gives the lowest, and its bucket
holds positions in a linked list of tokens, taken leftmost first. Entries whose
tokens have changed since are skipped. n bytes take about n log n steps, so
very long pre-tokens are no problem, and many short ones share one queue.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from revstream.llm.token_units import MOST_UNITS, Memory, encoded_slices, id_lists

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_BITS = 8  # 256 children a node, three levels: room for 16 million ranks


class RankQueue:
    """Positions by rank; ``lowest`` finds the lowest rank that has any."""

    def __init__(self) -> None:
        self.top = 0
        self.middle: dict[int, int] = {}
        self.leaves: dict[int, int] = {}
        self.buckets: dict[int, list[int]] = {}

    def fill(self, rank: int, positions: list[int]) -> None:
        """Give a rank without a bucket one of these positions."""
        self.buckets[rank] = positions
        leaf, node = rank >> _BITS, rank >> 2 * _BITS
        self.leaves[leaf] = self.leaves.get(leaf, 0) | 1 << (rank & 255)
        self.middle[node] = self.middle.get(node, 0) | 1 << (leaf & 255)
        self.top |= 1 << node

    def lowest(self) -> int | None:
        if not self.top:
            return None
        node = _first(self.top)
        leaf = node << _BITS | _first(self.middle[node])
        return leaf << _BITS | _first(self.leaves[leaf])

    def take(self, rank: int) -> list[int]:
        """Remove a rank's bucket; its positions, leftmost first."""
        leaf, node = rank >> _BITS, rank >> 2 * _BITS
        self.leaves[leaf] ^= 1 << (rank & 255)
        if not self.leaves[leaf]:
            self.middle[node] ^= 1 << (leaf & 255)
            if not self.middle[node]:
                self.top ^= 1 << node
        positions = self.buckets.pop(rank)
        positions.sort()
        return positions


def _first(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


class Vocabulary:
    """Ranks by token, and those of one and two bytes as arrays."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.single, self.double = np.full(1 << 8, -1), np.full(1 << 16, -1)
        for token, rank in ranks.items():
            if len(token) < 3:
                (self.single if len(token) == 1 else self.double)[int.from_bytes(token)] = rank


def merge_ranks(pieces: list[bytes], vocabulary: Vocabulary) -> list[bytes]:
    """Ids of each pre-token, packed as 32-bit integers: always merge its adjacent pair of lowest rank, the leftmost first."""
    data, rank_of, queue = b"".join(pieces), vocabulary.ranks.get, RankQueue()
    n, buckets = len(data), queue.buckets
    starts = np.cumsum([0, *map(len, pieces)])
    edge = bytearray(n + 1)  # marks where a pre-token starts, and the end
    np.frombuffer(edge, np.uint8)[starts] = 1
    values = np.frombuffer(data, np.uint8).astype(np.int64)
    token = vocabulary.single[values].tolist()  # id of the token that starts here; -1 inside a token
    end = list(range(1, n + 1))  # where that token ends
    before = list(range(-1, n - 1))  # where the token in front starts
    # Rank of the token merged with the next; -1 if it can't be.
    pairs = np.append(vocabulary.double[values[:-1] << 8 | values[1:]], -1)[:n]
    pairs[starts[1:] - 1] = -1
    order = np.argsort(pairs, kind="stable")
    order = order[np.searchsorted(pairs[order], 0):]
    cuts = np.flatnonzero(np.diff(pairs[order], prepend=-1)).tolist()
    for a, b in zip(cuts, [*cuts[1:], len(order)]):
        queue.fill(int(pairs[order[a]]), order[a:b].tolist())
    pair = pairs.tolist()
    while (rank := queue.lowest()) is not None:
        # A merge makes longer tokens only, so none of its new pairs has this rank again.
        positions, lower = queue.take(rank), False
        for done, i in enumerate(positions, 1):
            if pair[i] != rank:
                continue  # stale
            middle = end[i]
            stop = end[i] = end[middle]
            token[i] = rank
            token[middle] = pair[i] = pair[middle] = -1
            if not edge[stop]:
                before[stop] = i
                if (found := rank_of(data[i:end[stop]])) is not None:
                    pair[i] = found
                    if found in buckets:
                        buckets[found].append(i)
                    else:
                        queue.fill(found, [i])
                        lower |= found < rank
            if not edge[i]:
                front = before[i]
                if (found := rank_of(data[front:stop])) is None:
                    pair[front] = -1
                else:
                    pair[front] = found
                    if found in buckets:
                        buckets[found].append(front)
                    else:
                        queue.fill(found, [front])
                        lower |= found < rank
            if lower:
                if done < len(positions):
                    queue.fill(rank, positions[done:])
                break
    ids = np.array(token, np.int32)
    packed, bounds = ids[ids >= 0].tobytes(), (4 * np.append(0, np.cumsum(ids >= 0))[starts]).tolist()
    return [packed[a:b] for a, b in zip(bounds, bounds[1:])]


def read_ranks(path: str) -> str:
    """The text of a rank file: one base64 token and its rank a line."""
    with open(path, encoding="ascii") as file:
        return file.read()


@lru_cache(maxsize=2)
def _vocabulary(rank_file: str) -> Vocabulary:
    return Vocabulary({base64.b64decode(token): int(rank) for token, rank in map(str.split, rank_file.splitlines())})


@lru_cache(maxsize=2)
def _encoder(rank_file: str, pattern: str) -> Callable[[list[str]], list[bytes]]:
    vocabulary, find = _vocabulary(rank_file), regex.compile(pattern).findall
    known = Memory(2 * MOST_UNITS)

    def encode(texts: list[str]) -> list[bytes]:
        split = [find(text) for text in texts]
        known.make_room()
        missing = known.unknown(set().union(*split))
        coded = [piece.encode() for piece in missing]
        whole = [vocabulary.ranks.get(piece) for piece in coded]
        merged = iter(merge_ranks([piece for piece, rank in zip(coded, whole) if rank is None], vocabulary))
        known.update(zip(missing, (next(merged) if rank is None else array("i", (rank,)).tobytes() for rank in whole)))
        ids = [b"".join(map(known.__getitem__, pieces)) for pieces in split]
        known.forget_long(missing)
        return ids

    return encode


def encode_text(text: str | Column, rank_file: str) -> Column:
    """Token ids (array<int>) of a text column, without special tokens.

    ``rank_file`` is the content of a rank file that splits by
    ``SPLIT_PATTERN`` (see ``read_ranks``); it travels with the query, so
    executors need no copy. Null and empty texts give an empty array.
    """

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode_slice = _encoder(rank_file, SPLIT_PATTERN)
        for texts in batches:
            parts = [id_lists(packed) for _, packed in encoded_slices(texts, encode_slice)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    encode.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(encode, "array<int>")(text)


def encode_checked(text: str | Column, rank_file: str) -> Column:
    """Token ids of a text column and whether they decode to its exact text:
    struct<ids: array<int>, intact: boolean>. One pass in one set of workers;
    otherwise as ``encode_text``."""

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode_slice, token = _encoder(rank_file, SPLIT_PATTERN), _tokens(rank_file)
        for texts in batches:
            ids, intact = [pa.array([], pa.list_(pa.int32()))], []
            for first, packed in encoded_slices(texts, encode_slice):
                ids.append(id_lists(packed))
                intact += [b"".join(map(token, np.frombuffer(found, np.int32).tolist())) == (texts[first + i].as_py() or "").encode()
                           for i, found in enumerate(packed)]
            yield pa.StructArray.from_arrays([pa.concat_arrays(ids), pa.array(intact, pa.bool_())], ["ids", "intact"])

    encode.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(encode, "ids array<int>, intact boolean")(text)


@lru_cache(maxsize=2)
def _tokens(rank_file: str) -> Callable[[int], bytes]:
    """A lookup of the bytes of an id."""
    return {rank: piece for piece, rank in _vocabulary(rank_file).ranks.items()}.__getitem__


def decode_ids(ids: str | Column, rank_file: str) -> Column:
    """The bytes (binary) that a column of token ids stands for; null gives
    null. An id outside the vocabulary, or null, fails the query."""

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token = _tokens(rank_file)
        for lists in batches:
            yield pa.array([None if row is None else b"".join(map(token, row)) for row in _rows(lists)], pa.binary())

    decode.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(decode, "binary")(ids)


def _rows(lists: pa.ListArray) -> Iterator[list[int] | None]:
    for row in lists:
        yield None if not row.is_valid else row.values.to_pylist() if row.values.null_count else row.values.to_numpy().tolist()
