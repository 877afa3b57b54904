"""Vectorised word and shingle hashes over Arrow text columns, for code that runs inside tasks.

Texts are cut into words on ASCII separator bytes and A-Z are lower-cased; every other byte counts
as it is. A word's hash is 64 bits wide and the same in every task, run and batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

U64 = np.uint64
_ODD = U64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Bytes that belong to words: all but ASCII blanks, or letters, digits and non-ASCII bytes only.
NOT_BLANK = np.ones(256, dtype=bool)
NOT_BLANK[[32, 9, 10, 11, 12, 13]] = False
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


class Words(NamedTuple):
    """Hashed words of texts `first` up to `last` of a batch; text i has words[offsets[i]:offsets[i + 1]]."""

    first: int
    last: int
    words: np.ndarray
    offsets: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (the splitmix64 finaliser)."""
    values = (values ^ (values >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> U64(27))) * U64(0x94D049BB133111EB)
    return values ^ (values >> U64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=U64) * _ODD)


def powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, U64(base), dtype=U64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets of a text column; a null text has no bytes."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8), offsets


def hashed_words(column: pa.Array, in_word: np.ndarray = NOT_BLANK) -> Iterator[Words]:
    """Hash the words of a text column, about SLICE_BYTES of text at a time so that memory stays bounded."""
    if not len(column):
        return
    data, ends = text_bytes(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + SLICE_BYTES, side="right")) - 1)
        words, offsets = _hash_slice(data[ends[first] : ends[last]], ends[first : last + 1] - ends[first], in_word)
        yield Words(first, last, words, offsets)
        first = last


def _hash_slice(data: np.ndarray, ends: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(data):
        return np.zeros(0, U64), np.zeros(len(ends), np.int64)
    inside = in_word[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    texts = ends[:-1][ends[:-1] < len(data)]
    opens[texts] = inside[texts]
    starts = np.flatnonzero(opens)
    if not len(starts):
        return np.zeros(0, U64), np.zeros(len(ends), np.int64)
    letters = np.flatnonzero(inside)
    first_letter = np.searchsorted(letters, starts)
    lengths = np.diff(np.append(first_letter, len(letters)))
    position = np.arange(len(letters)) - np.repeat(first_letter, lengths)
    values = _BYTE_VALUES[_LOWER[data[letters]]] * powers(0xD6E8FEB86659FD93, int(lengths.max()))[position]
    return mix(np.add.reduceat(values, first_letter) + lengths.astype(U64)), np.searchsorted(starts, ends)


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the `size` words from each position on; the last size - 1 positions are left out."""
    count = max(0, len(words) - size + 1)
    total = np.full(count, mix(np.array([size], dtype=U64))[0], dtype=U64)
    for i, factor in enumerate(powers(0xA24BAED4963EE407, size + 1)[1:]):
        total += words[i : i + count] * factor
    return mix(total)


def shingles(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes with their text's number; a text with fewer words than `size` is one shingle."""
    counts = np.diff(offsets)
    every = windows(words, size)
    text = np.repeat(np.arange(len(counts)), counts)
    position = np.arange(len(words)) - offsets[text]
    whole = position + size <= counts[text]
    keep = np.flatnonzero(whole)
    hashes, owners = every[keep], text[keep]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        own = np.array([windows(words[offsets[i] : offsets[i + 1]], int(counts[i]))[0] for i in short], dtype=U64)
        hashes, owners = np.concatenate([hashes, own]), np.concatenate([owners, short])
    return hashes, owners


def distinct_sets(hashes: np.ndarray, owners: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashes in ascending order, and the texts' offsets into them."""
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return hashes[new], np.searchsorted(owners[new], np.arange(texts + 1))


def lookup(known: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each value in the sorted `known`, and whether it is there. Most aren't, and a small table of hash bits tells."""
    if not len(known):
        return np.zeros(len(values), np.int64), np.zeros(len(values), dtype=bool)
    bits = min(22, max(10, (8 * len(known)).bit_length()))
    maybe = np.zeros(1 << bits, dtype=bool)
    maybe[known >> U64(64 - bits)] = True
    some = np.flatnonzero(maybe[values >> U64(64 - bits)])
    at = np.zeros(len(values), np.int64)
    there = np.zeros(len(values), dtype=bool)
    at[some] = np.minimum(np.searchsorted(known, values[some]), len(known) - 1)
    there[some] = known[at[some]] == values[some]
    return at, there
