"""Range asymmetric numeral system with a fixed frequency table, in numpy.

Symbol t of a block belongs to lane t mod LANES; the lanes are coded side by side and share one stream of
32-bit words. A checkpoint holds the lanes' states and the place in the stream at the start of every SEGMENT
symbols, so that the segments of a block can be decoded in any order and in parallel.

Layout of an encoded block, little-endian: u64 symbols, u32 segments, u32 CRC-32 of all that follows, then for each
segment u64 place in the stream and LANES u64 states, then the stream.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

LANES = 2048
SEGMENT = LANES * 128

_HEAD = struct.Struct("<QII")
_LEAST = np.uint64(1 << 31)
_WORD = np.uint64(32)


def scaled_frequencies(counts: np.ndarray, bits: int) -> np.ndarray:
    """Shares of 2**bits in proportion to `counts`, at least 1 for each symbol that occurs."""
    seen = counts > 0
    room = (1 << bits) - int(seen.sum())
    if room < 0:
        raise ValueError(f"2**{bits} has no room for {int(seen.sum())} symbols")
    shares = np.where(seen, 1 + np.floor(room * (counts / max(1, counts.sum()))).astype(np.int64), 0)
    if seen.any():
        shares[int(np.argmax(counts))] += (1 << bits) - int(shares.sum())
    return shares.astype(np.uint32)


class Coder:
    """Encodes and decodes blocks of symbols under one table of scaled frequencies."""

    def __init__(self, frequencies: np.ndarray):
        total = int(frequencies.sum(dtype=np.int64))
        self.bits = np.uint64(max(0, total - 1).bit_length())
        self.size = frequencies.astype(np.uint64)
        self.start = np.cumsum(self.size) - self.size
        self.symbol = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies)
        self.limit = self.size << (np.uint64(63) - self.bits)

    def encode(self, symbols: np.ndarray) -> bytes:
        states = np.full(LANES, _LEAST, dtype=np.uint64)
        words: list[np.ndarray] = []
        marks, written = [], 0
        for begin in reversed(range(0, len(symbols), LANES)):
            row = symbols[begin : begin + LANES]
            x, size = states[: len(row)], self.size[row]
            full = x >= self.limit[row]
            out = x[full]
            words.append(out.astype(np.uint32))
            written += len(out)
            x = np.where(full, x >> _WORD, x)
            over = x // size
            states[: len(row)] = (over << self.bits) + (x - over * size) + self.start[row]
            if begin % SEGMENT == 0:
                marks.append((written, states.copy()))
        body = b"".join(struct.pack("<Q", written - before) + state.tobytes() for before, state in reversed(marks))
        body += b"".join(w.tobytes() for w in reversed(words))
        return _HEAD.pack(len(symbols), len(marks), zlib.crc32(body)) + body

    def decode(self, block: bytes, segment: int | None = None) -> np.ndarray:
        """All symbols of a block, or only those of one segment. Raises ValueError if the block is damaged."""
        count, segments, crc = _HEAD.unpack_from(block)
        if zlib.crc32(memoryview(block)[_HEAD.size :]) != crc:
            raise ValueError("token block is damaged: its checksum doesn't match")
        if not count:
            return np.zeros(0, np.uint32)
        begin, end = (0, count) if segment is None else (segment * SEGMENT, min(count, (segment + 1) * SEGMENT))
        mark = _HEAD.size + (segment or 0) * (8 + 8 * LANES)
        at = struct.unpack_from("<Q", block, mark)[0]
        states = np.frombuffer(block, np.uint64, LANES, mark + 8).copy()
        stream = np.frombuffer(block, np.uint32, offset=_HEAD.size + segments * (8 + 8 * LANES))
        symbols = np.empty(end - begin, np.uint32)
        low = np.uint64((1 << int(self.bits)) - 1)
        for row in range(0, end - begin, LANES):
            x = states[: min(LANES, end - begin - row)]
            slot = x & low
            found = self.symbol[slot]
            symbols[row : row + len(x)] = found
            x = self.size[found] * (x >> self.bits) + slot - self.start[found]
            short = np.flatnonzero(x < _LEAST)
            x[short] = (x[short] << _WORD) | stream[at : at + len(short)]
            at += len(short)
            states[: len(x)] = x
        return symbols
