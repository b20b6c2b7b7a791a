"""Words of whole Arrow batches as NumPy arrays: no Python object per word.

A word is a run of bytes other than space and the controls 0x09 to 0x0D. Hashes
are polynomial over 64-bit integers, so the hash of any stretch of bytes or
words comes from two entries of one running sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WORD = r"[^\x20\x09-\x0D]+"
# Bytes of text handled at once; bounds the working arrays of a task.
CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_CODES = np.random.default_rng(7).integers(1 << 62, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = x.astype(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i up to n."""
    have = _powers.get(base)
    if have is None or len(have[0]) <= n:
        size = max(n + 1, 1 << 16)
        both = []
        for b in (base, pow(base, -1, 1 << 64)):
            steps = np.full(size, b, np.uint64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        have = (both[0], both[1])
        if size <= 4 * CHUNK_BYTES:
            _powers[base] = have
    return have


class RunningHash:
    """Hashes of any stretches [start, end) of a sequence of 64-bit codes."""

    def __init__(self, codes: np.ndarray, base: int):
        up, self.down = _power(base, len(codes))
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * up[:len(codes)], out=self.sums[1:])

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.down[start]


@dataclass
class Words:
    """Words of consecutive texts: byte positions, owners, and where each text's words begin."""

    data: np.ndarray       # the texts' bytes, one after the other
    text_at: np.ndarray    # n_texts + 1 byte positions
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray       # index of the text that owns each word
    first: np.ndarray      # n_texts + 1 word positions

    def running(self, lower: bool = False) -> RunningHash:
        return RunningHash(_CODES[LOWER[self.data] if lower else self.data], _BYTE_BASE)

    def hashes(self, lower: bool = False) -> np.ndarray:
        return mix(self.running(lower).between(self.start, self.end))

    def windows(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words inside one text."""
        at = np.arange(max(0, len(hashes) - size + 1))
        at = at[self.text[at] == self.text[at + size - 1]] if len(at) else at
        return at, mix(RunningHash(hashes, _WORD_BASE).between(at, at + size))


def find_words(data: np.ndarray, text_at: np.ndarray) -> Words:
    inside = ~_SPACE[data]
    edge = np.empty(len(data) + 1, bool)
    edge[0], edge[-1] = (inside[0], inside[-1]) if len(data) else (False, False)
    edge[1:-1] = inside[1:] != inside[:-1]
    # A text's end also ends its last word.
    touching = text_at[(text_at > 0) & (text_at < len(data))]
    touching = touching[inside[touching] & inside[touching - 1]]
    marks = np.flatnonzero(edge)
    if len(touching):
        marks = np.sort(np.concatenate([marks, np.repeat(np.unique(touching), 2)]))
    start, end = marks[::2], marks[1::2]
    first = np.searchsorted(start, text_at)
    return Words(data, text_at, start, end, np.repeat(np.arange(len(text_at) - 1), np.diff(first)), first)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and text boundaries of a string column; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    at = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[at[0]:at[-1]], at - at[0]


def word_chunks(batch: pa.RecordBatch, name: str = "text",
                chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """Slices of a batch holding about ``chunk_bytes`` of text (one text at least) with their words."""
    data, at = text_buffer(batch.column(name))
    low = 0
    while low < len(at) - 1:
        high = max(low + 1, int(np.searchsorted(at, at[low] + chunk_bytes, "right")) - 1)
        yield batch.slice(low, high - low), find_words(data[at[low]:at[high]], at[low:high + 1] - at[low])
        low = high
