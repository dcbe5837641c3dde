"""Word tables over Arrow text columns: numpy arrays in place of a Python loop over words.

A word is a run of bytes other than space and ``\\t \\n \\v \\f \\r``.  These are
single bytes in UTF-8, so words can be found in the column's buffer without
decoding it.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20

IS_WORD_BYTE = np.ones(256, bool)
IS_WORD_BYTE[[0x20, *range(0x09, 0x0E)]] = False
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[ord("A"):ord("Z") + 1] += 32

_LANE_MASK = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)
_M1, _M2, _M3 = (np.uint64(x) for x in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53, 0x9E3779B97F4A7C15))
_SHIFT = np.uint64(32)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A text column's bytes, and where each row starts (one more entry than rows)."""
    if pa.types.is_large_string(column.type) or column.null_count:
        column = column.cast(pa.string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about ``BLOCK_BYTES`` of text, so that work arrays stay small.

    A longer single text makes a slice of its own; texts are never cut.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(column)
        sizes = np.diff(np.frombuffer(texts.cast(pa.large_string()).buffers()[1], np.int64)[: len(texts) + 1])
        block = (np.cumsum(sizes) - 1) // BLOCK_BYTES
        edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            yield batch.slice(start, end - start)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one-to-one)."""
    h = (h ^ (h >> _SHIFT)) * _M1
    h = (h ^ (h >> _SHIFT)) * _M2
    return h ^ (h >> _SHIFT)


def hash_spans(raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, eight bytes at a time."""
    padded = np.concatenate([raw, np.zeros(8, np.uint8)])
    lanes = np.ndarray((len(raw) + 1,), "<u8", padded, strides=(1,))
    length = end - start
    h = mix((lanes[start] & _LANE_MASK[np.minimum(length, 8)]) + length.astype(np.uint64) * _M3)
    active, at = np.flatnonzero(length > 8), 8
    while len(active):
        left = length[active] - at
        lane = lanes[start[active] + at] & _LANE_MASK[np.minimum(left, 8)]
        h[active] = mix((h[active] + _M3) ^ lane * _M2)
        active, at = active[left > 8], at + 8
    return h


def find_runs(member: np.ndarray, row_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of true bytes; runs stop at the ends of rows."""
    if not len(member):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    cuts = row_starts[(row_starts > 0) & (row_starts < len(member))]
    first, last = member.copy(), member.copy()
    first[1:] &= ~member[:-1]
    first[cuts] = member[cuts]
    last[:-1] &= ~member[1:]
    last[cuts - 1] = member[cuts - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


class WordTable:
    """The words of a block of texts.

    ``start`` and ``end`` are byte positions in ``raw``; the words of row ``i``
    are numbers ``first[i]`` to ``first[i + 1]``.
    """

    def __init__(self, column: pa.Array, lower: bool = False):
        self.raw, self.offsets = text_buffer(column)
        if lower:
            self.raw = LOWER_ASCII[self.raw]
        self.start, self.end = find_runs(IS_WORD_BYTE[self.raw], self.offsets)
        self.first = np.searchsorted(self.start, self.offsets)
        self.count = np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word."""
        return hash_spans(self.raw, self.start, self.end)

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.count)), self.count)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each position on; the last ``size - 1`` positions have none."""
    n = max(0, len(words) - size + 1)
    h = words[:n].copy()
    for k in range(1, size):
        h = mix(h * _M3 + words[k:n + k])
    return h


def sum_by_row(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive entries of ``first``."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[first[1:]] - total[first[:-1]]
