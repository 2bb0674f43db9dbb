"""Words of Arrow text columns as NumPy arrays: positions, hashes and runs of words.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Everything works on UTF-8 bytes, one block of rows at
a time, so a batch of long texts never needs more than a few arrays of one block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
ODD = np.uint64(0x9E3779B97F4A7C15)


def blocks(batches: Iterable[pa.RecordBatch], text: str = "text", most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with at most ``most`` bytes of text each, one row at least."""
    for batch in batches:
        total = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            until = int(np.searchsorted(total, (total[at - 1] if at else 0) + most, "right"))
            until = max(until, at + 1)
            yield batch.slice(at, until - at)
            at = until
    pa.default_memory_pool().release_unused()  # workers stay for later tasks


def text_bytes(column: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes end to end, eight zeros after them, and where each row begins and the last ends.

    Null rows are empty.  ``lower`` folds A-Z to a-z and nothing else.
    """
    column = pc.fill_null(column, "") if column.null_count else column
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(8, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    out = np.zeros(len(data) + 8, np.uint8)
    out[:-8] = data + (((data - np.uint8(65)) < 26).view(np.uint8) << 5) if lower else data
    return out, offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on each other."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes in each range; ``data`` has eight bytes to spare at its end."""
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    length = end - start
    out = mix((eight[np.minimum(start, len(eight) - 1)] & LOW_BYTES[np.minimum(length, 8)]) + length.astype(np.uint64) * ODD)
    left = np.flatnonzero(length > 8)
    at = start[left] + 8
    while len(left):
        rest = end[left] - at
        out[left] = mix(out[left] * ODD ^ (eight[at] & LOW_BYTES[np.minimum(rest, 8)]))
        more = rest > 8
        left, at = left[more], at[more] + 8
    return out


@dataclass
class Words:
    """Words of a text column: byte range and row of each, and each row's first word (with a last entry for the end)."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, lower: bool = False) -> Words:
        data, offsets = text_bytes(column, lower)
        text = data[: offsets[-1]]
        return cls.between(data, offsets, (text == 32) | ((text - np.uint8(9)) < 5))

    @classmethod
    def between(cls, data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray) -> Words:
        """The runs of bytes between ``gaps`` (a flag for each byte of the texts), cut where a row ends."""
        gap = np.ones(len(gaps) + 2, bool)
        gap[1:-1] = gaps
        border = np.flatnonzero(gap[1:] != gap[:-1])
        inner = offsets[1:-1]
        inner = np.unique(inner[~gap[inner] & ~gap[inner + 1]])
        if len(inner):
            border = np.sort(np.concatenate((border, inner, inner)), kind="stable")
        start, end = border[::2], border[1::2]
        first = np.searchsorted(start, offsets)
        return cls(data, offsets, start, end, np.repeat(np.arange(len(offsets) - 1), np.diff(first)), first)

    def __len__(self) -> int:
        return len(self.start)

    def hashes(self) -> np.ndarray:
        return hash_ranges(self.data, self.start, self.end)

    def counts(self) -> np.ndarray:
        """Words of each row."""
        return np.diff(self.first)


def runs(hashes: np.ndarray, row: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` words that lies in one row."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    out = hashes[:count].copy()
    for k in range(1, size):
        out *= ODD
        out += hashes[k : k + count]
    at = np.flatnonzero(row[:count] == row[size - 1 :])
    return at, mix(out[at])


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(counts[order], first)


def row_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of each row's values, where row i has values[first[i]:first[i + 1]]."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)))
    return total[first[1:]] - total[first[:-1]]
