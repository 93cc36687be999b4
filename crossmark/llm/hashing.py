"""Vectorised word hashes over Arrow string columns.

The functions work on the raw UTF-8 bytes of a whole batch, so no Python object
is made per word. A hash is a function of the word's bytes alone: equal on every
executor and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: ASCII white space: space, and the control characters 0x09 to 0x0D.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BLOCK = 1 << 20


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the byte offset of each row; null rows are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def small_batches(batch: pa.RecordBatch, column: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose ``column`` holds about ``most_bytes`` bytes, one row at least."""
    _, at = utf8(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(at, at[first] + most_bytes, side="right")) - 1
        last = min(max(last, first + 1), batch.num_rows)
        yield batch.slice(first, last - first)
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def byte_table(separators: bytes, lower: bool = True) -> np.ndarray:
    """Byte values for :func:`word_hashes`: 0 for separators, A-Z as a-z if ``lower``."""
    table = np.arange(256, dtype=np.uint8)
    table[0] = 0xFF  # U+0000 can be part of a word; no UTF-8 text has this byte
    if lower:
        table[65:91] += 32
    table[list(separators)] = 0
    return table


WORDS = byte_table(WHITE_SPACE)


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
            cls.up, cls.down = (
                np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, x, np.uint64)])) for x in (_BASE, inverse)
            )
        return cls.up, cls.down


def word_hashes(raw: np.ndarray, at: np.ndarray, table: np.ndarray = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a batch in text order, and each row's first word index.

    A word is a longest run of bytes that ``table`` does not map to 0, within one
    row. The second array has one more entry than rows, so row ``i`` owns the
    hashes ``first[i]:first[i + 1]``.
    """
    value = table[raw]
    inside = value != 0
    fresh = np.zeros(len(raw) + 1, bool)
    fresh[at] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | fresh[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | fresh[1:-1]
    start, stop = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    out = np.empty(len(start), np.uint64)
    w = 0
    while w < len(start):  # blocks that end with a word bound the arrays of 64-bit values
        v = max(int(np.searchsorted(stop, start[w] + _BLOCK, side="right")), w + 1)
        lo, hi = int(start[w]), int(stop[v - 1])
        up, down = _Powers.get(hi - lo + 1)
        total = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(value[lo:hi].astype(np.uint64) * up[: hi - lo], out=total[1:])
        a, b = start[w:v] - lo, stop[w:v] - lo
        out[w:v] = mix((total[b] - total[a]) * down[a])
        w = v
    return out, np.searchsorted(start, at).astype(np.int64)


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> list[np.ndarray]:
    """Each row's sorted distinct hashes of ``size`` neighbouring words.

    A row with fewer words gives its whole word sequence as one shingle; a row
    without words gives an empty set.
    """
    a = np.uint64(0xA0761D6478BD642F)
    chained = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for k in range(size):
        chained = chained * a + words[k : k + len(chained)]
    chained = mix(chained)
    out = []
    for lo, hi in zip(first[:-1].tolist(), first[1:].tolist()):
        if hi - lo >= size:
            out.append(np.unique(chained[lo : hi - size + 1]))
        elif hi > lo:
            value = np.uint64(hi - lo)
            with np.errstate(over="ignore"):
                for w in words[lo:hi]:
                    value = value * a + w
            out.append(mix(np.array([value], np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
