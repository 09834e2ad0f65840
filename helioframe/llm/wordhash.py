"""Word hashes of whole Arrow string columns, computed with NumPy and no loop over words.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. All arithmetic is modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

U = np.uint64
SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = 2**64 - 1

IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(SPACES)] = True
_CODES = np.random.default_rng(20240607).integers(0, 2**64, 256, dtype=U)
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    out = np.full(n, base & _MASK, U)
    out[:1] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of an odd base and of its inverse, grown as longer inputs come."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 2**64)
        self.forget()

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > self.n:
            self.n = max(n, min(1 << 20, 1 << (n - 1).bit_length()))
            self.up, self.down = powers(self.base, self.n), powers(self.inverse, self.n)
        return self.up[:n], self.down[:n]

    def forget(self) -> None:
        self.up = self.down = np.zeros(0, U)
        self.n = 0


_BYTE_POWERS = _Powers(_BASE)
_WORD_POWERS = (_Powers(0xD1342543DE82EF95), _Powers(0xAF251AF3B0F025B5))


def forget_powers() -> None:
    """Free the tables of powers, up to 50 MB; they are made again in some milliseconds."""
    for table in (_BYTE_POWERS, *_WORD_POWERS):
        table.forget()


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over all output bits."""
    x = x ^ (x >> U(33))
    x *= U(0xFF51AFD7ED558CCD)
    x ^= x >> U(33)
    x *= U(0xC4CEB9FE1A85EC53)
    x ^= x >> U(33)
    return x


@dataclass
class Words:
    """Words of several texts in order: text ``d`` has words ``first[d]`` to ``first[d + 1]``."""

    data: np.ndarray  # bytes of all texts
    offsets: np.ndarray  # where each text begins in data, and the end
    start: np.ndarray  # of each word in data
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """For each word the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets of a string column; a null is an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Hash of the bytes of each span ``start`` to ``end``."""
    up, down = _BYTE_POWERS.upto(len(data) + 1)
    total = np.zeros(len(data) + 1, U)
    np.cumsum((_FOLDED if fold_case else _CODES)[data] * up[:-1], out=total[1:])
    return mix((total[end] - total[start]) * down[start])


def words_of(column: pa.Array, fold_case: bool = False) -> Words:
    """All words of a string column; ``fold_case`` makes A-Z equal to a-z."""
    data, offsets = text_bytes(column)
    inside = ~IS_SPACE[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    before[offsets] = False
    start = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    after[offsets] = False
    end = np.flatnonzero(inside & ~after[1:]) + 1
    hashes = hash_spans(data, start, end, fold_case)
    return Words(data, offsets, start, end, hashes, np.searchsorted(start, offsets))


def ngrams(hashes: np.ndarray, n: int, which: int = 0) -> np.ndarray:
    """Hash of every run of ``n`` neighbouring words, by a rolling polynomial; ``which`` picks one of two bases."""
    if len(hashes) < n:
        return np.zeros(0, U)
    up, down = _WORD_POWERS[which].upto(len(hashes) + 1)
    total = np.zeros(len(hashes) + 1, U)
    np.cumsum(hashes * up[:-1], out=total[1:])
    return mix((total[n:] - total[:-n]) * down[: len(hashes) + 1 - n])


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch with about ``max_bytes`` of text each, so that work arrays stay small; one text is never cut."""
    size = text_bytes(batch.column(column))[1]
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(size, size[at] + max_bytes, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def list_column(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list column from flat values and the bounds of each row."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, kind))


def binary_column(rows: np.ndarray) -> pa.Array:
    """A binary column that holds the bytes of each row of a matrix."""
    raw = np.ascontiguousarray(rows)
    width = raw.shape[1] * raw.itemsize
    offsets = np.arange(len(raw) + 1, dtype=np.int32) * np.int32(width)
    return pa.Array.from_buffers(pa.binary(), len(raw), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(raw.tobytes())])
