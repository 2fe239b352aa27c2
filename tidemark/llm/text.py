"""Words and lines of UTF-8 text as numpy arrays.

A whole Arrow column is handled at once: positions come from byte masks and hashes
from prefix sums, so no Python object is made for a word. Words are maximal runs of
bytes other than space and tab to carriage return; null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20  # texts are taken together up to this size; a longer one is taken alone

_INK = np.ones(256, bool)
_INK[[9, 10, 11, 12, 13, 32]] = False
_BYTE = np.random.default_rng(17).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# What each byte adds to a hash: as it is, and with A-Z as a-z.
EXACT = _BYTE
FOLDED = _BYTE.copy()
FOLDED[65:91] = _BYTE[97:123]
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over the whole word."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(32))


class Texts:
    """Some texts of a column, laid end to end.

    ``data`` holds their bytes, ``offsets`` where each begins (and the last ends),
    ``first`` the row number of the first one in the column.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first: int = 0):
        self.data, self.offsets, self.first = data, offsets, first

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs of bytes marked in ``inside``, cut at text borders."""
        n = len(self.data)
        border = np.zeros(n + 1, bool)
        border[self.offsets] = True
        before = np.zeros(n + 1, bool)
        before[1:] = inside
        after = np.zeros(n + 1, bool)
        after[:n] = inside
        starts = np.flatnonzero(after & (~before | border))
        ends = np.flatnonzero(before & (~after | border))
        return starts, ends

    def rows(self, starts: np.ndarray) -> np.ndarray:
        """Number of the text that holds each position."""
        return np.searchsorted(self.offsets, starts, side="right") - 1

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        return self.spans(_INK[self.data])

    def hashes(self, starts: np.ndarray, ends: np.ndarray, table: np.ndarray = EXACT) -> np.ndarray:
        """64-bit hashes of byte ranges under a table of what each byte adds."""
        n = len(self.data)
        powers, inverse = _powers(1 << max(20, int(n).bit_length()))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(table[self.data] * powers[:n], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def texts(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of a string column, in slices of about ``slice_bytes``."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right")) - 1)
        last = min(last, len(column))
        yield Texts(data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row], row)
        row = last


def windows(hashes: np.ndarray, rows: np.ndarray, n: int, whole: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` neighbouring words of a text, and the index of each run's first word.

    With ``whole``, a text of fewer than ``n`` words gives one run of all its words.
    """
    count = len(hashes)
    at = np.arange(count)
    end = np.searchsorted(rows, rows, side="right")
    keep = at + n <= end
    if whole:
        first = np.ones(count, bool)
        first[1:] = rows[1:] != rows[:-1]
        keep |= first
    at, end = at[keep], end[keep]
    out = np.zeros(len(at), np.uint64)
    for k in range(n):
        there = at + k < end
        term = hashes[np.minimum(at + k, max(count - 1, 0))] * np.uint64(pow(_BASE, 2 * k + 3, 1 << 64))
        out += np.where(there, term, np.uint64(0)) if whole else term
    return mix(out), at
