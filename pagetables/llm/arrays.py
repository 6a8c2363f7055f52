"""Texts of an Arrow column as flat byte arrays, and hashes of their words, for work inside tasks.

Everything here is vectorised over a slice of about a megabyte of text, so a task's memory
does not grow with its partition.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words made of ASCII digits, letters and every character beyond ASCII.
ALNUM = np.zeros(256, bool)
ALNUM[48:58] = ALNUM[65:91] = ALNUM[97:123] = ALNUM[128:] = True

#: Bytes of words that end at ASCII white space only.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, 9, 10, 11, 12, 13]] = False

_U = np.uint64
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | _U(1)
_BYTE_STEP = 0x9E3779B97F4A7C15
_WORD_STEP = 0xD1342543DE82EF95
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


class Slice(NamedTuple):
    """Rows first..last-1 of a column: their bytes, and where each row starts (one more at the end)."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte spans of the words of a slice; row r has the words rows[r] to rows[r + 1] - 1."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a text column into slices of about ``size`` bytes; a longer text is a slice of its own."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield Slice(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def words(part: Slice, letters: np.ndarray) -> Words:
    """Maximal runs of bytes marked in ``letters``; no word crosses from one row to the next."""
    inside = letters[part.data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    at = part.offsets[:-1][part.offsets[:-1] < len(inside)]
    opens[at] = inside[at]
    at = part.offsets[1:][part.offsets[1:] > 0] - 1
    closes[at] = inside[at]
    starts = np.flatnonzero(opens)
    return Words(starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, part.offsets))


def _steps(step: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64, at least n of each."""
    have = _powers.get(step)
    if have is None or len(have[0]) < n:
        n = max(n, 1 << 16)
        up, down = np.full(n, step, np.uint64), np.full(n, pow(step, -1, 2**64), np.uint64)
        up[0] = down[0] = 1
        have = np.cumprod(up), np.cumprod(down)
        if n <= SLICE_BYTES + 1:  # tables for one very long text are not kept
            _powers[step] = have
    return have


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread each hash over all 64 bits."""
    h = (h ^ (h >> _U(32))) * _U(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> _U(29))) * _U(0xC4CEB9FE1A85EC53)
    return h ^ (h >> _U(32))


def _runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, step: int) -> np.ndarray:
    """Polynomial hash of values[start:end] for each span, from one running sum."""
    up, down = _steps(step, len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=total[1:])
    return mixed((total[ends] - total[starts]) * down[starts])


def word_hashes(data: np.ndarray, found: Words) -> np.ndarray:
    """A 64-bit hash for each word's bytes."""
    return _runs(_BYTE_VALUES[data], found.starts, found.ends, _BYTE_STEP)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash for each run of ``size`` consecutive words."""
    starts = np.arange(max(0, len(hashes) - size + 1))
    return _runs(hashes, starts, starts + size, _WORD_STEP)


def span_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash for each run of words from one place to another; equal to ``window_hashes`` for equal words."""
    return _runs(hashes, starts, ends, _WORD_STEP)


def lists(values: pa.Array, counts: np.ndarray) -> pa.Array:
    """A list column whose row r holds the next counts[r] values."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), values)
