"""Simple-8b: unsigned integers packed into 64-bit words.

The top four bits of a word say how many values it holds and how wide they are.  A value
of more than 60 bits takes two words: an escape with its upper bits, then a word with the
lower 60.  Packing and unpacking work on whole arrays.
"""

from __future__ import annotations

import numpy as np

#: Values in a word, and bits for each, by selector; selector 15 is the escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
ESCAPE = 15
_U = np.uint64
_LIMITS = _U(1) << WIDTHS.astype(np.uint64)
_NARROWEST = np.searchsorted(_LIMITS, np.arange(1 << 17, dtype=np.uint64), "right").astype(np.uint8)


def pack(values: np.ndarray) -> np.ndarray:
    """The words for an array of unsigned integers; the last word may hold zeros beyond the end."""
    values = values.astype(np.uint64)
    n = len(values)
    if not n:
        return np.zeros(0, np.uint64)
    high = values >> _U(60)
    padded = np.concatenate([values & _U(2**60 - 1), np.zeros(COUNTS[0], np.uint64)])
    # The narrowest selector that each value fits, then for each start the widest of the next values.
    fits = _NARROWEST[np.minimum(padded, len(_NARROWEST) - 1).view(np.int64)]
    large = np.flatnonzero(padded >= len(_NARROWEST))
    fits[large] = np.searchsorted(_LIMITS, padded[large], "right")
    fits[np.flatnonzero(high)] = len(COUNTS) - 1
    runs = {1: fits}
    for size in (2, 4, 8, 16, 32):
        half = runs[size // 2]
        runs[size] = half.copy()
        np.maximum(half[:-size // 2], half[size // 2:], out=runs[size][:-size // 2])
    choice = np.full(n, len(COUNTS) - 1, np.uint8)
    for selector in range(len(COUNTS) - 2, -1, -1):
        count = int(COUNTS[selector])
        size = 1 << (count.bit_length() - 1)
        widest = np.maximum(runs[size][:n], runs[size][count - size:count - size + n])
        np.copyto(choice, np.uint8(selector), where=widest <= selector)
    held = COUNTS.tolist()
    selectors, starts, at = choice.tobytes(), [], 0
    while at < n:
        starts.append(at)
        at += held[selectors[at]]
    starts = np.array(starts)
    chosen = choice[starts]
    counts = COUNTS[chosen]
    place = np.arange(starts[-1] + counts[-1]) - np.repeat(starts, counts)
    shifted = padded[:len(place)] << (place * np.repeat(WIDTHS[chosen], counts)).view(np.uint64)
    words = np.bitwise_or.reduceat(shifted, starts) | ((chosen.astype(np.uint64) + _U(1)) << _U(60))
    if high.any():
        wide = np.flatnonzero(high[starts])
        words = np.insert(words, wide, (_U(ESCAPE) << _U(60)) | high[starts[wide]])
    return words


def unpack(words: np.ndarray, n: int) -> np.ndarray:
    """The n values that ``pack`` was given."""
    selector = (words >> _U(60)).astype(np.int64) - 1
    counts = np.append(COUNTS, 0)[selector]
    starts = np.cumsum(counts) - counts
    out = np.zeros(int(counts.sum()), np.uint64)
    for s in np.unique(selector[selector < len(COUNTS)]):
        own = np.flatnonzero(selector == s)
        for i in range(COUNTS[s]):
            out[starts[own] + i] = (words[own] >> _U(i * WIDTHS[s])) & _U((1 << int(WIDTHS[s])) - 1)
    wide = np.flatnonzero(selector == ESCAPE - 1)
    out[starts[wide]] |= words[wide] << _U(60)
    return out[:n]
