"""Which charset a page was written in, told by its bytes alone.

Chinese text in GBK and in UTF-8 follows different byte pairs.  Some pairs can't stand in
UTF-8 at all, so bodies with enough text are clear cases.  Those teach two tables of pair
frequencies, and the tables then judge every body, short, cut off or damaged ones too.  The
declared charset is never looked at, so it may be missing or wrong.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Executors need no installed copy of the package (as in the markup step).
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CODES = 129  # any ASCII byte or the start of a body, and the 128 bytes beyond ASCII
_PAIRS = _CODES * _CODES
_SLICE_BYTES = 4 << 20


def _impossible_pairs() -> np.ndarray:
    """Pairs that no UTF-8 text holds: a continuation byte after ASCII, or a first byte without one after it."""
    byte = np.arange(_CODES) + 127
    continues = (byte >= 0x80) & (byte < 0xC0)
    begins = byte >= 0xC0
    out = begins[:, None] & ~continues[None, :]
    out[0] = continues
    return out.ravel()


def _pairs(bodies: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For slices of rows: first row, last row, and the row and number of each pair with a byte beyond ASCII."""
    bodies = bodies.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = bodies.buffers()
    offsets = np.frombuffer(offsets, np.int64)[bodies.offset:bodies.offset + len(bodies) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(bodies):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _SLICE_BYTES, "right")) - 1)
        own, starts = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        code = np.where(own < 128, 0, own.astype(np.int32) - 127)
        before = np.concatenate([[0], code[:-1]])[:len(code)]
        before[starts[:-1][starts[:-1] < len(code)]] = 0
        pair = before * _CODES + code
        at = np.flatnonzero(pair)
        yield first, last, np.searchsorted(starts, at, "right") - 1, pair[at]
        first = last


def _clear_cases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the pairs in bodies that are plainly GBK, and in those plainly UTF-8."""
    impossible, counts = _impossible_pairs(), np.zeros((2, _PAIRS), np.int64)
    for batch in batches:
        for first, last, row, pair in _pairs(batch.column(0)):
            n = np.bincount(row, minlength=last - first)
            wrong = np.bincount(row, impossible[pair], minlength=last - first)
            for gbk, rows in enumerate(((n >= 30) & (wrong * 50 <= n), (wrong >= 5) & (wrong * 10 >= n))):
                counts[gbk] += np.bincount(pair[rows[row]], minlength=_PAIRS)
    gbk, pair = np.nonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(gbk, pa.int32()), pa.array(pair, pa.int32()), pa.array(counts[gbk, pair])], ["gbk", "pair", "n"])


def learn_charsets(captures: DataFrame) -> np.ndarray:
    """How much more likely each byte pair is in GBK than in UTF-8, as logarithms, from all bodies."""
    seen = captures.select("body").where("body is not null").mapInArrow(_clear_cases, "gbk int, pair int, n bigint")
    counts = np.full((2, _PAIRS), 0.5)  # a pair never seen is half a sighting
    for gbk, pair, n in seen.groupBy("gbk", "pair").agg(F.sum("n")).toArrow().to_pandas().to_numpy():  # 33,282 rows at most
        counts[gbk, pair] += n
    share = np.log(counts / counts.sum(axis=1, keepdims=True))
    return (share[1] - share[0]).astype(np.float32)


def recover_charsets(captures: DataFrame, into: str = "charset") -> DataFrame:
    """``captures`` with the charset each body was written in, 'GBK' or 'UTF-8', in the column ``into``.

    Bodies of ASCII characters only, empty and missing ones get 'UTF-8'.
    """
    weights = captures.sparkSession.sparkContext.broadcast(learn_charsets(captures))

    @F.arrow_udf("string")
    def written_in(bodies: pa.Array) -> pa.Array:
        gbk = [np.bincount(row, weights.value[pair], minlength=last - first) > 0 for first, last, row, pair in _pairs(bodies)]
        return pa.array(np.where(np.concatenate(gbk) if gbk else np.zeros(0, bool), "GBK", "UTF-8"), pa.string())

    return captures.withColumn(into, written_in("body"))
