"""Finding and removing benchmark passages in training texts.

The test items' word n-grams go to every task as a hash set.  Each text is scanned once:
the hash of every window of words is looked up in the set, and a hit counts only when the
words themselves are equal.  Items are sent in blocks of limited size, so a large
benchmark makes more passes over the words, not larger tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetables.llm import arrays, ranges
from pagetables.llm.columns import unused

WINDOW_WORDS = 10
BLOCK_BYTES = 64 << 20
_FILTER_BITS = 20


class TestWindows:
    """The windows of some test items: their words, and sorted hashes by window length."""

    def __init__(self, items: list[tuple[str | None, str]], size: int):
        self.items: dict[bytes, set[str]] = defaultdict(set)
        hashes = defaultdict(list)
        column = pa.array([text for _, text in items], pa.string())
        for part in arrays.slices(column):
            data = arrays.LOWER[part.data]
            found = arrays.words(part, arrays.ALNUM)
            h = arrays.word_hashes(data, found)
            for row in range(part.last - part.first):
                a, b = found.rows[row], found.rows[row + 1]
                n = min(size, b - a)
                if not n:
                    continue
                hashes[int(n)].append(arrays.window_hashes(h[a:b], n))
                for i in range(a, b - n + 1):
                    self.items[window_text(data, found, i, n)].add(items[part.first + row][0])
        self.hashes = {n: np.unique(np.concatenate(h)) for n, h in hashes.items()}
        self.filters = {}
        for n, h in self.hashes.items():
            self.filters[n] = np.zeros(1 << _FILTER_BITS, bool)
            self.filters[n][h >> np.uint64(64 - _FILTER_BITS)] = True


def window_text(data: np.ndarray, found: arrays.Words, first: int, n: int) -> bytes:
    return b" ".join(data[s:e].tobytes() for s, e in zip(found.starts[first:first + n], found.ends[first:first + n]))


def _scan(texts: pa.Array, tests: TestWindows) -> pa.Array:
    """For each text: its number of words, the hit word ranges (merged) and the items found."""
    n_words, spans, n_spans, items, n_items = [], [], [], [], []
    for part in arrays.slices(texts):
        data = arrays.LOWER[part.data]
        found = arrays.words(part, arrays.ALNUM)
        h = arrays.word_hashes(data, found)
        hits: dict[int, list[tuple[int, int]]] = defaultdict(list)
        named: dict[int, set[str]] = defaultdict(set)
        for n, known in tests.hashes.items():
            windows = arrays.window_hashes(h, n)
            at = np.flatnonzero(tests.filters[n][windows >> np.uint64(64 - _FILTER_BITS)])
            at = at[known[np.minimum(np.searchsorted(known, windows[at]), len(known) - 1)] == windows[at]]
            rows = np.searchsorted(found.rows, at, "right") - 1
            for i, row in zip(at.tolist(), rows.tolist()):
                if i + n <= found.rows[row + 1] and (which := tests.items.get(window_text(data, found, i, n))):
                    hits[row].append((i - int(found.rows[row]), i + n - int(found.rows[row])))
                    named[row] |= which
        n_words.append(np.diff(found.rows))
        for row in range(part.last - part.first):
            merged: list[list[int]] = []
            for a, b in sorted(hits.get(row, ())):
                if merged and a <= merged[-1][1]:
                    merged[-1][1] = max(b, merged[-1][1])
                else:
                    merged.append([a, b])
            ids = sorted(x for x in named.get(row, ()) if x is not None)
            spans += merged
            items += ids
            n_spans.append(len(merged))
            n_items.append(len(ids))
    ends = np.array(spans, np.int64).reshape(-1, 2)
    hits_at = pa.StructArray.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["first", "past"])
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate(n_words) if n_words else [], pa.int64()), arrays.lists(hits_at, n_spans),
         arrays.lists(pa.array(items, pa.string()), n_items)], ["n_words", "hits", "items"])


def _scanner(tests):
    @F.arrow_udf("struct<n_words: bigint, hits: array<struct<first: bigint, past: bigint>>, items: array<string>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield _scan(texts, tests.value)

    return scan.asNondeterministic()  # so that a filter on the result does not run the scan again


def _test_blocks(spark: SparkSession, benchmark: DataFrame, item_id: str = "item_id", item_text: str = "text",
                 window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> Iterator[Broadcast]:
    """The windows of the test items, one broadcast for each block of about ``block_bytes`` of text."""
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("body")).where(
        F.length("body") > 0)
    size = items.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "body"), F.lit(blocks)) == block).collect() if size else []
        yield spark.sparkContext.broadcast(TestWindows([(r.id, r.body) for r in rows], window))


def find_test_items(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                    item_text: str = "text", window: int = WINDOW_WORDS, into: str = "contamination",
                    block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with a struct column ``into``: n_words, n_hit, hits (word ranges) and items (ids as text).

    Words are runs of ASCII digits, letters and non-ASCII characters, A-Z in lower case.  An
    item's windows are its runs of ``window`` words; a shorter item is one window.  Every
    word inside an occurrence of a window is hit.

    A null or empty text has no words.  Items without words match nothing; an item without an
    id marks words but is not listed.  Items with one id count once.  Without items, nothing
    is hit.  Every row of ``docs`` stays, repeated ones too; a column already named ``into``
    is replaced.
    """
    parts = []
    for block, tests in enumerate(_test_blocks(docs.sparkSession, benchmark, item_id, item_text, window, block_bytes)):
        parts += unused(docs, f"_found_{block}")
        docs = docs.withColumn(parts[-1], _scanner(tests)(F.col(text)))
    hits = ranges.joined(F.flatten(F.array(*[F.col(p)["hits"] for p in parts])))
    found = F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(p)["items"] for p in parts]))))
    joined, = unused(docs, "_hits")
    return docs.withColumn(joined, hits).withColumn(into, F.struct(
        F.col(parts[0])["n_words"].alias("n_words"), ranges.covered(F.col(joined)).alias("n_hit"),
        F.col(joined).alias("hits"), found.alias("items"))).drop(*parts, joined)


def _without_words(texts: pa.Array, hits: pa.Array) -> pa.Array:
    """Each text without the words in its ranges; what stands between them goes too."""
    out = []
    spans = hits.to_pylist()
    for part in arrays.slices(texts):
        found = arrays.words(part, arrays.ALNUM)
        for row in range(part.last - part.first):
            at, end, kept = int(part.offsets[row]), int(part.offsets[row + 1]), []
            for x in spans[part.first + row] or ():
                kept.append(part.data[at:found.starts[found.rows[row] + x["first"]]].tobytes())
                at = int(found.ends[found.rows[row] + x["past"] - 1])
            out.append(b"".join([*kept, part.data[at:end].tobytes()]).decode())
    return pa.array(out, pa.string())


without_words = F.arrow_udf(_without_words, T.StringType())


def _cleaner(tests):
    @F.arrow_udf("string")
    def clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """The texts that hold test windows, without them; null for all others."""
        for texts in batches:
            hits = _scan(texts, tests.value).field("hits")
            hit = pc.greater(pc.list_value_length(hits), 0)
            cut = iter(_without_words(texts.filter(hit), hits.filter(hit)).to_pylist())
            yield pa.array([next(cut) if x else None for x in hit.to_pylist()], pa.string())

    return clean


def remove_test_items(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """``docs`` with every hit word range cut from its text; other rows and columns stay as they are.

    The options are those of :func:`find_test_items`.
    """
    tests = list(_test_blocks(docs.sparkSession, benchmark, **options))
    if len(tests) == 1:  # found and cut in one step, with one Python worker for a task
        return docs.withColumn(text, F.coalesce(_cleaner(tests[0])(F.col(text)), F.col(text)))
    into, = unused(docs, "_contamination")
    found = find_test_items(docs, benchmark, text, into=into, **options)
    cut = F.when(F.col(into)["n_hit"] > 0, without_words(F.col(text), F.col(into)["hits"]))
    return found.withColumn(text, F.coalesce(cut, F.col(text))).drop(into)
