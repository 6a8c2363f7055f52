"""Long word passages that stand in more than one place, found through a compacted de Bruijn graph.

Every window of words is an edge of the graph.  Windows in a row that share the same
smallest short word run (their anchor) are one compacted path, so the graph has about one
row for fifteen words.  Three joins then decide which windows repeat:

1. An anchor that occurs once cannot be part of a repeated window; its path is dropped.
2. An anchor that always stands in the same path is a stretch without branches: all windows
   of the path repeat.
3. Where paths of one anchor differ, they branch.  Only there are single windows compared,
   by two independent hashes of their words at their places in the source texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetables.llm import arrays, ranges
from pagetables.llm.columns import unused
from pagetables.session import scratch_dir

WINDOW_WORDS = 35
ANCHOR_WORDS = 8
_SALT = 0x5851F42D4C957F2D
_PLACE = np.uint64(32)  # bits for a place in a text; hashes are compared by the others


def _anchors(hashes: np.ndarray, window: int, anchor: int) -> np.ndarray:
    """For each window, where its smallest run of ``anchor`` words starts, the first of equal ones."""
    runs = arrays.window_hashes(hashes, anchor)
    width, size = window - anchor + 1, 1
    low = (runs >> _PLACE << _PLACE) | np.arange(len(runs), dtype=np.uint64)
    while 2 * size <= width:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    if size < width:
        low = np.minimum(low[:len(low) - (width - size)], low[width - size:])
    return (low & ((np.uint64(1) << _PLACE) - np.uint64(1))).view(np.int64)


def _paths(texts: pa.Array, window: int, anchor: int) -> pa.Array:
    """The paths of each text: first window, number of windows, and hashes of the anchor and of all the path's words."""
    columns, counts = [[np.zeros(0, np.int64)] for _ in range(4)], []
    for part in arrays.slices(texts):
        found = arrays.words(part, arrays.NOT_SPACE)
        hashes = arrays.word_hashes(part.data, found)
        for a, b in zip(found.rows[:-1].tolist(), found.rows[1:].tolist()):
            if b - a < window:
                counts.append(0)
                continue
            own = hashes[a:b]
            at = _anchors(own, window, anchor)
            first = np.flatnonzero(np.diff(at, prepend=-1))
            n = np.diff(first, append=len(at))
            key = arrays.window_hashes(own, anchor)[at[first]]
            # Equal paths have equal words and their anchor at the same place.
            whole = arrays.span_hashes(own, first, first + n + window - 1) ^ (at[first] - first).astype(np.uint64)
            for column, values in zip(columns, (first, n, key.view(np.int64), whole.view(np.int64))):
                column.append(values)
            counts.append(len(first))
    first, n, key, whole = (np.concatenate(c) for c in columns)
    rows = pa.StructArray.from_arrays([pa.array(first.astype(np.int32)), pa.array(n.astype(np.int32)), pa.array(key), pa.array(whole)],
                                      ["first", "n", "anchor", "path"])
    return arrays.lists(rows, np.array(counts, np.int64))


def _windows(texts: pa.Array, paths: pa.Array, window: int) -> pa.Array:
    """Each window of the given paths: its place, and two hashes of its words."""
    places, one, two, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], []
    wanted = paths.to_pylist()
    for part in arrays.slices(texts):
        found = arrays.words(part, arrays.NOT_SPACE)
        hashes = arrays.word_hashes(part.data, found)
        for row in range(part.last - part.first):
            own = hashes[found.rows[row]:found.rows[row + 1]]
            at = [np.arange(x["first"], x["first"] + x["n"]) for x in wanted[part.first + row] or ()]
            at = np.unique(np.concatenate([np.zeros(0, np.int64), *at]))
            counts.append(len(at))
            if len(at):
                places.append(at)
                one.append(arrays.span_hashes(own, at, at + window))
                two.append(arrays.span_hashes(arrays.mixed(own ^ np.uint64(_SALT)), at, at + window))
    rows = pa.StructArray.from_arrays([
        pa.array(np.concatenate(places).astype(np.int32)), pa.array(np.concatenate(one).view(np.int64)),
        pa.array(np.concatenate(two).view(np.int64))], ["first", "one", "two"])
    return arrays.lists(rows, np.array(counts, np.int64))


def _key(key: str, text: str) -> Column:
    """One number for a row: its key and text.  Rows equal in both share their repeated passages anyway."""
    return F.xxhash64(F.col(key), F.col(text))


def repeated_passages(docs: DataFrame, text: str = "text", key: str = "doc_id", window: int = WINDOW_WORDS,
                      anchor: int = ANCHOR_WORDS) -> DataFrame:
    """(row, repeated) for each text with repeated words: its ``_key``, and their ranges in word numbers.

    A word is repeated when a window of ``window`` words around it stands in another place too,
    in the same text or in any other.  Words end at ASCII white space.  Null texts, and texts
    of fewer words than a window, have no windows.
    """
    spark = docs.sparkSession
    path = scratch_dir(spark, "passages")

    @F.arrow_udf("array<struct<first: int, n: int, anchor: bigint, path: bigint>>")
    def paths(texts: pa.Array) -> pa.Array:
        return _paths(texts, window, anchor)

    @F.arrow_udf("array<struct<first: int, one: bigint, two: bigint>>")
    def windows(texts: pa.Array, branching: pa.Array) -> pa.Array:
        return _windows(texts, branching, window)

    edges = docs.select(_key(key, text).alias("row"), F.inline(paths(F.col(text))))
    anchors = edges.groupBy("anchor").agg(F.count("*").alias("times"), F.min("path").alias("low"), F.max("path").alias("high"))
    repeated = anchors.where("times > 1").select("anchor", (F.col("low") != F.col("high")).alias("branches"))
    runs = edges.join(repeated, "anchor").groupBy("row").agg(
        F.collect_set(F.when(~F.col("branches"), F.struct("first", "n"))).alias("straight"),
        F.collect_set(F.when(F.col("branches"), F.struct("first", "n"))).alias("branching"))
    # Texts with branching paths are read once more for the windows there.
    own = docs.select(_key(key, text).alias("row"), F.col(text).alias("text")).join(runs, "row")
    own.select("row", "straight", F.when(F.size("branching") > 0, windows("text", "branching")).alias("windows")).write.parquet(path)
    runs = spark.read.parquet(path)
    single = runs.select("row", F.inline("windows"))
    again = single.groupBy("one", "two").agg(F.count("*").alias("times")).where("times > 1").select("one", "two")
    found = single.join(again, ["one", "two"]).select("row", F.col("first").cast("long").alias("first"), F.lit(1).alias("n"))
    straight = runs.select("row", F.inline("straight")).select("row", F.col("first").cast("long").alias("first"), "n")
    span = F.struct("first", (F.col("first") + F.col("n") + window - 1).alias("past"))
    return found.union(straight).groupBy("row").agg(F.collect_set(span).alias("spans")).select("row", _merged("spans").alias("repeated"))


def _merged(spans: str) -> Column:
    @F.arrow_udf(ranges.RANGES)
    def merged(lists: pa.Array) -> pa.Array:
        first, past = (np.asarray(pc.struct_field(lists.flatten(), i)) for i in (0, 1))
        owner = np.asarray(pc.list_parent_indices(lists)).astype(np.int64)
        order = np.lexsort((first, owner))
        first, past, owner = first[order], past[order], owner[order]
        # The furthest end so far within the row decides where a new range starts.
        reach = np.maximum.accumulate(past + owner * (1 << 40)) - owner * (1 << 40)
        new = np.ones(len(first), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (first[1:] > reach[:-1])
        starts = np.flatnonzero(new)
        ends = np.append(starts[1:], len(first)) - 1
        rows = pa.StructArray.from_arrays([pa.array(first[starts]), pa.array(reach[ends])], ["first", "past"])
        return arrays.lists(rows, np.bincount(owner[starts], minlength=len(lists)))

    return merged(F.col(spans))


@F.arrow_udf(T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
                           T.StructField("kept", T.StringType())]))
def _without(texts: pa.Array, repeated: pa.Array) -> pa.Array:
    n_words, removed, kept = [np.zeros(0, np.int64)], [], []
    spans = repeated.to_pylist()
    for part in arrays.slices(texts):
        data = part.data.copy()
        found = arrays.words(part, arrays.NOT_SPACE)
        n_words.append(np.diff(found.rows))
        for row in range(part.last - part.first):
            a, b = found.rows[row], found.rows[row + 1]
            keep = np.ones(b - a, bool)
            for x in spans[part.first + row] or ():
                keep[x["first"]:x["past"]] = False
            removed.append(int(len(keep) - keep.sum()))
            body = data[part.offsets[row]:part.offsets[row + 1]].tobytes()
            words = body.split() if len(keep) else []
            kept.append(b" ".join(words if not removed[-1] else [w for w, k in zip(words, keep.tolist()) if k]).decode())
    return pa.StructArray.from_arrays([pa.array(np.concatenate(n_words)), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                      ["n_words", "n_removed", "kept"])


def remove_repeated_passages(docs: DataFrame, text: str = "text", key: str = "doc_id", into: str = "passages",
                             **options) -> DataFrame:
    """``docs`` with a struct ``into``: n_words, n_removed and kept, the other words joined by one space.

    Every place of a repeated passage is removed, the first one too.  All rows and columns
    stay; a column already named ``into`` is replaced.  A null text has no words.
    """
    found = repeated_passages(docs, text, key, **options)
    row, repeated = unused(docs, "_row", "repeated")
    return docs.withColumn(row, _key(key, text)).join(found.toDF(row, repeated), row, "left").withColumn(
        into, _without(F.col(text), F.col(repeated))).drop(row, repeated)
