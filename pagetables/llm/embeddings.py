"""Near-duplicate vectors by product quantisation.

Vectors are put on inverted lists by their nearest coarse centre.  On its list a vector is
stored as codes: for each part of its distance from the centre, the nearest of 256 codewords.
A query looks up table distances to a list's codes, and computes exact cosines only for those
that may be close enough.

No link is lost: of two lists, the vectors of the earlier one visit the later one if it can hold
a vector within the wanted distance (by the plane between the two centres), and the table distance is compared
with room for each vector's own coding error.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetables.llm import arrays
from pagetables.llm.components import connected_components, local_roots
from pagetables.session import scratch_dir

LEAST_COSINE = 0.98
SAMPLE_VECTORS = 20_000
CENTRES = 256
CODEWORDS = 256
PARTS = 8
LIST_PART = 4096
TABLE_CELLS = 2_000_000
_ROOM = 1e-6

# What a row is to the list it is sent to, in the order in which a task reads them.
ENTRY, OWN, VISITOR = range(3)


class Quantiser(NamedTuple):
    """Coarse centres, and codewords for each part of what remains; shorter vectors are filled with zeros."""

    centres: np.ndarray
    codewords: np.ndarray

    def split(self, x: np.ndarray) -> np.ndarray:
        parts, _, width = self.codewords.shape
        return np.pad(x, ((0, 0), (0, parts * width - x.shape[1]))).reshape(len(x), parts, width)


def _squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of x and all rows of y."""
    return np.maximum((x * x).sum(1)[:, None] + (y * y).sum(1)[None] - 2 * x @ y.T, 0)


def _means(x: np.ndarray, k: int, rounds: int = 6) -> np.ndarray:
    """Centres by k-means, from evenly spaced rows on."""
    centres = x[np.linspace(0, len(x) - 1, min(k, len(x))).astype(int)]
    for _ in range(rounds):
        own = _squares(x, centres).argmin(1)
        n = np.bincount(own, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, own, x)
        centres = np.where(n[:, None] > 0, total / np.maximum(n, 1)[:, None], centres)
    return centres


def _units(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors of length one in double precision, filled with zeros up to ``width``."""
    n = np.diff(np.asarray(vectors.offsets))
    out = np.zeros((len(vectors), width))
    out[np.repeat(np.arange(len(n)), n), np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)] = vectors.flatten()
    return out / np.sqrt((out * out).sum(1, keepdims=True))


def fit(sample: pa.Array) -> Quantiser:
    """A quantiser for some vectors, at least one."""
    width = int(np.diff(np.asarray(sample.offsets)).max())
    x = _units(sample, width)
    centres = _means(x, min(CENTRES, max(1, len(x) // 40)))
    size = -(-width // PARTS)
    rest = np.pad(x - centres[_squares(x, centres).argmin(1)], ((0, 0), (0, PARTS * size - width))).reshape(len(x), PARTS, size)
    return Quantiser(centres, np.stack([_means(rest[:, i], CODEWORDS) for i in range(PARTS)]))


class _List:
    """A part of an inverted list, coded."""

    def __init__(self, model: Quantiser, centre: int, ids: np.ndarray, times: np.ndarray, x: np.ndarray):
        self.model, self.centre, self.ids, self.times, self.x = model, model.centres[centre], ids, times, x
        rest = model.split(x - self.centre)
        self.codes = np.stack([_squares(rest[:, i], words).argmin(1) for i, words in enumerate(model.codewords)], 1)
        coded = np.stack([words[self.codes[:, i]] for i, words in enumerate(model.codewords)], 1)
        self.error = np.sqrt(((rest - coded) ** 2).sum((1, 2)))

    def links(self, ids: np.ndarray, x: np.ndarray, least: float, own: bool) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, entry) with a cosine of at least ``least``; of the list's own vectors, each pair once."""
        reach = np.sqrt(2 - 2 * least) + _ROOM
        found = [np.zeros((2, 0), np.int64)]
        for start in range(0, len(x), step := max(1, TABLE_CELLS // max(1, len(self.x)))):
            q = x[start:start + step]
            rest, distance = self.model.split(q - self.centre), np.zeros((len(q), len(self.x)))
            for i, words in enumerate(self.model.codewords):
                distance += _squares(rest[:, i], words)[:, self.codes[:, i]]
            a, b = np.nonzero(np.sqrt(distance) <= reach + self.error)
            near = np.einsum("ij,ij->i", q[a], self.x[b]) >= least
            if own:
                near &= ids[start + a] > self.ids[b]
            found.append(np.stack([a[near] + start, b[near]]))
        return tuple(np.concatenate(found, 1))


def _search(shared, least: float):
    """Links of each list part; a partition comes sorted by list part, its entries before its queries."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, place, waiting, own = shared.value, None, [], None
        for batch in batches:
            key = np.stack([np.asarray(batch.column(i)).astype(np.int64) for i in range(5)])
            cuts = [0, *(np.flatnonzero((np.diff(key) != 0).any(0)) + 1).tolist(), len(batch)]
            ids, times = (np.asarray(batch.column(i)) for i in (5, 6))
            x = _units(batch.column(7), model.centres.shape[1])
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if tuple(key[:4, a]) != place:
                    place, waiting, own = tuple(key[:4, a]), [], None
                if key[4, a] == ENTRY:
                    waiting.append((ids[a:b], times[a:b], x[a:b]))
                    continue
                if own is None and waiting:
                    own = _List(model, int(key[2, a]), *(np.concatenate(c) for c in zip(*waiting)))
                if own is None:
                    continue
                query, entry = own.links(ids[a:b], x[a:b], least, own=key[4, a] == OWN)
                if not len(query):
                    continue
                nodes, at = np.unique(np.concatenate([ids[a:b][query], own.ids[entry]]), return_inverse=True)
                n = np.bincount(at, np.concatenate([own.times[entry], times[a:b][query]]), len(nodes)).astype(np.int64)
                root = nodes[local_roots(at[:len(query)], at[len(query):], len(nodes))]
                yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(n), pa.array(root)], ["node", "n", "root"])

    return run


def _usable(vector: Column, label: Column) -> Column:
    value = lambda x: x.cast("double")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(value(x)) & (F.abs(value(x)) < float("inf")))
    return F.coalesce(label.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicates(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                    least: float = LEAST_COSINE) -> DataFrame:
    """(key, n_links, component): how many other rows each row links with, and the smallest key reachable.

    Rows link when their labels are equal and the cosine of their vectors is ``least`` or more.
    Rows with a null label, or a vector that is null, empty, zero or holds null or non-finite
    numbers, link with nothing.  Vectors of different lengths never link.  Equal vectors of
    one label are searched once and counted as often as they occur.  The quantiser is fitted
    on SAMPLE_VECTORS vectors at most; all vectors are on its lists.
    """
    spark = vectors.sparkSession
    path = scratch_dir(spark, "vectors")
    usable = _usable(F.col(vector), F.col(label))
    rows = vectors.select(F.col(key).alias("key"), F.when(usable, F.xxhash64(label, vector)).alias("node"),
                          F.when(usable, F.xxhash64(label)).alias("label"), F.when(usable, F.col(vector)).alias("vector"))
    nodes = rows.where("node is not null").groupBy("node").agg(
        F.min("key").alias("low"), F.count("*").alias("times"), F.any_value("label").alias("label"), F.any_value("vector").alias("vector"))
    nodes.write.parquet(f"{path}/nodes")
    nodes = spark.read.parquet(f"{path}/nodes")
    sample = nodes.orderBy("node").limit(SAMPLE_VECTORS).select("vector").toArrow()["vector"].combine_chunks()
    links = None
    if len(sample):
        shared = spark.sparkContext.broadcast(fit(sample))
        links = _links(nodes, shared, least)
        links.write.parquet(f"{path}/links")
        links = spark.read.parquet(f"{path}/links")
    else:
        links = spark.createDataFrame([], "node bigint, n bigint, root bigint")
    counts = links.groupBy("node").agg(F.sum("n").alias("n"))
    groups = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    named = nodes.select("node", "low", "times").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = named.groupBy("component").agg(F.min("low").alias("lowest"))
    named = named.join(lowest, "component").join(counts, "node", "left").select(
        "node", (F.col("times") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), "lowest")
    return rows.select("key", "node").join(named, "node", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("lowest", "key").alias("component"))


def _links(nodes: DataFrame, shared, least: float) -> DataFrame:
    @F.arrow_udf("array<int>")
    def lists(vectors: pa.Array) -> pa.Array:
        """A vector's own list, then the later ones that can hold a link; vectors of earlier lists come to it."""
        model = shared.value
        reach = np.sqrt(2 - 2 * least) + _ROOM
        between = np.sqrt(_squares(model.centres, model.centres))
        out = [pa.array([], pa.list_(pa.int32()))]
        for start in range(0, len(vectors), 4096):
            part = vectors.slice(start, 4096)
            square = _squares(_units(part, model.centres.shape[1]), model.centres)
            own = square.argmin(1)
            apart = square - square[np.arange(len(own)), own][:, None]
            near = apart <= 2 * reach * between[own] + _ROOM
            near &= np.arange(len(model.centres)) > own[:, None]
            row, other = np.nonzero(near)
            n = near.sum(1)
            out.append(arrays.lists(pa.array(np.insert(other, np.cumsum(n) - n, own).astype(np.int32)), n + 1))
        return pa.concat_arrays(out)

    spark = nodes.sparkSession
    path = scratch_dir(spark, "vector-lists")
    nodes.select("label", F.size("vector").alias("width"), lists("vector").alias("lists"), "node", "times", "vector").write.parquet(path)
    placed = spark.read.parquet(path)
    entries = placed.withColumn("list", F.get("lists", F.lit(0)))
    queries = placed.withColumn("list", F.explode("lists"))
    # A long list is cut into parts; each query goes to all parts of the lists it visits.
    size = entries.groupBy("label", "width", "list").agg(F.ceil(F.count("*") / LIST_PART).cast("int").alias("parts"))
    entries = entries.join(size, ["label", "width", "list"]).withColumn("part", F.pmod("node", F.col("parts")).cast("int"))
    queries = queries.join(size, ["label", "width", "list"]).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    place = ["label", "width", "list", "part"]
    columns = lambda rows, role: rows.select(*place, role.alias("role"), "node", "times", "vector")
    role = F.when(F.col("list") == F.get("lists", F.lit(0)), OWN).otherwise(VISITOR)
    return columns(entries, F.lit(ENTRY)).union(columns(queries, role)).repartition(*place).sortWithinPartitions(*place, "role").mapInArrow(
        _search(shared, least), "node bigint, n bigint, root bigint")
