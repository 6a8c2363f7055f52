"""Exact top-k search by inner product: tiles of queries times tiles of vectors.

Queries go to the tasks in blocks of limited size.  A task multiplies each tile of a block
with each batch of its vectors, picks the best of the tile and keeps one short list per
query.  The lists of many tasks are then merged as a tree, so no group holds more than
``FAN`` of them.  Every vector is scored; nothing is pruned or sampled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetables.session import scratch_dir

BLOCK_VALUES = 1 << 21  # vector components in one block of queries: 16 MB
TILE_SCORES = 1 << 22  # scores computed at once: 32 MB
TASK_SCORES = 1 << 25  # less work than this isn't worth a task of its own
FAN = 64
_NO_SCORE = np.iinfo(np.int64).min


def scaled(ids: pa.Array, vectors: pa.Array, levels: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By vector length: ids in ascending order, and a matrix of floor(levels * component).

    Rows without an id or a vector, and those with a component that is null or not finite,
    are left out.
    """
    found = pc.and_(pc.is_valid(ids), pc.is_valid(vectors))
    ids, vectors = ids.filter(found), vectors.filter(found)
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    values = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # a null becomes NaN
    ids, starts, out = ids.to_numpy(zero_copy_only=False), np.cumsum(lengths) - lengths, {}
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        matrix = np.floor(levels * values[starts[rows][:, None] + np.arange(length)])
        rows, matrix = rows[(finite := np.isfinite(matrix).all(1))], matrix[finite]
        order = np.argsort(ids[rows], kind="stable")
        out[int(length)] = ids[rows][order], matrix[order]
    return out


def _best(queries: tuple, vectors: tuple, k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query its k highest scores and their ids; a query's own row scores _NO_SCORE."""
    (query_ids, q), (ids, v) = queries, vectors
    n = len(ids)
    bound = int(np.abs(q).max(initial=0)) * int(np.abs(v).max(initial=0)) * q.shape[1] + 1
    if bound * n >= 2**52:  # too large for exact doubles: whole numbers of any size
        q, v = (np.vectorize(int, otypes=[object])(x) if x.size else x for x in (q, v))
    scores = q @ v.T
    scores[query_ids[:, None] == ids[None, :]] = -bound
    # One number orders a row by score, then by smaller id, as the ids ascend.
    scores = scores * n + np.arange(n - 1, -1, -1)
    at = np.argpartition(scores, n - k, axis=1)[:, n - k:] if k < n else np.broadcast_to(np.arange(n), scores.shape)
    found = np.take_along_axis(scores, at, 1) // n
    held = np.clip(found, _NO_SCORE + 1, -_NO_SCORE - 1) if found.dtype == object else found
    return np.where(found == -bound, _NO_SCORE, held).astype(np.int64), ids[at]


def _searcher(block, k: int, levels: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {n: (np.zeros((len(ids), 0), np.int64),) * 2 for n, (ids, _) in block.value.items()}
        for batch in batches:
            for n, vectors in scaled(batch.column(0), batch.column(1), levels).items():
                if n not in best or not len(vectors[0]):
                    continue
                ids, q = block.value[n]
                step, parts = max(1, TILE_SCORES // len(vectors[0])), []
                for first in range(0, len(ids), step):
                    tile = slice(first, first + step)
                    new = _best((ids[tile], q[tile]), vectors, k)
                    scores, names = (np.concatenate([x[tile], y], axis=1) for x, y in zip(best[n], new))
                    order = np.lexsort((names, ~scores), axis=1)[:, :k]
                    parts.append([np.take_along_axis(x, order, 1) for x in (scores, names)])
                best[n] = tuple(np.concatenate(x) for x in zip(*parts)) if parts else best[n]
        part = TaskContext.get().partitionId()
        for n, (scores, names) in best.items():
            held = scores != _NO_SCORE
            found = pa.StructArray.from_arrays([pa.array(~scores[held]), pa.array(names[held])], ["loss", "id"])
            ends = pa.array(np.concatenate([[0], np.cumsum(held.sum(1))]), pa.int32())
            rows = len(scores)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(rows, n)), pa.array(np.arange(rows)), pa.array(block.value[n][0], pa.int64()),
                 pa.array(np.full(rows, part)), pa.ListArray.from_arrays(ends, found)],
                ["length", "place", "query_id", "part", "best"])

    return search


def top_matches(queries: DataFrame, vectors: DataFrame, k: int, key: str = "vec_id", vector: str = "embedding",
                levels: int = 64) -> DataFrame:
    """The k vectors with the highest inner product for each query: query_id, rank, the vector's key and score.

    Components are first turned into whole numbers, floor(levels * x), so scores are exact.
    Equal scores go by smaller key; a score beyond 64 bits is held at their limit.  Rows with
    the query's own key are not its matches.  Only vectors of equal length are compared.

    Rows whose key or vector is null, or whose vector holds a null or non-finite component,
    take no part.  Repeated query rows give one list, repeated vectors are matches of their
    own.  Without queries or vectors the result is empty.  Other columns are not read.
    """
    spark = vectors.sparkSession
    path = scratch_dir(spark, "top-matches")
    queries = queries.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v")).where("id is not null").distinct()
    vectors = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v"))
    n_queries, n_values = queries.agg(F.count("*"), F.sum(F.greatest(F.size("v"), F.lit(1)))).first()
    blocks = max(1, -(-(n_values or 0) // BLOCK_VALUES))
    parts = max(1, -(-vectors.count() * n_queries // blocks // TASK_SCORES))
    for number in range(blocks):
        # About BLOCK_VALUES components, however many queries there are.
        rows = queries.where(F.pmod(F.xxhash64("id", "v"), F.lit(blocks)) == number).toArrow().combine_chunks()
        block = spark.sparkContext.broadcast(scaled(*(pa.concat_arrays(c.chunks) if c.num_chunks else pa.array([], c.type)
                                                      for c in rows.columns), levels))
        lists = vectors.coalesce(parts).mapInArrow(
            _searcher(block, k, levels),
            "length bigint, place bigint, query_id bigint, part bigint, best array<struct<loss: bigint, id: bigint>>")
        left = parts
        while True:
            lists = lists.groupBy("length", "place", "query_id", F.expr(f"part div {FAN}").alias("part")).agg(
                F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, k).alias("best"))
            left = -(-left // FAN)
            if left == 1:
                break
        lists.select("query_id", "best").write.mode("append").parquet(path)
        block.unpersist()
    return spark.read.parquet(path).select("query_id", F.posexplode("best").alias("place", "found")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("found.id").alias(key), (-1 - F.col("found.loss")).alias("score"))
