"""Ranked search for many queries at once: each distinct bag of query words is scored once.

Documents are cut down to the words that some query holds.  Those left with the same words,
equally often, and the same length factor score alike for every query, so they form a class.
A class is scored once and keeps its first k documents, as no query can list more of it.

Queries are taken in blocks of limited text; the words of a block go to every task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetables.llm import arrays
from pagetables.session import scratch_dir

BLOCK_BYTES = 8 << 20
STEP_SCORES = 1 << 21
_BAG = "struct<n: bigint, words: array<int>, counts: array<bigint>>"


def pieces(column: pa.Array, size: int = arrays.SLICE_BYTES) -> Iterator[arrays.Slice]:
    """Cut a text column into slices of about ``size`` bytes that end between words, also inside a text."""
    for part in arrays.slices(column, size):
        start, end = 0, len(part.data)
        while end - start > size:
            stop = start + size
            while stop < end and arrays.ALNUM[part.data[stop]]:
                stop += 1
            yield arrays.Slice(part.first, part.last, part.data[start:stop], np.clip(part.offsets - start, 0, stop - start))
            start = stop
        yield arrays.Slice(part.first, part.last, part.data[start:], np.clip(part.offsets - start, 0, end - start))


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Every position of some spans, one span after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)


class Vocabulary:
    """Numbered words of the queries, found in texts by hash and compared byte by byte."""

    def __init__(self, texts: pa.Array):
        """Number the distinct words of ``texts``; ``rows`` and ``words`` say which text holds which."""
        pairs, spellings = [], {}
        for part in pieces(texts):
            data = arrays.LOWER[part.data]
            found = arrays.words(part, arrays.ALNUM)
            rows = part.first + np.searchsorted(found.rows, np.arange(len(found.starts)), "right") - 1
            for row, h, a, b in zip(rows.tolist(), arrays.word_hashes(data, found).tolist(), found.starts, found.ends):
                spellings[h] = data[a:b].tobytes()
                pairs.append((row, h))
        self.hashes = np.array(sorted(spellings), np.uint64)
        held = [spellings[h] for h in self.hashes.tolist()]
        self.lengths = np.array([len(w) for w in held], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(held), np.uint8)
        pairs = sorted(set(pairs))
        self.rows = np.array([row for row, _ in pairs], np.int64)
        self.words = np.searchsorted(self.hashes, np.array([h for _, h in pairs], np.uint64))

    def find(self, data: np.ndarray, found: arrays.Words) -> tuple[np.ndarray, np.ndarray]:
        """Which of the words found are in the vocabulary, and their numbers."""
        if not len(self.hashes):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        h = arrays.word_hashes(data, found)
        number = np.minimum(np.searchsorted(self.hashes, h), len(self.hashes) - 1)
        lengths = found.ends - found.starts
        at = np.flatnonzero((self.hashes[number] == h) & (self.lengths[number] == lengths))
        number, lengths = number[at], lengths[at]
        if not len(at):
            return at, number
        same = data[_spans(found.starts[at], lengths)] == self.data[_spans(self.starts[number], lengths)]
        same = np.logical_and.reduceat(same, np.cumsum(lengths) - lengths)
        return at[same], number[same]


def _bag_counter(vocabulary):
    @F.arrow_udf(_BAG)
    def bags(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = vocabulary.value
        for texts in batches:
            totals, keys, counts = np.zeros(len(texts), np.int64), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            size = max(1, len(known.hashes))
            for part in pieces(texts):
                found = arrays.words(part, arrays.ALNUM)
                totals[part.first:part.last] += np.diff(found.rows)
                at, number = known.find(arrays.LOWER[part.data], found)
                rows = part.first + np.searchsorted(found.rows, at, "right") - 1
                new = np.unique(rows * size + number, return_counts=True)
                keys.append(new[0])
                counts.append(new[1])
            key, place = np.unique(np.concatenate(keys), return_inverse=True)
            count = np.zeros(len(key), np.int64)
            np.add.at(count, place, np.concatenate(counts))
            held = np.bincount(key // size, minlength=len(texts))
            yield pa.StructArray.from_arrays(
                [pa.array(totals), arrays.lists(pa.array(key % size, pa.int32()), held), arrays.lists(pa.array(count), held)],
                ["n", "words", "counts"])

    return bags.asNondeterministic()  # so that a filter on the result does not count the words again


class _Scorer(NamedTuple):
    """Word weights, and the queries that hold each word (those of word w from starts[w] to starts[w + 1])."""

    names: pa.Array
    weights: np.ndarray
    starts: np.ndarray
    queries: np.ndarray

    def scores(self, m: np.ndarray, classes: np.ndarray, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """A row of scores for each class, with a column for each query."""
        value = self.weights[words] * ((1_000_000_000 * counts) // (1000 * counts + 20 * m[classes]))
        fans = np.diff(self.starts)[words]
        cell = np.repeat(classes, fans) * len(self.names) + self.queries[_spans(self.starts[words], fans)]
        out = np.zeros(len(m) * len(self.names), np.int64)
        np.add.at(out, cell, np.repeat(value, fans))
        return out.reshape(len(m), len(self.names))


def _ranker(scorer, k: int):
    def best_of(found: pa.Table, n: int) -> tuple[pa.Table, np.ndarray]:
        """The first k rows of each query, and its lowest score once it has k."""
        query, score, first = (found[c].to_numpy() for c in ("query", "score", "first"))
        order = np.lexsort((first, -score, query))
        starts = np.searchsorted(query[order], np.arange(n))
        place = np.arange(len(order)) - starts[query[order]]
        floor = np.ones(n, np.int64)
        last = order[place == k - 1]
        floor[query[last]] = score[last]
        return found.take(order[place < k]), floor

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = scorer.value
        n, best, floor = len(known.names), None, np.ones(len(known.names), np.int64)
        for batch in batches:
            m = batch["m"].to_numpy()
            sizes = np.diff(batch["words"].offsets.to_numpy())
            words, counts = (batch[c].flatten().to_numpy() for c in ("words", "counts"))
            ends = np.cumsum(sizes)
            work = np.concatenate([[0], np.cumsum(np.diff(known.starts)[words])])[ends] + n * np.arange(1, len(m) + 1)
            cuts = np.flatnonzero(np.diff(work // STEP_SCORES)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(m)]):
                inside = slice(ends[a] - sizes[a], ends[b - 1])
                scores = known.scores(m[a:b], np.repeat(np.arange(b - a), sizes[a:b]), words[inside], counts[inside])
                least = np.partition(scores, -k, axis=0)[-k] if b - a > k else np.zeros(n, np.int64)
                row, query = np.nonzero(scores >= np.maximum(floor, least))
                ids = batch["ids"].take(pa.array(row + a))
                new = pa.table({"query": query, "score": scores[row, query], "ids": ids,
                                "first": ids.flatten().take(pa.array(ids.offsets.to_numpy()[:-1]))})
                best, floor = best_of(new if best is None else pa.concat_tables([best, new]), n)
        if best is not None:
            held = pa.table({"item_id": known.names.take(best["query"].combine_chunks()), "score": best["score"], "ids": best["ids"]})
            yield from held.to_batches()

    return rank


def search(docs: DataFrame, queries: DataFrame, k: int, key: str = "doc_id", text: str = "text", item_id: str = "item_id",
           item_text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The k best documents for each query: item_id, rank (from 1), the document's key and score.

    Words are runs of ASCII digits, letters and non-ASCII characters, A-Z in lower case.  With N
    documents that hold words, L words in all, n in one document and df documents with a word,
    the word weighs floor(1000 * ln((2N + 2) / (2 df + 1))).  A document that holds it c times has
    the length factor m = 50 + 50 n N div L, and the word adds its weight times
    (10**9 c) div (1000 c + 20 m), for each distinct word of the query.  Equal scores go by key.

    Documents with score 0 aren't listed, so a query without words has no rows.  Null and empty
    texts have no words and don't count in N.  Documents without a key count but aren't listed;
    rows that share a key are documents of their own.  Queries that share an id are one query
    with all their words.  Other columns are not read.
    """
    spark = docs.sparkSession
    path = scratch_dir(spark, "search")
    items = queries.select(F.col(item_id).alias("id"), F.col(item_text).alias("body")).groupBy("id").agg(
        F.array_join(F.array_sort(F.collect_list("body")), " ").alias("body"))
    blocks = max(1, -(-(items.agg(F.sum(F.octet_length("body"))).first()[0] or 0) // block_bytes))
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("body"))
    id_type = queries.schema[item_id].dataType.simpleString()
    for number in range(blocks):
        # About block_bytes of text, however many queries there are.
        rows = items.where(F.pmod(F.xxhash64("id", "body"), F.lit(blocks)) == number).toArrow()
        known = Vocabulary(rows["body"].combine_chunks())
        bags = texts.select("id", _bag_counter(spark.sparkContext.broadcast(known))("body").alias("bag"))
        bags.select("id", "bag.*").where("n > 0").write.parquet(f"{path}/bags/{number}")
        bags = spark.read.parquet(f"{path}/bags/{number}")
        n_docs, n_words = bags.agg(F.count("*"), F.sum("n")).first()
        holders = np.zeros(len(known.hashes), np.int64)  # one number for each word of the block
        for word, df in bags.select(F.explode("words").alias("word")).groupBy("word").count().toArrow().to_pandas().to_numpy():
            holders[word] = df
        weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holders.tolist()]
        order = np.argsort(known.words, kind="stable")
        scorer = spark.sparkContext.broadcast(_Scorer(
            rows["id"].combine_chunks(), np.array(weights, np.int64),
            np.searchsorted(known.words[order], np.arange(len(known.hashes) + 1)), known.rows[order]))
        # As decimals, so that 50 n N fits at any size.
        m = F.expr(f"cast(50 + cast(50 * n as decimal(38, 0)) * {n_docs} div {n_words or 1} as bigint)")
        bags = bags.where("id is not null and size(words) > 0").select("id", m.alias("m"), "words", "counts")
        bag = ["hash", "m", "words", "counts"]
        first = F.row_number().over(Window.partitionBy(*bag).orderBy("id"))
        classes = bags.withColumn("hash", F.xxhash64("m", "words", "counts")).withColumn("at", first).where(F.col("at") <= k).groupBy(
            *bag).agg(F.array_sort(F.collect_list("id")).alias("ids"))
        classes.drop("hash").mapInArrow(_ranker(scorer, k), f"item_id {id_type}, score bigint, ids array<bigint>").write.parquet(
            f"{path}/best/{number}")
    found = spark.read.parquet(*[f"{path}/best/{number}" for number in range(blocks)])
    ranked = lambda by: F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), by))
    # Only a query's first k classes can hold one of its k documents: each has a better one than those after it.
    found = found.withColumn("at", ranked(F.col("ids")[0])).where(F.col("at") <= k).select("item_id", "score", F.explode("ids").alias(key))
    return found.withColumn("rank", ranked(F.col(key))).where(F.col("rank") <= k).select("item_id", "rank", key, "score")
