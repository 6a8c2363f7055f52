"""Toxicity scores from a linear classifier over character n-grams.

Each text becomes the set of its hashed character n-grams.  A feature's value is its naive
Bayes log-count ratio: how much more often toxic texts hold the n-gram than others.  A
logistic regression over these scaled features is fitted on labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetables.llm import arrays

BITS = 18
LENGTHS = (3, 4, 5)
SAMPLE_ROWS = 4000
BATCH_CHARS = 500_000
LEAST_TEXTS = 3
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Model(NamedTuple):
    """Weight of each hashed n-gram, and the score's constant part (both in log-odds)."""

    weights: np.ndarray
    bias: float


def ngrams(texts: list[str | None], known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed character n-grams of each text: the text's number, and the hash.

    Texts are taken in lower case, with a space at either end.  With ``known``, a flag for
    each hash, only the flagged ones.
    """
    framed = [f" {(x or '').lower()} " for x in texts]
    ends = np.cumsum([len(x) for x in framed])
    chars = np.frombuffer("".join(framed).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    found, h = [np.zeros(0, np.int64)], chars
    for n in range(2, max(LENGTHS) + 1):
        if len(chars) < n:
            break
        h = h[:-1] * _STEP + chars[n - 1:]
        if n in LENGTHS:
            grams = ((h ^ (h >> np.uint64(31))) * _STEP >> np.uint64(64 - BITS)).view(np.int64)
            at = np.arange(len(grams)) if known is None else np.flatnonzero(known[grams])
            owner = np.searchsorted(ends, at, "right")
            whole = at + n <= ends[owner]  # the others run into the next text
            found.append((owner[whole] << BITS) | grams[at[whole]])
    pairs = np.sort(np.concatenate(found))
    pairs = pairs[np.flatnonzero(np.diff(pairs, prepend=-1))]
    return pairs >> BITS, pairs & ((1 << BITS) - 1)


def _batches(texts: pa.Array) -> Iterator[list[str | None]]:
    """The texts in lists of about a million characters, so that memory stays bounded."""
    batch, size = [], 0
    for x in texts:
        batch.append(x.as_py())
        size += len(batch[-1] or "")
        if size >= BATCH_CHARS:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def fit(labelled: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id",
        max_rows: int = SAMPLE_ROWS, steps: int = 100, penalty: float = 1 / 60) -> Model:
    """Fit on at most ``max_rows`` labelled rows, the first in the order of a hash of their key.

    Rows without a label are left out; a null text is an empty one.  With no row, or with
    one label only, every score is the share of toxic rows (zero without rows).
    """
    @F.arrow_udf("array<int>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *(
            arrays.lists(pa.array(grams.astype(np.int32)), np.bincount(owner, minlength=len(batch)))
            for batch in _batches(texts) for owner, grams in [ngrams(batch)])])

    # Keys are chosen before any text is read for n-grams: a bounded top-n in hash order.
    chosen = labelled.where(F.col(label).isNotNull()).select(
        F.xxhash64(F.col(key).cast("string")).alias("_order"), F.col(text).alias("_text"),
        F.col(label).cast("int").alias("_label"))
    bound = chosen.select("_order").orderBy("_order").limit(max_rows).agg(F.max("_order")).first()[0]
    sample = chosen.where(F.col("_order") <= bound).groupBy("_order").agg(  # repeated rows count once
        F.max(F.struct("_label", "_text")).alias("_row")).repartition(labelled.sparkSession.sparkContext.defaultParallelism)
    rows = [] if bound is None else sample.select(
        F.col("_row._label").alias("_label"), features("_row._text").alias("_grams")).toArrow()
    if not len(rows):
        return Model(np.zeros(1 << BITS, np.float32), -np.inf)
    y = rows["_label"].to_numpy().astype(float)
    if y.min() == y.max():
        return Model(np.zeros(1 << BITS, np.float32), np.inf if y.max() else -np.inf)
    grams = rows["_grams"].combine_chunks()
    grams = grams.chunk(0) if isinstance(grams, pa.ChunkedArray) else grams
    columns, lengths = grams.flatten().to_numpy(), np.diff(grams.offsets.to_numpy())
    return _fit(columns, lengths, y, steps, penalty)


def _fit(columns: np.ndarray, lengths: np.ndarray, y: np.ndarray, steps: int, penalty: float) -> Model:
    owner = np.repeat(np.arange(len(y), dtype=np.int32), lengths)
    size = 1 << BITS
    toxic = np.bincount(columns, y[owner], size)
    clean = np.bincount(columns, minlength=size) - toxic
    p, q = (toxic + 1) / (y.sum() + 2), (clean + 1) / ((1 - y).sum() + 2)
    ratio = np.log(p / q)
    # Every n-gram of enough texts counts; the penalty shrinks the weak ones.
    used = np.flatnonzero(toxic + clean >= LEAST_TEXTS)
    place = np.full(size, -1, np.int32)
    place[used] = np.arange(len(used))
    column = place[columns]
    held = column >= 0
    column, owner = column[held], owner[held]
    n_held = np.bincount(owner, minlength=len(y))
    full = np.flatnonzero(n_held)
    rows = (np.cumsum(n_held) - n_held)[full]
    by_column = owner[np.argsort(column, kind="stable")]
    n_texts = np.bincount(column, minlength=len(used))
    starts = np.cumsum(n_texts) - n_texts
    scale = ratio[used].astype(np.float32)

    def sums(w: np.ndarray) -> np.ndarray:
        """The sum of each text's weighted features."""
        z = np.zeros(len(y), np.float32)
        z[full] = np.add.reduceat((w * scale)[column], rows)
        return z

    def slopes(error: np.ndarray) -> np.ndarray:
        """The sum of each feature times its texts' errors."""
        return np.add.reduceat(error.astype(np.float32)[by_column], starts) * scale

    w, b = np.zeros(len(used), np.float32), np.log(y.mean() / (1 - y.mean()))
    v, curve = np.ones(len(used), np.float32), 0.0
    for _ in range(8):  # the steepest curve of the loss bounds the step
        v = slopes(sums(v)) / len(y)
        curve = float(np.linalg.norm(v))
        v /= curve or 1
    rate = 1 / ((1.1 * curve + 1) / 4 + penalty)
    last_w, last_b = w, b
    for step in range(steps):  # accelerated gradient descent on the whole sample
        speed = step / (step + 3)
        ahead_w, ahead_b = w + np.float32(speed) * (w - last_w), b + speed * (b - last_b)
        error = (1 / (1 + np.exp(-np.clip(sums(ahead_w) + ahead_b, -30, 30))) - y) / len(y)
        last_w, last_b = w, b
        w = ahead_w - np.float32(rate) * (slopes(error) + np.float32(penalty) * ahead_w)
        b = ahead_b - rate * error.sum()
    weights = np.zeros(size, np.float32)
    weights[used] = w * scale
    return Model(weights, float(b))


def score(docs: DataFrame, model: Model, text: str = "text", into: str = "toxicity") -> DataFrame:
    """``docs`` with a column ``into``: how likely the whole text is toxic, from 0 to 1.

    Null and empty texts get the score of an empty text.  All rows and columns stay; a column
    already named ``into`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights, bias = shared.value
        known = weights != 0
        for texts in batches:
            z = [np.zeros(0)]
            for batch in _batches(texts):
                owner, grams = ngrams(batch, known)
                z.append(np.bincount(owner, weights[grams], len(batch)))
            z = np.concatenate(z) + bias
            yield pa.array(1 / (1 + np.exp(-np.clip(z, -30, 30))), pa.float64())

    return docs.withColumn(into, scores.asNondeterministic()(F.col(text)))
