"""Text quality from a generalised additive model with pairwise interactions.

A text becomes a few measures of its letters, words and lines.  Each measure has a table of
log-odds by bin, and so have some pairs of measures.  The tables are learned by boosting: in
turn, again and again, each one gets a small step of a shallow tree fitted to what the others
leave unexplained.  A score is then a sum of table entries, looked up for all texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetables.llm import arrays

SAMPLE_ROWS = 20_000
BINS = 32
PAIR_BINS = 8
PAIRS = 6
ROUNDS = 150
RATE = 0.15

MEASURES = ("words", "word_length", "letters", "capitals", "digits", "marks", "symbols", "non_ascii", "line_length",
            "distinct_words", "repeated_words", "marked_words", "short_words", "distinct_lines")
_CLASSES = {
    "letters": range(97, 123), "capitals": range(65, 91), "digits": range(48, 58), "marks": b".,;:!?'\"()-",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~", "non_ascii": range(128, 256),
}
_NOT_BREAK = np.arange(256) != 10


def _distinct(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The number of distinct hashes of each row."""
    n = len(rows) - 1
    owner = np.repeat(np.arange(n, dtype=np.uint64), np.diff(rows))
    pairs = np.sort((owner << np.uint64(40)) | (hashes >> np.uint64(24)))
    new = np.flatnonzero(np.diff(pairs, prepend=pairs[:1] + np.uint64(1)))
    return np.bincount((pairs[new] >> np.uint64(40)).view(np.int64), minlength=n)


def measures(texts: pa.Array) -> np.ndarray:
    """A row of MEASURES for each text; shares of an empty text are zero."""
    out = [np.zeros((0, len(MEASURES)))]
    for part in arrays.slices(texts):
        size = np.maximum(np.diff(part.offsets), 1)
        found, lines = arrays.words(part, arrays.NOT_SPACE), arrays.words(part, _NOT_BREAK)
        hashes = arrays.word_hashes(part.data, found)
        n_words, n_lines = np.maximum(np.diff(found.rows), 1), np.maximum(np.diff(lines.rows), 1)
        row = {"words": np.log1p(np.diff(found.rows)), "line_length": np.log1p(size / n_lines)}
        symbol = np.zeros(256, bool)
        for name, members in _CLASSES.items():
            member = np.zeros(256, bool)
            member[list(members)] = True
            total = np.concatenate([[0], np.cumsum(member[part.data])])
            row[name] = (total[part.offsets[1:]] - total[part.offsets[:-1]]) / size
            symbol |= member & (name == "symbols")

        def share(flags: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(flags)])
            return (total[found.rows[1:]] - total[found.rows[:-1]]) / n_words

        length = found.ends - found.starts
        again = np.zeros(len(hashes), bool)
        again[1:] = hashes[1:] == hashes[:-1]
        row |= {
            "word_length": share(length), "repeated_words": share(again), "short_words": share(length <= 2),
            "marked_words": share(symbol[part.data[found.ends - 1]]),
            "distinct_words": _distinct(hashes, found.rows) / n_words,
            "distinct_lines": _distinct(arrays.word_hashes(part.data, lines), lines.rows) / n_lines,
        }
        out.append(np.column_stack([row[name] for name in MEASURES]))
    return np.concatenate(out)


class Model(NamedTuple):
    """Log-odds: a constant, a table for each measure, and tables for pairs (measure, measure, cuts, cuts, table)."""

    constant: float
    cuts: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]

    def scores(self, x: np.ndarray) -> np.ndarray:
        z = np.full(len(x), self.constant)
        for i, (cuts, table) in enumerate(zip(self.cuts, self.tables)):
            z += table[np.searchsorted(cuts, x[:, i], "right")]
        for i, j, a, b, table in self.pairs:
            z += table[np.searchsorted(a, x[:, i], "right"), np.searchsorted(b, x[:, j], "right")]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _leaf(gradient, weight):
    return gradient / (weight + 1.0)


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """A step for each bin: the bins cut in two where it helps most, and each part once more."""
    if depth and len(gradient) > 1:
        g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
        rest, left = gradient.sum() - g, weight.sum() - w
        gain = g * _leaf(g, w) + rest * _leaf(rest, left)
        at = int(np.argmax(gain)) + 1
        if gain[at - 1] > gradient.sum() * _leaf(gradient.sum(), weight.sum()) + 1e-9:
            return np.concatenate([_tree(gradient[:at], weight[:at], depth - 1), _tree(gradient[at:], weight[at:], depth - 1)])
    return np.full(len(gradient), _leaf(gradient.sum(), weight.sum()))


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of a two-way table into four parts: its gain, and a step for each cell."""
    g, w = (np.pad(x, ((1, 0), (1, 0))).cumsum(0).cumsum(1) for x in (gradient, weight))
    i, j = np.arange(1, len(gradient)), np.arange(1, gradient.shape[1])
    def parts(t):
        a, b, c, d = t[np.ix_(i, j)], t[i, -1][:, None], t[-1, j][None], t[-1, -1]
        return a, b - a, c - a, d - b - c + a
    steps = [_leaf(x, y) for x, y in zip(parts(g), parts(w))]
    gain = sum(x * s for x, s in zip(parts(g), steps))
    if not gain.size:
        return 0.0, np.zeros_like(gradient)
    p, q = np.unravel_index(np.argmax(gain), gain.shape)
    step = np.empty_like(gradient)
    step[:p + 1, :q + 1], step[:p + 1, q + 1:], step[p + 1:, :q + 1], step[p + 1:, q + 1:] = (s[p, q] for s in steps)
    return float(gain[p, q]), step


def fit_measures(x: np.ndarray, y: np.ndarray) -> Model:
    """The model for rows of measures with labels 0 and 1, both of which occur."""
    cuts = [np.unique(np.quantile(c, np.arange(1, BINS) / BINS)) for c in x.T]
    coarse = [np.unique(np.quantile(c, np.arange(1, PAIR_BINS) / PAIR_BINS)) for c in x.T]
    bins = [np.searchsorted(c, v, "right") for c, v in zip(cuts, x.T)]
    wide = [np.searchsorted(c, v, "right") for c, v in zip(coarse, x.T)]
    tables = [np.zeros(len(c) + 1) for c in cuts]
    constant = float(np.log(y.mean() / (1 - y.mean())))
    z = np.full(len(y), constant)

    def rest() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-z))
        return y - p, p * (1 - p)

    for _ in range(ROUNDS):
        for i, own in enumerate(bins):
            g, w = rest()
            step = RATE * _tree(np.bincount(own, g, len(tables[i])), np.bincount(own, w, len(tables[i])))
            tables[i] += step
            z += step[own]

    def table(i: int, j: int, values: np.ndarray) -> np.ndarray:
        shape = len(coarse[i]) + 1, len(coarse[j]) + 1
        return np.bincount(wide[i] * shape[1] + wide[j], values, shape[0] * shape[1]).reshape(shape)

    g, w = rest()
    ranked = sorted(((_quadrants(table(i, j, g), table(i, j, w))[0], i, j) for i in range(len(cuts)) for j in range(i)), reverse=True)
    pairs = [(i, j, coarse[i], coarse[j], np.zeros((len(coarse[i]) + 1, len(coarse[j]) + 1))) for _, i, j in ranked[:PAIRS]]
    for _ in range(ROUNDS // 3):
        for i, j, _, _, entries in pairs:
            g, w = rest()
            step = RATE * _quadrants(table(i, j, g), table(i, j, w))[1]
            entries += step
            z += step[wide[i], wide[j]]
    return Model(constant, cuts, tables, pairs)


def fit(labelled: DataFrame, text: str = "text", label: str = "quality", key: str = "doc_id",
        max_rows: int = SAMPLE_ROWS) -> Model:
    """Fit on at most ``max_rows`` labelled rows, the first in the order of a hash of their key.

    Rows without a label are left out; a null text is an empty one; rows with equal keys count
    once.  With no row every score is 0, with one label only every score is that label.
    """
    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        x = measures(texts)
        return arrays.lists(pa.array(x.ravel()), np.full(len(x), x.shape[1]))

    chosen = labelled.where(F.col(label).isNotNull()).select(
        F.xxhash64(F.col(key).cast("string")).alias("_order"), F.col(text).alias("_text"),
        F.col(label).cast("int").alias("_label"))
    bound = chosen.select("_order").orderBy("_order").limit(max_rows).agg(F.max("_order")).first()[0]
    rows = [] if bound is None else chosen.where(F.col("_order") <= bound).select(
        "_order", "_label", measured("_text").alias("_x")).groupBy("_order").agg(
        F.max(F.struct("_label", "_x")).alias("_row")).orderBy("_order").select("_row.*").collect()
    y = np.array([r._label for r in rows], float)
    if not len(y) or y.min() == y.max():
        return Model(np.inf if len(y) and y[0] else -np.inf, [], [], [])
    return fit_measures(np.array([r._x for r in rows]), y)


def score(docs: DataFrame, model: Model, text: str = "text", into: str = "quality") -> DataFrame:
    """``docs`` with a column ``into``: how likely the whole text is a good one, from 0 to 1.

    Null texts are scored as empty ones.  All rows and columns stay; a column already named
    ``into`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(shared.value.scores(measures(texts)), pa.float64())

    return docs.withColumn(into, scores.asNondeterministic()(F.col(text)))
