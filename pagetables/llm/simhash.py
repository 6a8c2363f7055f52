"""Near-duplicate texts by 64-bit SimHash fingerprints and a hierarchical index in Gray order.

Distinct fingerprints are dealt to groups that agree in about half of their bits: two
fingerprints that differ in at most two bits agree in one of three bands, and in one third
of the bits outside it.  In a task, fingerprints stand in Gray order, so neighbours share
bits.  The index keeps the bits that a run of them shares in an upper node, and a search
drops the whole run when these alone differ too much.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetables.llm import arrays
from pagetables.llm.components import connected_components, local_roots
from pagetables.session import scratch_dir

SHINGLE_WORDS = 3
DIFFERENT_BITS = 2
SEED = 42
FANOUT = 16
CHUNK = 1 << 16
_ALL = np.uint64(2**64 - 1)
_LANES = np.uint64(0x0001000100010001)
_LANE_ROOM = 60_000


def _shingle_hashes(part: arrays.Slice, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each shingle of each row, and where each row's hashes start (one more at the end)."""
    data = arrays.LOWER[part.data]
    found = arrays.words(part, arrays.NOT_SPACE)
    # One space after each word instead of whatever stood there: a shingle is then one run of bytes.
    keep = arrays.NOT_SPACE[data]
    after = found.ends[found.ends < len(data)]
    after = after[~keep[after]]
    data[after] = 32
    keep[after] = True
    place = np.cumsum(keep) - 1
    text = data[keep].tobytes()
    n_words = np.diff(found.rows)
    n = np.where(n_words > 0, np.maximum(n_words - size + 1, 1), 0)
    rows = np.concatenate([[0], np.cumsum(n)])
    first = np.arange(rows[-1]) - np.repeat(rows[:-1] - found.rows[:-1], n)
    last = np.minimum(first + size, np.repeat(found.rows[1:], n)) - 1
    starts, ends = place[found.starts[first]], place[found.ends[last] - 1] + 1
    digest = xxhash.xxh64_intdigest
    hashes = [digest(text[a:b], SEED) for a, b in zip(starts.tolist(), ends.tolist())]
    return np.array(hashes, np.uint64), rows


def _majorities(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each row, the bits that are set in over half of its hashes."""
    n = np.diff(rows)
    out = np.zeros(len(n), np.uint64)
    full = np.flatnonzero(n)
    if not len(full):
        return out
    # Four bits are counted at once in lanes of 16 bits, so long rows are counted in pieces.
    pieces = np.concatenate([np.arange(rows[r], rows[r + 1], _LANE_ROOM) for r in full])
    owner = np.searchsorted(rows[full], pieces, "right") - 1
    for bit in range(16):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, pieces)
        for lane in range(4):
            counts = np.bincount(owner, ((lanes >> np.uint64(16 * lane)) & np.uint64(0xFFFF)).astype(float), len(full))
            out[full] |= (2 * counts > n[full]).astype(np.uint64) << np.uint64(bit + 16 * lane)
    return out


def with_fingerprints(docs: DataFrame, text: str = "text", into: str = "fingerprint",
                      shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the SimHash of each text (A-Z in lower case, words ended by ASCII white space).

    A text of fewer words than a shingle is one shingle.  Null texts and texts without words
    have fingerprint 0.
    """
    @F.arrow_udf("bigint")
    def prints(texts: pa.Array) -> pa.Array:
        parts = [_majorities(*_shingle_hashes(part, shingle)) for part in arrays.slices(texts)]
        return pa.array(np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64))

    return docs.withColumn(into, prints.asNondeterministic()(F.col(text)))


def _masks() -> list[int]:
    """Nine sets of bits; fingerprints that differ in two bits or fewer agree in one of them."""
    def thirds(bits: list[int]) -> list[list[int]]:
        cuts = [len(bits) * i // 3 for i in range(4)]
        return [bits[a:b] for a, b in zip(cuts, cuts[1:])]

    bits = list(range(64))
    return [sum(1 << b for b in band + part) for band in thirds(bits)
            for part in thirds([b for b in bits if b not in band])]


def _gray_rank(x: np.ndarray) -> np.ndarray:
    """The place of each number in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        x = x ^ (x >> np.uint64(shift))
    return x


def _index(prints: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Levels from the fingerprints up: each node's bits, and which of them its parent doesn't already hold."""
    bits, shared, levels = prints, np.full(len(prints), _ALL), []
    while True:
        if len(bits) <= FANOUT:
            return [*levels, (bits, shared)]
        starts = np.arange(0, len(bits), FANOUT)
        first = np.repeat(bits[starts], FANOUT)[:len(bits)]
        above = np.bitwise_and.reduceat(shared & ~(bits ^ first), starts)
        levels.append((bits, shared & ~np.repeat(above, FANOUT)[:len(bits)]))
        bits, shared = bits[starts], above


def close_pairs(prints: np.ndarray, equal: int, most: int = DIFFERENT_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places in ``prints`` (in Gray order) that differ in at most ``most`` bits, none of them in ``equal``."""
    levels, equal = _index(prints), np.uint64(equal)
    width = FANOUT ** np.arange(len(levels))
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for start in range(0, len(prints), 8192):
        block = np.arange(start, min(start + 8192, len(prints)))
        top = len(levels[-1][0])
        query, node, apart = np.repeat(block, top), np.tile(np.arange(top), len(block)), np.zeros(len(block) * top, np.uint8)
        for level in range(len(levels) - 1, -1, -1):
            bits, own = levels[level]
            different = (prints[query] ^ bits[node]) & own[node]
            apart = apart + np.bitwise_count(different)
            near = (apart <= most) & (different & equal == 0) & ((node + 1) * width[level] - 1 > query)
            query, node, apart = query[near], node[near], apart[near]
            if level:
                below = len(levels[level - 1][0])
                node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                query, apart = np.repeat(query, FANOUT), np.repeat(apart, FANOUT)
                inside = node < below
                query, node, apart = query[inside], node[inside], apart[inside]
        left.append(query)
        right.append(node)
    return np.concatenate(left), np.concatenate(right)


def _links(most: int, masks: list[int]):
    """Links of each group in a partition, which comes sorted by mask and key."""
    def found(mask: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        for m in np.unique(mask):
            own = prints[mask == m]
            key = own & np.uint64(masks[m])
            own = own[np.lexsort((_gray_rank(own), key))]
            a, b = close_pairs(own, masks[m], most)
            root = local_roots(a, b, len(own))
            moved = np.flatnonzero(root != np.arange(len(own)))
            yield pa.RecordBatch.from_arrays([pa.array(own[moved].view(np.int64)), pa.array(own[root[moved]].view(np.int64))],
                                             ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mask, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            mask = np.concatenate([mask, batch.column(0).to_numpy().astype(np.int64)])
            prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
            if len(prints) >= CHUNK:  # up to the last change of group; the rest waits for its other rows
                key = prints & np.array(masks, np.uint64)[mask]
                change = np.flatnonzero((np.diff(key) != 0) | (np.diff(mask) != 0))
                if len(change):
                    cut = change[-1] + 1
                    yield from found(mask[:cut], prints[:cut])
                    mask, prints = mask[cut:], prints[cut:]
        if len(prints):
            yield from found(mask, prints)

    return run


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = SHINGLE_WORDS,
                    most: int = DIFFERENT_BITS) -> DataFrame:
    """(key, fingerprint, component) for each row: the smallest key reachable over close fingerprints.

    Fingerprints link when they differ in at most ``most`` bits (0 to 2).  Equal fingerprints
    are one node, so thousands of copies cost one.  Repeated rows stay; a null key gets a
    component like any other row, and names one only when no row of it has a key (then null).
    """
    if not 0 <= most <= DIFFERENT_BITS:
        raise ValueError("the bands find differences of two bits at most")
    spark = docs.sparkSession
    path = scratch_dir(spark, "fingerprints")
    with_fingerprints(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), shingle=shingle).select(
        "key", "fingerprint").write.parquet(path)
    rows = spark.read.parquet(path)
    nodes = rows.groupBy("fingerprint").agg(F.min("key").alias("low"))
    masks = _masks()
    signed = [m - 2**64 if m >= 2**63 else m for m in masks]
    groups = nodes.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("mask"), F.col("fingerprint").alias("print"),
                 F.col("fingerprint").bitwiseAND(F.lit(m)).alias("agree")) for i, m in enumerate(signed)])))
    links = groups.repartition("mask", "agree").sortWithinPartitions("mask", "agree").select("mask", "print").mapInArrow(
        _links(most, masks), "a bigint, b bigint")
    found = connected_components(links).withColumnRenamed("node", "fingerprint")
    named = nodes.join(found, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    lowest = named.groupBy("component").agg(F.min("low").alias("low"))
    named = named.drop("low").join(lowest, "component").select("fingerprint", F.col("low").alias("component"))
    return rows.join(named, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component")
