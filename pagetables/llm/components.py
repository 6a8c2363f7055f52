"""Connected components of a link table, and of the links found inside one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetables.session import scratch_dir


def local_roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For links a[i]-b[i] among the numbers 0 to n-1: the smallest number each one reaches."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b) but each component's smallest one.

    ``component`` is the smallest node reachable.  Each round points the neighbours of a node
    to the smallest of them, first the larger neighbours, then the smaller ones, until every
    node points to its component's smallest.  Rounds grow with the logarithm of the longest
    chain; each is written to the shared checkpoint folder, so no lineage builds up.  No row
    is written for a link from a node to itself, so an empty result means no links.
    """
    spark = links.sparkSession
    path = scratch_dir(spark, "components")
    edges, before = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b"), None
    for step in range(100):
        edges.distinct().write.parquet(f"{path}/{step}")
        edges = spark.read.parquet(f"{path}/{step}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = smaller.union(low)
    raise RuntimeError("the links did not settle in 100 rounds")
