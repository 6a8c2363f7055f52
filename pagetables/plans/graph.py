"""Pages reachable from the seed lists by following links between captured pages.

Breadth-first search as a loop of joins: each round joins the frontier to the link
table, removes pages already reached, and cuts the lineage with a reliable checkpoint so
the plan does not grow with the number of rounds.  The number of rounds is the largest
link distance, not the number of pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetables.functions.text import build_url
from pagetables.plans.crawl import page_hrefs
from pagetables.session import checkpoint_root


def absolute(href, page_url) -> F.Column:
    """'//x' -> 'https://x'; '/x' -> the page's scheme and host + '/x'; others unchanged."""
    h = F.col(href) if isinstance(href, str) else href
    origin = F.regexp_extract(F.col(page_url) if isinstance(page_url, str) else page_url, r"^(https?://[^/]+)", 1)
    return (
        F.when(h.startswith("//"), F.concat(F.lit("https:"), h))
        .when(h.startswith("/"), F.concat(origin, h))
        .otherwise(h)
    )


def link_edges(captures: DataFrame) -> DataFrame:
    """Distinct (src, dst) links between captured URLs, from the chosen HTML pages."""
    links = page_hrefs(captures).select("url", F.explode("hrefs").alias("href"))
    edges = links.select(F.col("url").alias("src"), absolute("href", "url").alias("dst")).distinct()
    known = captures.select(F.col("url").alias("dst")).distinct()
    return edges.join(known, "dst", "left_semi")


def reachable_pages(doctor_list: DataFrame, daily_list: DataFrame, captures: DataFrame) -> DataFrame:
    """Every captured URL reachable from the seeds, with its shortest link distance."""
    spark = captures.sparkSession
    checkpoint_root(spark)
    known = captures.select("url").distinct()
    starts = (
        doctor_list.select(build_url("https:", F.col("url")).alias("url"))
        .unionByName(daily_list.select(F.col("homepage").alias("url")))
        .where(F.col("url").isNotNull()).distinct()
        .join(known, "url", "left_semi")
    )
    edges = link_edges(captures).checkpoint()
    reached = frontier = starts.withColumn("depth", F.lit(0)).checkpoint()
    depth = 0
    while not frontier.isEmpty():
        depth += 1
        nxt = (
            frontier.select(F.col("url").alias("src")).join(edges, "src")
            .select(F.col("dst").alias("url")).distinct()
            .join(reached.select("url"), "url", "left_anti")
            .withColumn("depth", F.lit(depth))
        ).checkpoint()
        reached = reached.unionByName(nxt)  # each round's pages are stored once, by its own checkpoint
        frontier = nxt
    return reached.select("url", F.col("depth").cast("int").alias("depth"))
