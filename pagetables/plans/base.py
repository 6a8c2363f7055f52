"""Shared pieces of the jobs: result bundle, request resolution and pending requests."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetables.functions.urls import PAGE_NUMBER, URL_MARKS, list_of_page
from pagetables.operators.attempts import choose_attempt
from pagetables.sources.captures import with_kind

# Up to this page count every page of a list is a request; beyond it only captured pages are looked up.
MOST_PAGES = 10_000_000
# Where only stored pages matter, longer lists than this are looked up instead of written out.
FEW_PAGES = 1_000
_PAGES_AT_ONCE = 10_000


@dataclass
class JobResult:
    """A job's output table, the entities it had to reject and requests with no capture."""

    rows: DataFrame
    rejects: DataFrame
    pending: DataFrame


def captures_for(captures: DataFrame, kind: str, cols: Sequence[str] = ("url", "attempt", "crawl_date", "fetched_at", "charset", "body"),
                 prefix: str = "") -> DataFrame:
    """Captures of one response kind, only the needed columns.

    A stored ``kind`` column is used as it is, so staged captures are pruned to that kind's
    folders.  On the raw table the scan gets a plain test of the URL.  With ``prefix``, only
    URLs that start so are read, which skips row groups where a crawl's captures lie together.
    """
    if "kind" not in captures.columns:
        captures = captures.where(F.col("url").contains(URL_MARKS[kind]))
    if prefix:
        captures = captures.where(F.col("url").startswith(prefix))
    keep = list(cols) + (["kind"] if "kind" in captures.columns and "kind" not in cols else [])
    return with_kind(captures.select(*keep)).where(F.col("kind") == kind).drop("kind")


def resolve(
    captures: DataFrame,
    valid: Column,
    budget: int,
    carry: Sequence[str] | Mapping[str, Column],
    keys: Sequence[str] = ("url",),
    prefer: Column | None = None,
) -> DataFrame:
    """Per requested URL, the chosen capture (see :func:`choose_attempt`)."""
    return choose_attempt(captures, list(keys), valid=valid, budget=budget, carry=carry, prefer=prefer)


def pending_of(requests: DataFrame, captures: DataFrame, url_col: str = "url") -> DataFrame:
    """Distinct requested URLs that have no capture row at all."""
    req = requests.select(F.col(url_col).alias("url")).where(F.col("url").isNotNull()).distinct()
    return req.join(captures.select("url"), "url", "left_anti")


def expand_pages(df: DataFrame, n_col: str, page_col: str = "page", most: int = MOST_PAGES) -> DataFrame:
    """One row per page 1..n; none when n is null, below 1 (sequence(1, 0) is [1, 0]) or above ``most``.

    Pages are written out some thousands at a time, so a long list makes no long array.
    """
    n = F.col(n_col).cast("bigint")
    one, step = F.lit(1).cast("bigint"), F.lit(_PAGES_AT_ONCE).cast("bigint")
    firsts = df.withColumn("_from", F.explode(F.when(n.between(1, most), F.sequence(one, n, step))))
    return firsts.withColumn(page_col, F.explode(F.sequence("_from", F.least(F.col("_from") + step - 1, n)))).drop("_from")


def list_pages(lists: DataFrame, captures: DataFrame, url_of: Callable[[Column], Column], n_col: str = "n",
               most: int = MOST_PAGES) -> DataFrame:
    """The pages 1..n of each list, with ``page`` and ``url``.

    A damaged count can show more pages than anyone could ask for.  Of such a list only the
    captured pages up to n are taken, so that no stored page is lost.  ``captures`` needs the
    column url alone.  A job that reads the pages passes FEW_PAGES as ``most``: it needs no
    request without a capture, and one long list would keep a single task busy.
    """
    pages = expand_pages(lists, n_col, most=most).withColumn("url", url_of(F.col("page").cast("string")))
    stored = captures.select(F.col("url").alias("_url"), list_of_page("url").alias("_list"))
    # Page numbers are read after the join, from the few long lists alone.
    endless = lists.where(F.col(n_col) > most).withColumn("_list", url_of(F.lit(""))).join(stored, "_list").withColumn(
        "page", F.regexp_substr("_url", F.lit(PAGE_NUMBER)).try_cast("bigint")).where(F.col("page") <= F.col(n_col))
    return pages.unionByName(endless.withColumn("url", F.col("_url")).select(*pages.columns).distinct())
