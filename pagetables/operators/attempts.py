"""Choosing one stored response per request among retries.

The crawler retried failed requests, so one URL may have many captures per crawl day.  A
job needs the earliest attempt within its budget that passes a validity test.  The choice
is one aggregation per group: the minimum of a struct ordered by (preference, attempt)
over the valid candidates.  Partial aggregation keeps at most one candidate per group and
map task before the shuffle, so response bodies are not all shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetables.sources.captures import generic_usable, narrow, with_budget, with_kind


def choose_attempt(
    df: DataFrame,
    keys: Sequence[str],
    valid: Column,
    budget: Column | int,
    carry: Sequence[str] | Mapping[str, Column],
    prefer: Column | None = None,
    count_tries: bool = False,
) -> DataFrame:
    """Per group of ``keys``: the lowest ``attempt`` <= ``budget`` whose row is ``valid``.

    ``prefer`` (smaller first) ranks valid candidates before the attempt number, e.g. a
    page with a name before one without.  ``carry`` names (or name -> expression) of the
    chosen row are returned alongside ``attempt``.  Groups without a valid candidate give
    no row.  With ``count_tries``, ``tries`` counts distinct attempt values up to and
    including the chosen one.
    """
    budget_c = budget if isinstance(budget, Column) else F.lit(budget)
    carry_map = dict(carry) if isinstance(carry, Mapping) else {c: F.col(c) for c in carry}
    fields = ([prefer.alias("_pref")] if prefer is not None else []) + [F.col("attempt").alias("attempt")]
    fields += [expr.alias(name) for name, expr in carry_map.items()]
    cand = F.when(valid & (F.col("attempt") <= budget_c), F.struct(*fields))
    aggs = [F.min(cand).alias("_best")]
    if count_tries:
        aggs.append(F.collect_set("attempt").alias("_attempts"))
    out = df.groupBy(*keys).agg(*aggs).where(F.col("_best").isNotNull())
    sel = [F.col(k) for k in keys] + [F.col("_best.attempt").alias("attempt")]
    sel += [F.col(f"_best.`{name}`").alias(name) for name in carry_map]
    if count_tries:
        sel.append(F.size(F.filter("_attempts", lambda a: a <= F.col("_best.attempt"))).cast("bigint").alias("tries"))
    return out.select(*sel)


def first_valid_attempt(captures: DataFrame) -> DataFrame:
    """Per (url, crawl_date): the earliest usable attempt within the kind's budget.

    Usable: a non-empty body, and one JSON object for article and vote list pages.
    Budgets: 9 for info pages and personal sites, 11 for gift pages, 12 otherwise.
    """
    df = with_budget(with_kind(narrow(captures, "url", "attempt", "crawl_date", "fetched_at", "charset", "body")))
    return choose_attempt(
        df,
        ["url", "crawl_date"],
        valid=generic_usable(),
        budget=F.col("budget"),
        carry=["fetched_at", "charset"],
        count_tries=True,
    ).select("url", "crawl_date", "attempt", "fetched_at", "charset", "tries")


def usable_flags(captures: DataFrame) -> DataFrame:
    """Captures with kind, budget and a generic usability flag; bodies dropped."""
    df = with_budget(with_kind(captures))
    return df.select(
        "url", "attempt", "crawl_date", "fetched_at", "error", "kind", "budget",
        generic_usable().alias("usable"),
    )


def failed_requests(captures: DataFrame) -> DataFrame:
    """(url, crawl_date) groups with no usable capture within budget.

    ``last_error`` is the error of the highest attempt (null when it carried a body);
    ``usable_later`` says whether a usable capture exists beyond the budget.
    """
    f = usable_flags(captures)
    ok_in_budget = f["usable"] & (f["attempt"] <= f["budget"])
    g = f.groupBy("url", "crawl_date").agg(
        F.max(ok_in_budget.cast("int")).alias("_ok"),
        F.count_distinct("attempt").alias("attempts"),
        F.max("attempt").alias("max_attempt"),
        F.max_by("error", "attempt").alias("last_error"),
        F.max((f["usable"] & (f["attempt"] > f["budget"])).cast("int")).alias("_later"),
    )
    return g.where(F.col("_ok") == 0).select(
        "url", "crawl_date", "attempts", "max_attempt", "last_error",
        (F.col("_later") == 1).alias("usable_later"),
    )
