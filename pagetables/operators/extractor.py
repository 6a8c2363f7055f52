"""Apply a caller's page-to-rows function to every chosen page, isolating failures.

The function runs in Python over Arrow batches (``mapInPandas``); each page is handled on
its own, so one page raising never loses its neighbours: it becomes a row with the error
message and nulls elsewhere.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetables.functions.urls import budget_of
from pagetables.operators.attempts import choose_attempt
from pagetables.sources.captures import decode_body, generic_usable, narrow, with_kind

PageFn = Callable[[str, str], Iterable[dict]]


def chosen_pages(captures: DataFrame, url_filter: Column | None = None) -> DataFrame:
    """(url, crawl_date, text) of the capture first_valid_attempt picks per group."""
    df = with_kind(narrow(captures, "url", "attempt", "crawl_date", "charset", "body"))
    if url_filter is not None:
        df = df.where(url_filter)
    chosen = choose_attempt(df.withColumn("budget", budget_of("kind")), ["url", "crawl_date"],
                            valid=generic_usable(), budget=F.col("budget"), carry=["charset", "body"])
    return chosen.select("url", "crawl_date", decode_body().alias("text"))


def apply_extractor(pages: DataFrame, fn: PageFn, schema: T.StructType) -> DataFrame:
    """Rows of ``fn(url, text)`` for every page, plus ``error`` (null on success).

    ``schema`` declares the function's own fields; ``url`` and ``crawl_date`` of the page
    are added in front.  A page whose call raises yields one row with the message.
    """
    fields = [f.name for f in schema.fields]
    out_schema = T.StructType(
        [T.StructField("url", T.StringType()), T.StructField("crawl_date", T.DateType())]
        + [f for f in schema.fields if f.name not in ("url", "crawl_date")]
        + [T.StructField("error", T.StringType())]
    )
    names = [f.name for f in out_schema.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for url, day, text in zip(pdf["url"], pdf["crawl_date"], pdf["text"]):
                try:
                    produced = list(fn(url, text))
                except Exception as exc:  # the failure is the result for this page
                    rows.append({"url": url, "crawl_date": day, "error": str(exc)})
                    continue
                for r in produced:
                    row = {k: r.get(k) for k in fields}
                    row.update({"url": url, "crawl_date": day, "error": None})
                    rows.append(row)
            yield pd.DataFrame(rows, columns=names)

    return pages.select("url", "crawl_date", "text").mapInPandas(run, out_schema)
