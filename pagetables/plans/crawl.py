"""Reports on the crawl itself, computed from the captures table.

All of these aggregate per (url, crawl_date) first, on narrow columns only, and then
per (crawl_date, kind); bodies never cross a shuffle except where a page must be parsed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetables.functions.dates import utc_date
from pagetables.functions.numbers import page_count
from pagetables.functions.urls import HTML_KINDS, PAGE_NUMBER, budget_of
from pagetables.operators.attempts import choose_attempt, first_valid_attempt, usable_flags
from pagetables.operators.keyvalue import kv_lines as kv_long
from pagetables.operators.markup import css_path, tidy_html, with_fields
from pagetables.plans import base
from pagetables.sources.captures import decode_body, has_body, integer_text, json_object, narrow, with_kind

REPLACEMENT = "�"
_MICROS_PER_DAY = 86_400_000_000


def run_report(captures: DataFrame) -> DataFrame:
    """Per (crawl_date, kind): requests, usable within budget, failed, rows and fetch span."""
    f = usable_flags(captures)
    per_url = f.groupBy("crawl_date", "kind", "url").agg(
        F.max((F.col("usable") & (F.col("attempt") <= F.col("budget"))).cast("int")).alias("_ok"),
        F.count(F.lit(1)).alias("_rows"),
        F.min("fetched_at").alias("_first"),
        F.max("fetched_at").alias("_last"),
    )
    return per_url.groupBy("crawl_date", "kind").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("_ok").cast("bigint").alias("ok"),
        (F.count(F.lit(1)) - F.sum("_ok")).cast("bigint").alias("failed"),
        F.sum("_rows").cast("bigint").alias("captures"),
        F.min("_first").alias("first_fetch"),
        F.max("_last").alias("last_fetch"),
    )


def retry_histogram(captures: DataFrame) -> DataFrame:
    """Per kind: how many (url, crawl_date) requests needed each number of tries (null: never)."""
    groups = with_kind(narrow(captures, "url", "crawl_date").distinct())
    chosen = first_valid_attempt(captures).select("url", "crawl_date", F.col("attempt").alias("tries"))
    return groups.join(chosen, ["url", "crawl_date"], "left").groupBy("kind", "tries").agg(
        F.count(F.lit(1)).alias("requests")
    )


def late_captures(captures: DataFrame) -> DataFrame:
    """Captures that arrived after their crawl day (UTC), per day and kind, with the worst delay."""
    df = with_kind(narrow(captures, "url", "attempt", "crawl_date", "fetched_at"))
    late = df.where(utc_date("fetched_at") > F.col("crawl_date"))
    day_end = (F.unix_date("crawl_date").cast("bigint") + 1) * F.lit(_MICROS_PER_DAY)
    return late.groupBy("crawl_date", "kind").agg(
        F.count_distinct("url", "attempt").alias("late"),
        F.floor((F.max(F.unix_micros("fetched_at")) - day_end) / F.lit(1_000_000)).cast("bigint").alias("max_delay_s"),
    )


def duplicate_captures(captures: DataFrame) -> DataFrame:
    """(url, attempt, crawl_date) keys stored more than once, with their copy counts."""
    return (
        captures.groupBy("url", "attempt", "crawl_date")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def charset_check(captures: DataFrame) -> DataFrame:
    """Captures whose body does not decode cleanly under its declared (or default) charset."""
    text = decode_body()
    bad = (F.length(text) - F.length(F.replace(text, F.lit(REPLACEMENT), F.lit("")))).cast("bigint")
    rows = captures.where(F.col("body").isNotNull()).select(
        "url", "attempt", "crawl_date", F.col("charset").alias("declared"), bad.alias("bad"),
        F.is_valid_utf8(F.col("body").cast("string")).alias("utf8_ok"),
    )
    return rows.where(F.col("bad") > 0).dropDuplicates(["url", "attempt", "crawl_date"])


def approx_body_size_quantiles(captures: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per kind: exact count and approximate median and 95th percentile of body bytes."""
    df = with_kind(narrow(captures, "url", "body")).where(F.col("body").isNotNull())
    q = F.percentile_approx(F.octet_length("body"), [0.5, 0.95], accuracy)
    return df.groupBy("kind").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "kind", "n", F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p95")
    )


def approx_distinct_sites(captures: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per crawl day: estimated distinct info-page and personal-site URLs (HyperLogLog++)."""
    df = with_kind(narrow(captures, "url", "crawl_date")).where(F.col("kind").isin("info", "site"))
    return df.groupBy("crawl_date", "kind").agg(F.approx_count_distinct("url", rsd).alias("distinct_urls"))


def expand_pages(captures: DataFrame) -> DataFrame:
    """Every page request implied by a usable first page of the paged list endpoints."""
    df = with_kind(narrow(captures, "url", "attempt", "crawl_date", "charset", "body"))
    first = df.where(
        (F.col("kind").isin("article_page", "gift_page") & F.col("url").endswith("p=1"))
        | ((F.col("kind") == "vote_page") & F.col("url").contains("&num=1&"))
    ).withColumn("budget", budget_of("kind"))
    text = decode_body()
    v = json_object(text)
    usable = has_body() & (F.col("kind") == "gift_page") | v.isNotNull()
    n = (
        F.when(F.col("kind") == "article_page", integer_text(F.try_variant_get(v, "$.pageInfo.pages", "string")))
        .when(F.col("kind") == "vote_page", integer_text(F.try_variant_get(v, "$.data.pageInfo.totalPage", "string")))
        .otherwise(page_count(text))
    )
    chosen = choose_attempt(first, ["url"], valid=usable, budget=F.col("budget"), carry={"n": n})
    lists = chosen.select(F.col("url").alias("first_url"), "n")
    out = base.list_pages(lists, captures, lambda page: F.regexp_replace("first_url", F.lit(PAGE_NUMBER), page)).drop("n")
    seen = captures.select("url").distinct().withColumn("captured", F.lit(True))
    return out.join(seen, "url", "left").select(
        "first_url", "page", "url", F.coalesce(F.col("captured"), F.lit(False)).alias("captured")
    )


def html_attempts(captures: DataFrame, kinds=HTML_KINDS) -> DataFrame:
    """Every usable capture of HTML kinds within its budget, as XHTML in ``xml``.

    Read what is needed from each page first, then keep the first attempt with
    :func:`first_attempts`.  Failed attempts have no body, so few pages are read in vain, and
    no page is sorted or shuffled.
    """
    df = with_kind(narrow(captures, "url", "attempt", "crawl_date", "charset", "body")).where(F.col("kind").isin(*kinds))
    return df.where(has_body() & (F.col("attempt") <= budget_of("kind"))).select(
        "url", "crawl_date", "attempt", tidy_html(decode_body()).alias("xml"))


def first_attempts(pages: DataFrame, fields: Mapping[str, Column]) -> DataFrame:
    """(url, crawl_date) and the fields of each request's first attempt among ``pages``."""
    return choose_attempt(pages, ["url", "crawl_date"], valid=F.lit(True), budget=F.col("attempt"), carry=fields).drop("attempt")


def page_hrefs(captures: DataFrame) -> DataFrame:
    """The link targets of every chosen HTML page, in document order: url, crawl_date and ``hrefs``."""
    return first_attempts(html_attempts(captures), {"hrefs": F.xpath("xml", F.lit("//a[@href]/@href"))})


def extract_links(captures: DataFrame) -> DataFrame:
    """Every link target of every chosen HTML page, in document order (``pos`` from 1)."""
    return page_hrefs(captures).select(
        "url", "crawl_date", F.posexplode("hrefs").alias("_p", "href")
    ).select("url", "crawl_date", (F.col("_p") + 1).cast("int").alias("pos"), "href")


def statistics_blocks(captures: DataFrame) -> DataFrame:
    """The text of each personal site's statistics list: url, crawl_date and ``block``."""
    pages, vals = with_fields(html_attempts(captures, ("site",)), "xml", {"stats": css_path("ul.space_statistics")})
    return first_attempts(pages, {"block": vals["stats"]})


def kv_lines(captures: DataFrame) -> DataFrame:
    """Every label and value of the personal-site statistics lists, unknown labels included."""
    return kv_long(statistics_blocks(captures), "block", ["url", "crawl_date"])
