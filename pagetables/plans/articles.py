"""Articles: each listed doctor's articles from the paged article-list JSON.

Page 1 gives the page count; each page's ``content`` is an HTML fragment of ``<li>``
items.  Items are extracted page by page (never by concatenating a doctor's pages into
one row), so a prolific doctor does not make one huge record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetables.functions.dates import normalise_date, utc_date
from pagetables.functions.numbers import scale_wan
from pagetables.functions.urls import ARTICLE_PAGES, DEFAULT_BUDGET, article_page_url, doctor_id_from_seed_url
from pagetables.operators.markup import extract_records
from pagetables.operators.rows import distinct_rows
from pagetables.plans.base import FEW_PAGES, JobResult, captures_for, list_pages, pending_of, resolve
from pagetables.sources.captures import integer_text, json_object

COLUMNS = ["doctor_name", "doctor_id", "article_link", "article_title", "label", "article_time",
           "read_account", "date"]

# Fields of one article item, relative to its <li>.
ITEM_PATHS = {
    "article_link": "/li/a/@href",
    "article_title": '/li/a/p[@class="l-title"]/text()',
    "label": '/li/a/div[@class="l-label"]/span[@class="l-l-pay"]/text()',
    "_time": '/li/a/div[@class="l-info"]/div[@class="l-i-publish fl"]/span/text()',
    "_reads": '/li/a/div[@class="l-info"]/div[@class="l-i-ear fr"]/span[@class="l-i-e-number"]/span/text()',
}


def seeds_of(doctor_list: DataFrame) -> DataFrame:
    """Distinct (name, url, doctor_id) seeds with the id taken from the profile URL."""
    d = distinct_rows(doctor_list, ["name", "url", "doctor_id"])
    return d.select(F.col("name").alias("doctor_name"), doctor_id_from_seed_url("url").alias("doctor_id"))


def _chosen_pages(captures: DataFrame) -> DataFrame:
    # parse each body once into a column; the validity test and the fields read it
    caps = captures_for(captures, "article_page", prefix=ARTICLE_PAGES).withColumn("_v", json_object(F.decode(F.col("body"), "UTF-8")))
    v = F.col("_v")
    return resolve(
        caps, valid=v.isNotNull(), budget=DEFAULT_BUDGET,
        carry={
            "fetched_at": F.col("fetched_at"),
            "n": integer_text(F.try_variant_get(v, "$.pageInfo.pages", "string")),
            "content": F.try_variant_get(v, "$.content", "string"),
        },
    )


def names_by_doctor(seeds: DataFrame) -> DataFrame:
    """One row per doctor id: the seed names listed for it (nulls kept), as an array.

    Carrying this small array from the one-row-per-doctor stage through the page rows
    means item rows never meet the seeds in a join on doctor id, where a very active
    doctor would put a large share of all rows into one task.
    """
    return seeds.where(F.col("doctor_id").isNotNull()).groupBy("doctor_id").agg(
        F.collect_list(F.struct("doctor_name")).alias("_names"))


def with_names(df: DataFrame) -> DataFrame:
    """One row per seed name of each row's doctor (drops the carried array)."""
    return df.withColumn("_n", F.explode("_names")).withColumn("doctor_name", F.col("_n.doctor_name")).drop(
        "_names", "_n")


def _plan(doctor_list: DataFrame, captures: DataFrame):
    seeds = seeds_of(doctor_list)
    ids = names_by_doctor(seeds)
    req1 = ids.withColumn("url", article_page_url("doctor_id", F.lit(1)))
    caps = captures_for(captures, "article_page", ("url",), ARTICLE_PAGES)
    captured1 = req1.join(caps.distinct(), "url", "left_semi")
    chosen = _chosen_pages(captures)
    stub_reason = (
        F.when(F.col("_found").isNull(), F.lit("no_page_count"))
        .when(F.col("n").isNull(), F.lit("no_page_count"))
        .when(F.col("n") == 0, F.lit("zero_pages"))
    )
    first = captured1.join(chosen.select("url", "n", F.lit(True).alias("_found")), "url", "left")
    stubs = first.select("doctor_id", "_names", stub_reason.alias("reason")).where(F.col("reason").isNotNull())
    lists = (first.select("doctor_id", "_names", "n"), caps, lambda page: article_page_url("doctor_id", page))
    pages = list_pages(*lists)
    got = list_pages(*lists, most=FEW_PAGES).join(chosen.select("url", "fetched_at", "content"), "url")
    return seeds, req1, pages, got, stubs


def articles(doctor_list: DataFrame, captures: DataFrame) -> JobResult:
    seeds, req1, pages, got, stubs = _plan(doctor_list, captures)
    # A doctor whose valid pages hold no '<div' at all gets no row (not even a stub).  Those
    # doctors are few, so the anti join is broadcast once their count is known at run time.
    with_div = got.groupBy("doctor_id").agg(F.max(F.col("content").contains("<div").cast("int")).alias("_div"))
    unmarked = with_div.where(F.col("_div") == 0).select("doctor_id")
    items = extract_records(
        got.join(unmarked, "doctor_id", "left_anti").select("doctor_id", "_names", "page", "fetched_at", "content"),
        "content", "li", ITEM_PATHS,
    )
    as_of = utc_date("fetched_at")
    items = items.select(
        "doctor_id", "_names", "article_link", "article_title", "label",
        normalise_date(F.col("_time"), as_of).alias("article_time"),
        scale_wan(F.col("_reads")).alias("read_account"),
        as_of.alias("date"),
    )
    rows = with_names(items).select(*COLUMNS)
    stub_rows = with_names(stubs).select(
        "doctor_name", "doctor_id",
        *[F.lit(None).cast(t).alias(c) for c, t in [
            ("article_link", "string"), ("article_title", "string"), ("label", "string"),
            ("article_time", "date"), ("read_account", "bigint"), ("date", "date")]],
    )
    caps = captures_for(captures, "article_page", ("url",), ARTICLE_PAGES)
    pending = pending_of(req1.select("url").unionByName(pages.select("url")), caps)
    return JobResult(rows=rows.unionByName(stub_rows), rejects=stubs.drop("_names"), pending=pending)


def article_stubs(doctor_list: DataFrame, captures: DataFrame) -> DataFrame:
    """Doctors with a captured page 1 but no usable page count, or a count of 0."""
    _, _, _, _, stubs = _plan(doctor_list, captures)
    return with_names(stubs).select("doctor_name", "doctor_id", "reason").distinct()
