"""Page-level tables: the extraction operators applied to every chosen page of one kind.

The jobs in this package combine these steps with seeds, page counts and casts.  The
functions here expose each step on its own, one row per chosen page (or per record on a
page), so a data team can inspect raw extracted text before it is typed, or reuse a step
for a new field.  Pages are the captures :func:`first_valid_attempt` picks per
(url, crawl_date).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetables.functions.text import trim_ws
from pagetables.functions.urls import DEFAULT_BUDGET, profile_url, vote_page_url
from pagetables.operators.attempts import choose_attempt
from pagetables.operators.keyvalue import kv_pairs, pivot_pairs
from pagetables.operators.markup import extract_all_text, extract_records, with_fields
from pagetables.plans import articles as art_job
from pagetables.plans import daily
from pagetables.plans import hospitals as hosp_job
from pagetables.plans import votes as vote_job
from pagetables.plans.base import captures_for
from pagetables.plans.crawl import first_attempts, html_attempts
from pagetables.sources.captures import integer_text, json_object

# Class-selected fields of a personal site (tag.class chains).
SITE_CLASS_FIELDS = {k: daily.SITE_PATHS[k] for k in
                     ("attribution", "doc_group", "online_consult", "personal_dc", "oder", "doc_team")}


def info_page_fields(captures: DataFrame) -> DataFrame:
    """Every daily info page: the trimmed text of each field's first match, before casting."""
    pages, vals = with_fields(html_attempts(captures, ("info",)), "xml", daily.INFO_PATHS)
    return first_attempts(pages, {k: trim_ws(v) for k, v in vals.items()})


def hospital_labels(captures: DataFrame) -> DataFrame:
    """Every hospital page: the text of each grade label, in document order."""
    return first_attempts(html_attempts(captures, ("hospital",)), {"labels": extract_all_text("xml", *hosp_job.LEVELS)})


def site_class_fields(captures: DataFrame) -> DataFrame:
    """Every personal site: the fields selected by tag and class tokens, trimmed."""
    pages, vals = with_fields(html_attempts(captures, ("site",)), "xml", SITE_CLASS_FIELDS)
    return first_attempts(pages, {k: trim_ws(v) for k, v in vals.items()})


def site_statistics(captures: DataFrame) -> DataFrame:
    """Every personal site: its statistics list pivoted to one text column per known label.

    A repeated label keeps its last value, a missing one is null; unknown labels are
    left to the long table of :func:`pagetables.plans.crawl.kv_lines`.
    """
    pages, vals = with_fields(html_attempts(captures, ("site",)), "xml", {"stats": daily.SITE_PATHS["_stats"]})
    labels = {**daily.COUNT_LABELS, **daily.TEXT_LABELS}
    chosen = first_attempts(pages, {"stats": trim_ws(vals["stats"])})
    wide = pivot_pairs(kv_pairs("stats"), labels)
    return chosen.select("url", "crawl_date", *[c.alias(name) for name, c in wide.items()])


def _json_pages(captures: DataFrame, kind: str, path: str, as_type: str, name: str) -> DataFrame:
    """(url, crawl_date, name): one JSON field of each chosen page of a kind."""
    caps = captures_for(captures, kind).withColumn("_v", json_object(F.decode(F.col("body"), "UTF-8")))
    return choose_attempt(caps, ["url", "crawl_date"], valid=F.col("_v").isNotNull(), budget=DEFAULT_BUDGET,
                          carry={name: F.try_variant_get("_v", path, as_type)}).drop("attempt")


def article_items(captures: DataFrame) -> DataFrame:
    """Every article list page: one row per <li> item with its raw fields, in page order."""
    pages = _json_pages(captures, "article_page", "$.content", "string", "content")
    items = extract_records(pages, "content", "li", art_job.ITEM_PATHS)
    return items.select("url", "crawl_date", "pos", "article_link", "article_title", "label",
                        F.col("_time").alias("publish_text"), F.col("_reads").alias("reads_text"))


def article_pages_with_items(captures: DataFrame) -> DataFrame:
    """Article list pages whose content holds markup ('<div'); the others have no items."""
    pages = _json_pages(captures, "article_page", "$.content", "string", "content")
    return pages.where(F.col("content").contains("<div")).select("url", "crawl_date")


def vote_items(captures: DataFrame) -> DataFrame:
    """Every vote list page: one row per element of data.list, with its parent page."""
    pages = _json_pages(captures, "vote_page", "$.data.list", vote_job.VOTE_ITEM, "items")
    return pages.select("url", "crawl_date", F.posexplode("items").alias("_p", "it")).select(
        "url", "crawl_date", (F.col("_p") + 1).cast("int").alias("pos"),
        F.col("it.typeDesc").alias("category"), F.col("it.effect").alias("effect"),
        F.col("it.attitude").alias("attitude"), integer_text(F.col("it.postCnt")).alias("reply_no"),
        F.col("it.time").alias("time_text"), F.col("it.jsdetailurl").alias("vote_url"))


def resolve_profiles(doctor_list: DataFrame, captures: DataFrame) -> DataFrame:
    """Each distinct profile request of the doctor list paired with its chosen response.

    status is 'resolved' (a capture with a body within 12 attempts), 'failed' (captured,
    none usable) or 'pending' (no capture at all); attempt and fetched_at are the chosen
    capture's.
    """
    req = doctor_list.select(profile_url("url").alias("url")).where(F.col("url").isNotNull()).distinct()
    caps = captures_for(captures, "profile", ("url", "attempt", "crawl_date", "fetched_at", "body"))
    chosen = choose_attempt(caps, ["url"], valid=F.col("body").isNotNull() & (F.octet_length("body") > 0),
                            budget=DEFAULT_BUDGET, carry=["fetched_at"])
    seen = caps.select("url").distinct().withColumn("_seen", F.lit(True))
    out = req.join(chosen, "url", "left").join(seen, "url", "left")
    status = (F.when(F.col("attempt").isNotNull(), F.lit("resolved"))
              .when(F.col("_seen"), F.lit("failed")).otherwise(F.lit("pending")))
    return out.select("url", "attempt", "fetched_at", status.alias("status"))


def vote_period_requests(doctor_list: DataFrame, captures: DataFrame) -> DataFrame:
    """First vote-list page request of each doctor with vote keys, for both periods."""
    keys, _, _ = vote_job.vote_keys_of(doctor_list, captures)
    periods = doctor_list.sparkSession.createDataFrame([(k,) for k in vote_job.PERIODS], "period int")
    # two periods: a fixed two-row table, so broadcasting it is bounded
    plans = keys.where(F.col("doctor_id").isNotNull()).crossJoin(F.broadcast(periods))
    return plans.select("doctor_id", "period", vote_page_url("period", "pinyin", "vote_doctor_id", F.lit(1)).alias("url"))
