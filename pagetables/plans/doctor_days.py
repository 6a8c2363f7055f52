"""The daily research panel: what a doctor's info page and personal site showed on each crawl day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetables.functions.text import id_from_url
from pagetables.plans.daily import info_seeds
from pagetables.plans.reports import doctor_affiliations

INFO_FIELDS = ("doc_name", "doc_hosp", "homepage", "see_ex_count", "tl_num", "gift_num", "hot", "total_patient",
               "patient_tw", "info_visit_total")
SITE_FIELDS = ("visit_total", "visit_yesterday", "article", "exam_yesterday", "exam_wechat", "exam_total", "patient_vote",
               "online_consult", "personal_dc", "oder", "doc_group", "doc_team")
# Counters that both pages show; the site's own get a prefix.
SHARED_FIELDS = ("total_patient", "tl_num", "gift_num")
COLUMNS = ("url", "crawl_date", "doctor_id", "doc_title", "hosp_id", *INFO_FIELDS, *SITE_FIELDS,
           *[f"site_{c}" for c in SHARED_FIELDS])


def doctor_day_panel(daily_list: DataFrame, captures: DataFrame, info: DataFrame, profiles: DataFrame,
                     affiliations: DataFrame) -> DataFrame:
    """One row per listed info page and crawl day, also for days on which a page failed.

    ``info`` holds the daily info rows with their ``info_url``, ``profiles`` the daily profile
    rows.  The doctor id in the page's URL leads to the title and hospital, and to the
    doctor's articles, votes and gifts.  What was not read is null.
    """
    pages = info_seeds(daily_list).select(F.col("info_url").alias("url"))
    days = captures.select("crawl_date").distinct()
    # one row for each day of the crawl, so broadcasting the days is bounded by the calendar
    listed = pages.crossJoin(F.broadcast(days)).withColumn("doctor_id", id_from_url("url", "/doctor/"))
    shown = info.select(F.col("info_url").alias("url"), "crawl_date", *INFO_FIELDS)
    sites = profiles.select(F.col("doc_homepage").alias("homepage"), "crawl_date", *SITE_FIELDS,
                            *[F.col(c).alias(f"site_{c}") for c in SHARED_FIELDS])
    return listed.join(shown, ["url", "crawl_date"], "left").join(sites, ["homepage", "crawl_date"], "left").join(
        doctor_affiliations(affiliations), "doctor_id", "left").select(*COLUMNS)
