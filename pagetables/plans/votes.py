"""Votes: each listed doctor's patient votes, reached through two link hops.

profile page -> vote index link -> (pinyin, vote doctor id) -> paged vote-list JSON for
both periods (recent and older than two years).  Every hop is an equi-join with the
chosen capture of the linked URL; a failed hop drops the doctor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetables.functions.dates import normalise_date, utc_date
from pagetables.functions.text import build_url, drop_time, first_match
from pagetables.functions.urls import DEFAULT_BUDGET, VOTE_INDEX_LINK, VOTE_PAGES, profile_url, vote_page_url
from pagetables.plans.articles import names_by_doctor, seeds_of, with_names
from pagetables.plans.base import FEW_PAGES, JobResult, captures_for, list_pages, pending_of, resolve
from pagetables.sources.captures import decode_body, integer_text, json_object

COLUMNS = ["doctor_name", "doctor_id", "category", "effect", "attitude", "reply_no", "vote_time", "vote_url"]
PERIODS = (0, 1)
VOTE_ITEM = "array<struct<typeDesc string, effect string, attitude string, postCnt string, time string, jsdetailurl string>>"


def vote_keys_of(doctor_list: DataFrame, captures: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(doctor_id, vote_index_url, pinyin, vote_doctor_id) per doctor whose hops succeed,
    plus the seeds and the requests made on the way."""
    seeds = seeds_of(doctor_list)
    urls = doctor_list.select(
        F.regexp_substr("url", F.lit(r"(?<=/touch/doctor/).+(?=\.htm)")).alias("doctor_id"),
        profile_url("url").alias("profile_url"),
    ).distinct()
    # hop 1: the first vote-index link in the decoded profile
    link = first_match(decode_body(), VOTE_INDEX_LINK)
    prof = resolve(captures_for(captures, "profile"), valid=link.isNotNull(), budget=DEFAULT_BUDGET,
                   carry={"link": link})
    hop1 = urls.join(prof.withColumnRenamed("url", "profile_url"), "profile_url").select(
        "doctor_id", build_url("https:", F.col("link")).alias("vote_index_url")
    )
    # hop 2: doctorPinyin:"P" and doctorId:"D" in the index text
    text = decode_body()
    p = F.regexp_extract(text, r'doctorPinyin:"([^"]+)"', 1)
    d = F.regexp_extract(text, r'doctorId:"([^"]+)"', 1)
    idx = resolve(captures_for(captures, "vote_index"), valid=(p != "") & (d != ""), budget=DEFAULT_BUDGET,
                  carry={"pinyin": p, "vote_doctor_id": d})
    keys = hop1.join(idx.withColumnRenamed("url", "vote_index_url"), "vote_index_url").select(
        "doctor_id", "vote_index_url", "pinyin", "vote_doctor_id"
    )
    requests = urls.select(F.col("profile_url").alias("url")).unionByName(hop1.select(F.col("vote_index_url").alias("url")))
    return keys, seeds, requests


def votes_with_period(doctor_list: DataFrame, captures: DataFrame) -> JobResult:
    """The votes job with ``period`` kept: 0 for recent votes, 1 for votes older than two years."""
    keys, seeds, hop_requests = vote_keys_of(doctor_list, captures)
    # Seed names join the keys while both have one row per doctor; the pages then carry them.
    # (Keys without a doctor id still request their pages but yield no rows.)
    named = keys.join(names_by_doctor(seeds), "doctor_id", "left")
    plans = named.withColumn("period", F.explode(F.array(*map(F.lit, PERIODS))))
    plans = plans.withColumn("url", vote_page_url("period", "pinyin", "vote_doctor_id", F.lit(1)))
    # parse each body once into a column; the validity test and the fields read it
    vcaps = captures_for(captures, "vote_page", prefix=VOTE_PAGES).withColumn("_v", json_object(F.decode(F.col("body"), "UTF-8")))
    v = F.col("_v")
    chosen = resolve(vcaps, valid=v.isNotNull(), budget=DEFAULT_BUDGET, carry={
        "fetched_at": F.col("fetched_at"),
        "n": integer_text(F.try_variant_get(v, "$.data.pageInfo.totalPage", "string")),
        "items": F.try_variant_get(v, "$.data.list", VOTE_ITEM),
    })
    first = plans.join(chosen.select("url", "n"), "url")
    lists = (first.select("doctor_id", "_names", "period", "pinyin", "vote_doctor_id", "n"),
             captures_for(captures, "vote_page", ("url",), VOTE_PAGES),
             lambda page: vote_page_url("period", "pinyin", "vote_doctor_id", page))
    got = list_pages(*lists, most=FEW_PAGES).join(chosen.select("url", "fetched_at", "items"), "url")
    as_of = utc_date("fetched_at")
    items = got.select("doctor_id", "_names", "period", as_of.alias("_as_of"), F.explode("items").alias("it")).select(
        "doctor_id", "_names", "period",
        F.col("it.typeDesc").alias("category"),
        F.col("it.effect").alias("effect"),
        F.col("it.attitude").alias("attitude"),
        integer_text(F.col("it.postCnt")).alias("reply_no"),
        normalise_date(drop_time(F.col("it.time")), F.col("_as_of")).alias("vote_time"),
        F.col("it.jsdetailurl").alias("vote_url"),
    )
    rows = with_names(items).select(*COLUMNS, "period")
    all_caps = captures.select("url")
    pending = pending_of(
        hop_requests.unionByName(plans.select("url")).unionByName(list_pages(*lists).select("url")), all_caps
    )
    failed_hops = seeds.select("doctor_id").distinct().join(keys, "doctor_id", "left_anti").select(
        "doctor_id", F.lit("no_vote_keys").alias("reason")
    )
    return JobResult(rows=rows, rejects=failed_hops, pending=pending)


def votes(doctor_list: DataFrame, captures: DataFrame) -> JobResult:
    """Each listed doctor's patient votes over both periods (the table's own columns)."""
    result = votes_with_period(doctor_list, captures)
    return JobResult(rows=result.rows.select(*COLUMNS), rejects=result.rejects, pending=result.pending)


def vote_keys(doctor_list: DataFrame, captures: DataFrame) -> DataFrame:
    keys, _, _ = vote_keys_of(doctor_list, captures)
    return keys.where(F.col("doctor_id").isNotNull())
