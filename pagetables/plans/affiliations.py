"""Affiliations: each listed doctor's job title and hospital id from the mobile profile.

Seeds are not deduplicated: the job returns one row per seed row.  Profiles are
extracted once per distinct URL and joined back to the listing counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetables.functions.text import extract_between
from pagetables.functions.urls import DEFAULT_BUDGET, profile_url
from pagetables.operators.markup import read_fields
from pagetables.operators.sharding import row_range
from pagetables.plans.base import JobResult, captures_for, pending_of, resolve
from pagetables.sources.captures import decode_body, has_body
from pagetables.functions.text import trim_ws

COLUMNS = ["doctor_name", "doctor_id", "hosp_id", "doc_title"]

PROFILE_PATHS = {
    "_hosp_href": '//*[@id="real_body"]/div[@class="hos_now_site"]/a[2]/@href',
    "doc_title": '//*[@id="normal_head_c1"]/div[@class="head_name"]/p/text()',
}


def profile_fields(captures: DataFrame) -> DataFrame:
    """Per profile URL: hospital id and job title from its chosen capture."""
    usable = captures_for(captures, "profile").where(has_body() & (F.col("attempt") <= DEFAULT_BUDGET))
    read, vals = read_fields(usable.select("url", "attempt", "fetched_at", decode_body().alias("_html")), "_html", PROFILE_PATHS)
    # Pages are read before one attempt is chosen, so that no page is sorted or shuffled for the choice.
    return resolve(read, valid=F.lit(True), budget=DEFAULT_BUDGET, carry={
        "fetched_at": F.col("fetched_at"),
        "hosp_id": extract_between(vals["_hosp_href"], "/hospital/", ".htm"),
        "doc_title": trim_ws(vals["doc_title"]),
    }).select("url", "hosp_id", "doc_title")


def affiliations(doctor_list: DataFrame, captures: DataFrame) -> JobResult:
    seeds = doctor_list.select(F.col("name").alias("doctor_name"), "doctor_id", profile_url("url").alias("url"))
    listings = seeds.groupBy("doctor_name", "doctor_id", "url").agg(F.count(F.lit(1)).alias("_r"))
    urls = listings.select("url").distinct()
    fields = profile_fields(captures.join(urls, "url", "left_semi"))
    rows = (
        listings.join(fields, "url")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_r").cast("int"))))
        .select(*COLUMNS)
    )
    caps = captures_for(captures, "profile", ("url",))
    captured = urls.join(caps.distinct(), "url", "left_semi")
    rejects = captured.join(fields.select("url"), "url", "left_anti").select("url", F.lit("no_usable_profile").alias("reason"))
    return JobResult(rows=rows, rejects=rejects, pending=pending_of(urls, caps))


def affiliations_range(doctor_list: DataFrame, captures: DataFrame, a: int, b: int) -> JobResult:
    """The affiliations job for seed rows at positions a..b of the list (in seq order)."""
    part = row_range(doctor_list, a, b, order="seq").drop("pos")
    return affiliations(part, captures)
