"""Jobs that keep what they have done: parsed pages by content, and finished doctors."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from pagetables.plans import affiliations, articles, daily, reuse, votes
from tests.oracle import rows_of_spark


def _files(path):
    return {os.path.join(folder, f) for folder, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_profiles_from_stored_pages_equal_the_plain_job(spark, odd_dir, tmp_path):
    seeds, caps = (spark.read.parquet(f"{odd_dir}/{t}.parquet") for t in ("daily_list", "captures"))
    days = ["2018-05-01", "2018-05-02", "2018-05-03"]
    store = reuse.ProfileStore(spark, str(tmp_path), caps, seeds)
    for day in days:
        store.run_day(day)
    want = daily.daily_profile(seeds, caps.where(F.col("crawl_date").isin(days)))
    assert rows_of_spark(spark.read.parquet(store.profiles), want.columns) == rows_of_spark(want, want.columns)
    report, parsed = store.report().collect(), _files(store.pages)
    seen, pages = set(), daily.site_captures(daily.profile_inputs(daily.info_rows(seeds, caps, links_only=True)), caps)
    bodies = {(r.doc_homepage, r.crawl_date, r.fetched_at): (bytes(r.body), r.charset) for r in pages.where("body is not null").collect()}
    for day in sorted(report):
        chosen = {bodies[r.doc_homepage, r.crawl_date, r.time] for r in want.where(F.col("crawl_date") == day.crawl_date).collect()}
        assert (day.parsed, day.reused) == (len(chosen - seen), day.pages - len(chosen - seen))
        seen |= chosen
    store.run_day(days[1])  # again: nothing is parsed and nothing changes
    assert sorted(store.report().collect()) == sorted(report) and _files(store.pages) == parsed
    assert rows_of_spark(spark.read.parquet(store.profiles), want.columns) == rows_of_spark(want, want.columns)
