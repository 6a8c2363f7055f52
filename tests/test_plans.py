"""Physical plan checks: Python only where markup is parsed, partition pruning on stored
days, and the daily run's report and re-run behaviour."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from pagetables import queries as q
from pagetables.plans import daily, runs
from pagetables.session import scratch_dir
from pagetables.sources.tables import captures, daily_list


def plan_of(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("query", [
    q.article_table, q.vote_table, q.affiliation_table, q.daily_info_table,
    q.daily_profile_table])
def test_jobs_push_a_url_filter_to_the_captures_scan(spark, tiny_dir, query):
    scans = re.findall(r"PushedFilters: \[(.*?)\]\n?ReadSchema: struct<.*?body:", plan_of(query(spark, tiny_dir)))
    assert scans and all(re.search(r"String(StartsWith|Contains)\(url", x) for x in scans)


def test_daily_run_report_and_rerun(spark, odd_dir):
    dl, caps = daily_list(spark, odd_dir), captures(spark, odd_dir)
    days = sorted(r[0] for r in daily.daily_info(dl, caps).select("crawl_date").distinct().collect())
    root = scratch_dir(spark, "daily-run-test")
    first = {r.stage: r for r in runs.daily_run(spark, dl, caps, days[0], root).collect()}
    runs.daily_run(spark, dl, caps, days[1], root)
    again = {r.stage: r for r in runs.daily_run(spark, dl, caps, days[0], root).collect()}
    assert first == again
    info = daily.daily_info(dl, caps)
    prof = daily.daily_profile(dl, caps)
    stored_info = spark.read.parquet(f"{root}/daily_info")
    stored_prof = spark.read.parquet(f"{root}/daily_profile")
    for d in days[:2]:
        assert stored_info.where(F.col("crawl_date") == d).count() == info.where(F.col("crawl_date") == d).count()
        assert stored_prof.where(F.col("crawl_date") == d).count() == prof.where(F.col("crawl_date") == d).count()
    day_info = info.where(F.col("crawl_date") == days[0])
    r = first["info"]
    assert r.seeds == dl.count()
    assert r.usable == dl.where(F.length("homepage") > 0).select("homepage").distinct().count()
    assert r.extracted == day_info.count()
    span = day_info.agg(F.min("time").alias("a"), F.max("time").alias("b")).first()
    assert (r.first_fetch, r.last_fetch) == (span.a, span.b)
    p = first["profile"]
    assert p.seeds == day_info.count()
    assert p.extracted == prof.where(F.col("crawl_date") == days[0]).count()
    exported = spark.read.option("header", "true").option("encoding", "GBK").csv(
        f"{root}/export/{str(days[0]).replace('-', '')}/daily_profile")
    assert exported.count() == p.extracted
