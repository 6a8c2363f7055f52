"""Reports on both daily stages read each info page once; the pages are made up for the test."""

from __future__ import annotations

import datetime as dt

from pagetables import queries


def test_info_pages_are_read_once_for_both_stages(spark, tmp_path):
    info_url, day = "https://www.yiyuan.test/doctor/D1.htm", dt.date(2018, 5, 1)
    info = '<div id="bp_doctor_about"><div><div><div><div><h1><a>Ma</a></h1></div></div></div><div><div><div><span/><span/><span><a>https://ma.yiyuan.test</a>'
    captures = [(u, 1, day, dt.datetime(2018, 5, 1, 9), "utf-8", b.encode()) for u, b in ((info_url, info), ("https://ma.yiyuan.test/", "<p>"))]
    spark.createDataFrame(captures, "url string, attempt int, crawl_date date, fetched_at timestamp, charset string, body binary").write.parquet(
        f"{tmp_path}/captures.parquet")
    spark.createDataFrame([(1, info_url)], "seq long, homepage string").write.parquet(f"{tmp_path}/daily_list.parquet")
    for query in (queries.daily_stage_coverage, queries.info_profile_disagreements, queries.daily_field_fill_rates):
        plan = query(spark, str(tmp_path))._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("ArrowEvalPython") == 1  # the sites; info pages come from the stored rows
    assert [tuple(r)[1:] for r in queries.daily_stage_coverage(spark, str(tmp_path)).collect()] == [(1, 1, 1, 1)]
