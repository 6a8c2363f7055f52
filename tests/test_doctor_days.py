"""The daily panel against its own sources, joined in plain Python."""

from __future__ import annotations

import re

import pytest

from pagetables import queries as q
from pagetables.plans import daily
from pagetables.plans.doctor_days import COLUMNS, INFO_FIELDS, SHARED_FIELDS, SITE_FIELDS
from pagetables.sources.tables import captures, daily_list


@pytest.mark.parametrize("scale", ["tiny_dir", "odd_dir"])
def test_every_page_and_day_has_its_row(spark, scale, request):
    folder = request.getfixturevalue(scale)
    seeds, caps = daily_list(spark, folder), captures(spark, folder)
    info = {(r.info_url, r.crawl_date): r for r in daily.info_rows(seeds, caps).collect()}
    sites = {(r.doc_homepage, r.crawl_date): r for r in q.daily_profile_table(spark, folder).collect()}
    doctors = {r.doctor_id: r for r in q.affiliation_table(spark, folder).collect()}
    want = set()
    for url in {r.homepage for r in seeds.collect()} - {None, ""}:
        for day in {r.crawl_date for r in caps.select("crawl_date").distinct().collect()}:
            i = info.get((url, day))
            s = i and sites.get((i.homepage, day))
            found = re.search(r"(?<=/doctor/).+(?=\.htm)", url)
            d = found and doctors.get(found[0])
            want.add((url, day, found and found[0], d and d.doc_title, d and d.hosp_id, *[i and i[c] for c in INFO_FIELDS],
                      *[s and s[c] for c in (*SITE_FIELDS, *SHARED_FIELDS)]))
    table = q.doctor_day_table(spark, folder)
    got = [tuple(r) for r in table.collect()]
    assert table.columns == list(COLUMNS) and len(got) == len(want) and set(got) == want
