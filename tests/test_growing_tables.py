"""Tables that are kept up day by day: statistics with a column for each label, and periods of validity."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

from pagetables import queries
from pagetables.plans import statistics
from pagetables.plans.history import History


def test_statistics_equal_the_lines_on_the_pages(spark, odd_dir):
    want = defaultdict(dict)
    for r in queries.statistics_lines(spark, odd_dir).orderBy("pos").collect():
        if r.item:
            want[r.url, r.crawl_date][r.item] = r.value
    labels = sorted({item for page in want.values() for item in page})
    got = {(r.url, r.crawl_date): [tuple(s) for s in r.stats] for r in queries.statistics_by_label(spark, odd_dir).collect()}
    assert got == {page: [(label, items.get(label)) for label in labels] for page, items in want.items()}


def test_labels_that_come_later_or_look_alike(spark, tmp_path):
    path = str(tmp_path / "table")
    first, second = dt.date(2020, 1, 1), dt.date(2020, 1, 2)

    def pages(*rows):
        return spark.createDataFrame(list(rows), "url string, pairs array<struct<item: string, value: string>>")

    statistics.store_day(pages(("a", [("总访问", "1"), ("", "x"), ("总访问", "2")]), ("b", []), ("c", None)), path, first)
    written = {f: os.path.getmtime(f"{path}/crawl_date={first}/{f}") for f in os.listdir(f"{path}/crawl_date={first}")}
    odd = ["a b", "A b", "a.b`c", "x,;{}()\n\t=%", "É", "é", "ſ", "s", "url", "crawl_date"]
    statistics.store_day(pages(("a", [(label, str(i)) for i, label in enumerate(odd)])), path, second)
    assert {f: os.path.getmtime(f"{path}/crawl_date={first}/{f}") for f in written} == written
    got = {(r.url, r.crawl_date): dict(map(tuple, r.stats)) for r in statistics.by_label(statistics.read_statistics(spark, path)).collect()}
    assert got == {("a", first): {"总访问": "2", **dict.fromkeys(odd)}, ("a", second): {"总访问": None, **{x: str(i) for i, x in enumerate(odd)}}}
    statistics.store_day(pages(("a", [])), path, second)
    left = statistics.by_label(statistics.read_statistics(spark, path)).collect()
    assert [(r.url, [tuple(s) for s in r.stats]) for r in left] == [("a", [("总访问", "2")])]


def _periods(days):
    """Longest runs of calendar days with equal values, from {day: {site: value}}."""
    out = []
    for site in {s for rows in days.values() for s in rows}:
        for day in sorted(d for d in days if site in days[d]):
            if out and out[-1][0] == site and out[-1][2] == day - dt.timedelta(1) and out[-1][3] == days[day][site]:
                out[-1][2] = day
            else:
                out.append([site, day, day, days[day][site]])
    return sorted(map(tuple, out), key=str)


def test_history_of_days_in_any_order(spark, tmp_path):
    rng = random.Random(4)
    history = History(spark, str(tmp_path / "history"), "site", ["name", "team"])
    stored = {}
    days = [dt.date(2020, 1, 28) + dt.timedelta(i) for i in (0, 1, 2, 6, 4, 5, 3, 1, 4)]
    for day in days:  # over the end of a month; the fourth leaves a gap, the last two come again
        stored[day] = {s: (rng.choice(["x", "X", None]), None) for s in "abcdef" if rng.random() < 0.8}
        history.merge(spark.createDataFrame([(s, *v, 1) for s, v in stored[day].items()], "site string, name string, team string, n int"), day)
    stored[days[2]] = {}
    history.merge(spark.createDataFrame([], "site string, name string, team string"), days[2])
    got = [(r.site, r.valid_from, r.valid_to, (r.name, r.team)) for r in history.periods().collect()]
    assert sorted(got, key=str) == _periods(stored)
    for day in [*days, dt.date(2021, 1, 1)]:
        assert {r.site: (r.name, r.team) for r in history.as_of(day).collect()} == stored.get(day, {})
