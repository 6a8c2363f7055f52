"""Finding each field's new place on pages whose layout changed; the pages are made up for the test."""

from __future__ import annotations

import datetime as dt

from pagetables.plans import repair

OLD = ("<html><h1>{name}</h1><p>letters <b>{tl}</b></p><p>gifts <b>{gift}</b></p><p>visits <b>{visit}</b></p></html>")
NEW = ("<html><div class='q'><i>{visit}</i> visits</div><div class='q'><div><i>{tl}</i> letters</div></div><div class='q'>{name}</div></html>")
INFO = ("url string, doc_name string, doc_hosp string, homepage string, see_ex_count bigint, tl_num bigint, gift_num bigint, "
        "hot double, total_patient bigint, patient_tw bigint, info_visit_total bigint")


def test_moved_and_missing_fields(spark, tmp_path):
    doctors = [(f"u{i}", {"name": f"Dr {i}", "tl": 3 * i, "gift": 7000 + 10 * i, "visit": 100_000 * (i % 7 + 1)}) for i in range(30)]
    known = spark.createDataFrame([(u, d["name"], None, None, None, d["tl"], d["gift"], None, None, None, d["visit"]) for u, d in doctors], INFO)
    old = spark.createDataFrame([(u, OLD.format(**d)) for u, d in doctors], "url string, text string")
    now = dt.datetime(2020, 1, 2), dt.date(2020, 1, 2)
    # A day later: more visits, a doctor without letters, one not seen before and one page cut off.
    later = [(u, d | {"visit": d["visit"] + 50}) for u, d in doctors] + [("new", {"name": "Dr New", "tl": 5, "visit": 8})]
    pages = [(u, NEW.format(**d), *now) for u, d in later] + [("cut", "<html><div class='q'><i>77</i> vis", *now), ("none", "", *now)]
    pages = spark.createDataFrame(pages, "url string, text string, time timestamp, crawl_date date")
    found = {r.url: r for r in repair.repair_layout(pages, old, known, str(tmp_path / "places")).collect()}
    places = {r.field: r.path for r in spark.read.parquet(str(tmp_path / "places")).collect()}
    assert {f for f, path in places.items() if path} == {"doc_name", "tl_num", "info_visit_total"} and len(places) == 10
    for u, d in later:
        assert (found[u].doc_name, found[u].tl_num, found[u].info_visit_total, found[u].gift_num) == (d["name"], d["tl"], d["visit"], None)
    assert found["cut"].doc_name is None and found["none"].tl_num is None


def test_nothing_known_finds_nothing(spark, tmp_path):
    pages = spark.createDataFrame([("u", "<p>a 1</p>", None, None)], "url string, text string, time timestamp, crawl_date date")
    row = repair.repair_layout(pages, pages.limit(0), spark.createDataFrame([], INFO), str(tmp_path / "places")).first()
    assert row.url == "u" and row.doc_name is None and row.tl_num is None


def test_pages_are_not_sent_to_the_driver(spark):
    pages = spark.createDataFrame([("u", "<html><b>7</b></html>")], "url string, xml string")
    known = spark.createDataFrame([("u", None, None, None, None, 7, None, None, None, None, None)], INFO)
    texts = repair._texts_beside_values(pages, known)
    assert [r.tl_num for r in texts.collect()] == [1.0]
    assert "Broadcast" not in texts._jdf.queryExecution().executedPlan().toString()
