"""Golden edge cases on small hand-made rows: column functions and table operators."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pagetables.functions import (
    complete_year, date_tokens, extract_between, first_int, first_match, normalise_date, page_count, relative_date, scale_wan,
    trim_ws,
)
from pagetables.operators import rows as row_ops
from pagetables.operators.attempts import choose_attempt
from pagetables.operators.keyvalue import kv_lines, pivot_pairs, kv_pairs
from pagetables.operators.markup import extract_records, tidy_one, with_fields
from pagetables.plans.base import expand_pages
from pagetables.sources.captures import decode_body, json_payloads

AS_OF = dt.date(2018, 1, 1)


def values(spark, items, expr, schema="x string"):
    df = spark.createDataFrame([(v,) for v in items], schema)
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_decode_gbk_with_invalid_byte(spark):
    df = spark.createDataFrame([(bytes.fromhex("D6D0CEC4"), "GBK"), (bytes.fromhex("D6D0FF"), "gbk"),
                                ("中".encode(), None)], "body binary, charset string")
    assert [r[0] for r in df.select(decode_body()).collect()] == ["中文", "中�", "中"]


def test_text_functions(spark):
    assert values(spark, ["累计访问量 5次 x 3次"], lambda c: extract_between(c, "累计访问量", "次")) == [" 5次 x 3"]
    assert values(spark, ["x 张三 主任医师", "abc"], lambda c: first_match(c, "[一-鿿]+")) == ["张三", None]
    assert values(spark, [" \t a b\r\n", None], trim_ws) == ["a b", None]


def test_first_int(spark):
    items = ["1,234,567次", "12次(2018-05-09)", "暂无", "3,000,000,000次"]
    assert values(spark, items, lambda c: first_int(c, strip_commas=True)) == [1234567, 12, None, 3000000000]
    assert values(spark, ["1,234,567次"], lambda c: first_int(c)) == [1]


def test_scale_wan(spark):
    assert values(spark, ["1.2万", "0.57万", "356", "万", None], scale_wan) == [12000, 5700, 356, None, None]


def test_page_count(spark):
    assert values(spark, ["共&nbsp;3&nbsp;页", "no pager"], page_count) == [3, None]


def test_relative_and_year(spark):
    df = spark.createDataFrame([(v,) for v in ["今天", "昨天", "今天 12:30", "2016-03-04", None]], "x string")
    got = [r[0] for r in df.select(relative_date(F.col("x"), F.lit(AS_OF))).collect()]
    assert got == ["2018-01-01", "2017-12-31", "2018-01-01 12:30", "2016-03-04", None]
    df = spark.createDataFrame([(v,) for v in ["12-30", "02-29", "2017-1-5", "05-08 12:30", ""]], "x string")
    got = [r[0] for r in df.select(complete_year(F.col("x"), F.lit(AS_OF))).collect()]
    assert got == ["2018-12-30", "2018-02-29", "2018-2017-1-5", "05-08 12:30", "2018-"]
    got = [r[0] for r in df.select(normalise_date(F.col("x"), F.lit(AS_OF))).collect()]
    assert got == [dt.date(2018, 12, 30), None, None, None, None]


def test_date_tokens(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 5, 1, 12, 30),), (None,)], "x timestamp")
    assert [tuple(r) for r in df.select(date_tokens("x"), date_tokens("x", "yyyy.MM.dd.HH.mm.ss")).collect()] == [
        ("20180501", "2018.05.01.12.30.00"), (None, None)]


def test_expand_pages(spark):
    df = spark.createDataFrame([("a", 3), ("b", 0), ("c", None), ("damaged pager", 9999999999)], "k string, n long")
    got = sorted((r.k, r.page) for r in expand_pages(df, "n").collect())
    assert got == [("a", 1), ("a", 2), ("a", 3)]


def test_kv_lines_and_pivot(spark):
    df = spark.createDataFrame([("u", "总 访 问：1：2\nx\n\n 感谢信：3 \n感谢信：4")], "url string, block string")
    rows = [(r.pos, r.item, r.value) for r in kv_lines(df, "block", ["url"]).orderBy("pos").collect()]
    assert rows == [(1, "总访问", "1：2"), (2, "x", ""), (3, "感谢信", "3"), (4, "感谢信", "4")]
    cols = pivot_pairs(kv_pairs(F.col("block")), {"感谢信": "tl", "心意礼物": "gift"})
    r = df.select(cols["tl"].alias("tl"), cols["gift"].alias("gift")).first()
    assert (r.tl, r.gift) == ("4", None)


def test_keep_last_then_drop_empty(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2), ("a", 3), ("", 4), (None, 5)], "homepage string, seq long")
    got = sorted((r.homepage, r.seq) for r in row_ops.dedup_keep_last(df, "homepage").collect())
    assert got == [("a", 3), ("b", 2)]
    again = row_ops.dedup_keep_last(row_ops.dedup_keep_last(df, "homepage"), "homepage")
    assert sorted((r.homepage, r.seq) for r in again.collect()) == got


def test_choose_attempt(spark):
    df = spark.createDataFrame([("u", 5, True), ("u", 3, True), ("u", 1, False), ("v", 13, True), ("v", 2, False)],
                               "url string, attempt int, ok boolean")
    got = {r.url: r.attempt for r in choose_attempt(df, ["url"], F.col("ok"), 12, []).collect()}
    assert got == {"u": 3}


def test_json_payloads_flags_corrupt(spark):
    rows = [("https://m.x/touch/doctor/loadmorearticle?id=a&p=1", 1, dt.date(2018, 5, 1), "<html>".encode()),
            ("https://m.x/ndoctor/ajaxshowlist?num=1", 1, dt.date(2018, 5, 1),
             b'{"data":{"pageInfo":{"totalPage":"4"},"list":[{},{}]}}')]
    df = spark.createDataFrame(rows, "url string, attempt int, crawl_date date, body binary")
    got = sorted((r.corrupt, r.page_count, r.items) for r in json_payloads(df).collect())
    assert got == [(False, 4, 2), (True, None, None)]


def test_tidy_closes_everything_still_open():
    out = tidy_one("<div><p>a<br>b<li>x<li>y</div><span>cut")
    assert out.startswith("<html>") and out.endswith("</html>")
    import xml.dom.minidom
    xml.dom.minidom.parseString(out)


def test_fields_null_when_absent_and_survive_a_cut(spark):
    pages = ["<div id='a'><h1> Name </h1><p></p></div>", "<div id='a'><h1>Cut", "<div id='b'></div>"]
    df = spark.createDataFrame([(p,) for p in pages], "html string")
    from pagetables.operators.markup import tidy_html
    df = df.select(tidy_html(F.col("html")).alias("x"))
    out, vals = with_fields(df, "x", {"name": "//*[@id='a']/h1", "empty": "//*[@id='a']/p"})
    got = [(r.name, r.empty) for r in out.select(vals["name"].alias("name"), vals["empty"].alias("empty")).collect()]
    assert got == [(" Name ", ""), ("Cut", None), (None, None)]


def test_records_keep_missing_child_null(spark):
    frag = ('<li><a href="/1"><p class="t">A</p><span class="pay">付费</span></a></li>'
            '<li><a href="/2"><p class="t">B &amp; C</p></a></li>'
            '<li><a href="/3"><p class="t">D</p><span class="pay">x</span></a></li>')
    df = spark.createDataFrame([(frag,)], "content string")
    paths = {"link": "/li/a/@href", "title": '/li/a/p[@class="t"]/text()', "label": '/li/a/span[@class="pay"]/text()'}
    got = [(r.pos, r.link, r.title, r.label) for r in extract_records(df, "content", "li", paths).orderBy("pos").collect()]
    assert got == [(1, "/1", "A", "付费"), (2, "/2", "B & C", None), (3, "/3", "D", "x")]


def test_hospital_moves_skip_days_without_a_hospital(spark):
    from pagetables.plans.reports import doctor_hospital_moves
    rows = [("s", dt.date(2018, 5, 1), "甲", dt.datetime(2018, 5, 1, 1)),
            ("s", dt.date(2018, 5, 2), None, dt.datetime(2018, 5, 2, 1)),
            ("s", dt.date(2018, 5, 3), "乙", dt.datetime(2018, 5, 3, 1)),
            ("s", dt.date(2018, 5, 3), "甲", dt.datetime(2018, 5, 3, 0)),
            ("t", dt.date(2018, 5, 1), "丙", dt.datetime(2018, 5, 1, 1)),
            ("t", dt.date(2018, 5, 2), "丙", dt.datetime(2018, 5, 2, 1))]
    info = spark.createDataFrame(rows, "homepage string, crawl_date date, doc_hosp string, time timestamp")
    got = [tuple(r) for r in doctor_hospital_moves(info).collect()]
    assert got == [("s", dt.date(2018, 5, 3), dt.date(2018, 5, 1), "甲", "乙")]


@pytest.fixture
def many_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "27")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_votes_of_a_damaged_page_count(spark):
    from pagetables.plans.votes import votes
    # Made-up pages; the first one's page count is damaged on purpose.
    page = "https://m.yiyuan.test/ndoctor/ajaxshowlist?is2YearsAgo=0&diseasekey=all&doctorPinyin=ma&doctorId=7&pinyinRef=ma&num=%d&size=10"
    body = '{"data": {"pageInfo": {"totalPage": 9999999999}, "list": [{"typeDesc": "t%d", "time": "2024-01-02"}]}}'
    rows = [("https://m.yiyuan.test/touch/doctor/D1.htm", '<a href="//m.yiyuan.test/jingyan/all-ma.htm">'),
            ("https://m.yiyuan.test/jingyan/all-ma.htm", 'doctorPinyin:"ma",doctorId:"7"'),
            *[(page % i, body % i) for i in (1, 2, 40)]]
    captures = spark.createDataFrame([(u, 1, b.encode(), "utf-8") for u, b in rows], "url string, attempt int, body binary, charset string")
    captures = captures.selectExpr("*", "timestamp'2024-02-01' as fetched_at", "date'2024-02-01' as crawl_date")
    doctors = spark.createDataFrame([(1, "Ma", "//m.yiyuan.test/touch/doctor/D1.htm", "D1")], "seq long, name string, url string, doctor_id string")
    assert sorted(r.category for r in votes(doctors, captures).rows.collect()) == ["t1", "t2", "t40"]
