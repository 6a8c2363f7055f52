"""Fields read in the markup step are those that Spark's XPath functions find; the pages are made up for the test."""

from __future__ import annotations

import random

import pytest

from pagetables.operators import markup
from pagetables.operators.markup import field_reader, page_reader, read_fields, tidy_html, tree_of, with_fields
from pagetables.plans import daily
from pagetables.plans.affiliations import PROFILE_PATHS

PIECES = ['<div id="bp_doctor_about">', "<div>", "<div>", "</div>", "</div>", "<p>", "<table><tr><td>", "<td>", "</table>", "<span>", "</span>",
          '<a class="zixun x">', '<span class="d-s-icon">', '<a class="teamdoc\tblue">', '<ul class="doc_info_ul1">', "<li>", "<h1>", "</a>",
          '<ul class="space_statistics">', '<div class="head_name" id="normal_head_c1">', '<a href="/hospital/1&#13;.htm">', "文字", " a&amp;b ",
          "\r\n", "\x01", "<br>", '<a class="zixunx">', '<span id="hitcnt">']
PATHS = daily.INFO_PATHS | daily.SITE_PATHS | PROFILE_PATHS | {
    "link": "//a/@href", "cell": "//td/a", "text": "//div/text()", "nested": "//div//div//span", "any": '//*[@id="hitcnt"]/*'}


def test_fields_are_those_of_xpath(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 30))) for _ in range(600)] + [None, ""]
    pages = spark.createDataFrame(list(enumerate(texts)), "id int, html string").repartition(4)
    parsed, want = with_fields(pages.select("id", tidy_html("html").alias("xml")), "xml", PATHS)
    read, got = read_fields(pages, "html", PATHS)
    rows = lambda df, fields: {r[0]: tuple(r)[1:] for r in df.select("id", *[c.alias(k) for k, c in fields.items()]).collect()}
    want, got = rows(parsed, want), rows(read, got)
    assert {i: (texts[i], got[i]) for i in want if want[i] != got[i]} == {} and len(got) == len(texts)


@pytest.mark.parametrize("path", ["//a[last()]", "//div[2]", "//a/..", "count(//a)"])
def test_other_paths_are_refused(path):
    with pytest.raises(ValueError):
        field_reader({"x": path})


TEXTS = ["", "文", " ", "\n", "&nbsp;", "a&amp;b", "&#1;", "x\r\ny", "\x01 ", "p>q"]
TAGS = ["<li>", "<li>", "</li>", "<ul>", "</ul>", '<a href="{}">', "</a>", '<p class="title x">', "</p>", "<br>", "<img src='{}'/>", "<script>",
        "</script>", "<body>", "</body>", "<title>", "</title>", "<!-- note -->", "<p class=title>"]
ITEM = {"link": "/li/a/@href", "text": "/li/text()", "all": "/li", "title": '/li/p[@class="title x"]'}
PAGE = {"link": "//a/@href", "text": "//p/text()", "all": "/html/body", "title": "//title", "script": "//script", "second": "/html/body/p[2]"}


@pytest.mark.parametrize("tag, paths", [(None, PAGE), ("li", ITEM)])
def test_pages_of_known_layouts_give_the_same_fields(tag, paths):
    rng = random.Random(7)
    read, got = field_reader(paths), page_reader(paths, tag)
    for _ in range(500):
        layout = rng.choices(TAGS, k=rng.randint(0, 7))
        for _ in range(8):
            html = "".join(rng.choice(TEXTS[:rng.randint(1, len(TEXTS))]) + t.format(rng.random()) for t in layout) + rng.choice(TEXTS)
            html = html[:rng.choice([None] * 9 + [-3])]
            want = read(tree_of(html)) if tag is None else [read(r) for r in tree_of(html, tag)]
            assert got(html) == want, html


def test_a_layout_that_comes_back_needs_no_elements(monkeypatch):
    item = '<li><a href="/{0}"><p class="l-title">第{0}篇</p></a></li>\n'
    read = page_reader({"link": "/li/a/@href", "title": '/li/a/p[@class="l-title"]/text()'}, "li")
    for n in range(3):
        read(item.format(n) * 3)
    monkeypatch.setattr(markup, "tree_of", None)
    assert read("".join(map(item.format, range(9)))) == [[f"/{n}", f"第{n}篇"] for n in range(9)]
