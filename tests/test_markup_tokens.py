"""Plainly written pages take a short way through the tokenizer, with the same result; the pages are made up for the test."""

from __future__ import annotations

import random
import tracemalloc
from html.parser import HTMLParser

import pyarrow as pa

from pagetables.operators import markup

PIECES = ["<p>", "</p>", "<li>", "</li>", "<ul>", "</ul>", "<br/>", "<br />", "<script>", "</script>", "</SCRIPT >", "<script/>", "<!--x-->",
          "<!-->", "<!doctype html>", "</>", "</ p>", "&amp;", "&lt", "&", "text ", " \n", '<a href="?a=1&amp;b=2&copy=3" HREF=\'x\'>',
          "<a b>", "<a b=c>", '<a b="x>y">', "<", "> ", "<td>", "<tr>", "<table>", "<head>", '<body class="x">', '<a b="1"c="2">', "<?pi?>"]


def test_same_markup_either_way(monkeypatch):
    rng = random.Random(7)
    pages = ["".join(rng.choices(PIECES[:13] if i % 2 else PIECES, k=rng.randint(1, 10))) for i in range(4000)]
    short = [(markup.tidy_one(page), markup.tidy_one(page, "li")) for page in pages]
    monkeypatch.setattr(markup._Tidier, "feed_plain", lambda self, html: False)
    assert short == [(markup.tidy_one(page), markup.tidy_one(page, "li")) for page in pages]


def test_plain_page_needs_no_character_scan(monkeypatch):
    def scan(self, end):
        assert not self.rawdata, "the slow tokenizer was used"

    monkeypatch.setattr(HTMLParser, "goahead", scan)
    page = '<html><body><p class="a">1 &lt; 2<p>b<script>var t = "</p>";</script></body></html>'
    assert markup.tidy_one(page) == ('<html><body><p class="a">1 &lt; 2</p><p>b<script>var t = "&lt;/p&gt;";</script></p></body></html>')


def test_few_pages_at_a_time_are_python_objects():
    pages = pa.array([f"<p>{i}{'文字' * 500}</p>" for i in range(4000)])
    tracemalloc.start()
    tidy = markup._tidy_udf.func(pages)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(tidy) == 4000 and tidy[3].as_py().startswith("<html><body><p>3文字")
    assert peak < pages.nbytes / 4
