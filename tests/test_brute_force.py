"""HTML-derived queries checked against plain-Python brute force on the small odd tables.

The brute force decodes each chosen page with Python's codecs and finds what it needs
with regular expressions over the text; it shares no code with the Spark jobs (which
rewrite markup as XHTML and select with XPath).
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict, deque

import pytest

from pagetables import queries as q

HTML_BUDGET = {"info": 9, "site": 9, "gift_page": 11}


def kind(url: str) -> str | None:
    if "/loadmorearticle?" in url:
        return "article_page"
    if "/ajaxshowlist?" in url:
        return "vote_page"
    if "/ajaxgetpresentlist.htm" in url:
        return "gift_page"
    if "/jingyan/" in url:
        return "vote_index"
    if re.match(r"^https?://[^/]+/touch/doctor/[^/?]+\.htm$", url):
        return "profile"
    if "/hospital/" in url:
        return "hospital"
    if re.match(r"^https?://www\.yiyuan\.test/doctor/", url):
        return "info"
    if re.match(r"^https?://[^/.]+\.yiyuan\.test/?$", url) and not re.match(r"^https?://(www|m)\.", url):
        return "site"
    return None


def decode(body: bytes, charset: str | None) -> str:
    enc = "gbk" if (charset or "").upper() == "GBK" else "utf-8"
    return body.decode(enc, errors="replace")


@pytest.fixture(scope="module")
def rows(spark, odd_dir):
    caps = spark.read.parquet(f"{odd_dir}/captures.parquet").collect()
    return {
        "captures": caps,
        "doctor_list": spark.read.parquet(f"{odd_dir}/doctor_list.parquet").collect(),
        "daily_list": spark.read.parquet(f"{odd_dir}/daily_list.parquet").collect(),
    }


def chosen_pages(caps, kinds):
    """(url, crawl_date) -> decoded text of the lowest attempt within budget with a body."""
    best = {}
    for c in caps:
        k = kind(c.url)
        if k not in kinds or c.body is None or len(c.body) == 0 or c.attempt > HTML_BUDGET.get(k, 12):
            continue
        key = (c.url, c.crawl_date)
        if key not in best or c.attempt < best[key].attempt:
            best[key] = c
    return {key: decode(bytes(c.body), c.charset) for key, c in best.items()}


HTML_KINDS = {"profile", "gift_page", "hospital", "info", "site"}
_NOT_MARKUP = re.compile(r"<!--.*?(-->|$)|<script\b.*?(</script\s*>|$)|<style\b.*?(</style\s*>|$)", re.S | re.I)
_A_TAG = re.compile(r"<a(\s[^>]*)?>", re.I)
_HREF = re.compile(r"""\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'=<>`]+))""", re.I)


def links_of(text: str) -> list[str]:
    out = []
    for m in _A_TAG.finditer(_NOT_MARKUP.sub(" ", text)):
        h = _HREF.search(m.group(1) or "")
        if h:
            out.append(html.unescape(next(g for g in h.groups() if g is not None)))
    return out


def test_extract_links(spark, odd_dir, rows):
    pages = chosen_pages(rows["captures"], HTML_KINDS)
    want = Counter((u, d, i + 1, h) for (u, d), t in pages.items() for i, h in enumerate(links_of(t)))
    got = Counter(tuple(r) for r in q.page_links(spark, odd_dir).select("url", "crawl_date", "pos", "href").collect())
    assert got == want, (list((got - want).elements())[:5], list((want - got).elements())[:5])


def absolute(href: str, page: str) -> str:
    if href.startswith("//"):
        return "https:" + href
    if href.startswith("/"):
        return re.match(r"^(https?://[^/]+)", page).group(1) + href
    return href


def test_reachable_pages(spark, odd_dir, rows):
    caps = rows["captures"]
    known = {c.url for c in caps}
    edges = defaultdict(set)
    for (u, _), t in chosen_pages(caps, HTML_KINDS).items():
        for h in links_of(t):
            a = absolute(h, u)
            if a in known:
                edges[u].add(a)
    starts = {"https:" + r.url for r in rows["doctor_list"] if r.url} | {r.homepage for r in rows["daily_list"] if r.homepage}
    depth = {s: 0 for s in starts if s in known}
    queue = deque(depth)
    while queue:
        u = queue.popleft()
        for v in edges.get(u, ()):
            if v not in depth:
                depth[v] = depth[u] + 1
                queue.append(v)
    got = {r.url: r.depth for r in q.reachable_from_seeds(spark, odd_dir).collect()}
    assert got == depth


def statistics_lines(text: str):
    m = re.search(r"""<ul\b[^>]*\sclass\s*=\s*["'][^"']*\bspace_statistics\b[^"']*["'][^>]*>""", text)
    if not m:
        return None
    rest = text[m.end():]
    end = rest.find("</ul>")
    block = html.unescape(re.sub(r"<[^>]*>", "", rest if end < 0 else rest[:end]))
    lines = [ln.strip(" \t\r\n") for ln in block.split("\n")]
    out = []
    for ln in (x for x in lines if x):
        item, sep, value = ln.partition("：")
        out.append((item.replace(" ", "").strip(" \t\r\n"), value.strip(" \t\r\n") if sep else ""))
    return out


def test_kv_lines(spark, odd_dir, rows):
    pages = chosen_pages(rows["captures"], {"site"})
    want = Counter()
    for (u, d), t in pages.items():
        for i, (item, value) in enumerate(statistics_lines(t) or []):
            want[(u, d, i + 1, item, value)] += 1
    got = Counter(tuple(r) for r in q.statistics_lines(spark, odd_dir).select("url", "crawl_date", "pos", "item", "value").collect())
    assert got == want, (list((got - want).elements())[:5], list((want - got).elements())[:5])


def test_affiliations(spark, odd_dir, rows):
    pages = {}
    for (u, _), t in chosen_pages(rows["captures"], {"profile"}).items():
        pages[u] = t
    want = Counter()
    for r in rows["doctor_list"]:
        t = pages.get("https:" + r.url) if r.url else None
        if t is None:
            continue
        hosp = None
        m = re.search(r'<div id="real_body">\s*<div class="hos_now_site">(.*?)</div>', t, re.S)
        if m:
            anchors = _A_TAG.findall(m.group(1))
            if len(anchors) >= 2:
                h = _HREF.search(anchors[1] or "")
                if h:
                    href = html.unescape(next(g for g in h.groups() if g is not None))
                    x = re.search(r"/hospital/(.+)\.htm", href)
                    hosp = x.group(1) if x else None
        title = None
        m = re.search(r'<div id="normal_head_c1">\s*<div class="head_name">.*?<p>([^<]*)<', t, re.S)
        if m and m.group(1) != "":
            title = html.unescape(m.group(1)).strip(" \t\r\n")
        want[(r.name, r.doctor_id, hosp, title)] += 1
    got = Counter(tuple(x) for x in q.affiliation_table(spark, odd_dir).collect())
    assert got == want, (list((got - want).elements())[:5], list((want - got).elements())[:5])
