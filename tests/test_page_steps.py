"""Page-level steps checked against plain-Python brute force on the small odd tables."""

from __future__ import annotations

import html
import json
import re
from collections import Counter

import pytest

from pagetables import queries as q
from tests.test_brute_force import chosen_pages, kind, statistics_lines
from tests.test_daily_brute_force import WS, css_first, info_fields, tree


@pytest.fixture(scope="module")
def caps(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/captures.parquet").collect()


def diff(got, want):
    return list((got - want).elements())[:3], list((want - got).elements())[:3]


def test_extract_by_class(spark, odd_dir, caps):
    sel = {"attribution": "ul.doc_info_ul1 a.blue", "doc_group": "p.fr.fs.gray3.pr10.pt10 span.orange1",
           "online_consult": "a.zixun span.d-s-icon", "personal_dc": "a.familydoc", "oder": "a.guahao",
           "doc_team": "a.teamdoc"}
    want = Counter()
    for (u, d), t in chosen_pages(caps, {"site"}).items():
        root = tree(t)
        found = [css_first(root, s) for s in sel.values()]
        want[(u, d, *[None if v is None else v.strip(WS) for v in found])] += 1
    got = Counter(tuple(r) for r in q.site_fields_by_class(spark, odd_dir).select("url", "crawl_date", *sel).collect())
    assert got == want, diff(got, want)


def test_pivot_stats(spark, odd_dir, caps):
    labels = {"总访问": "visit_total", "感谢信": "tl_num", "上次在线": "ol_time"}
    want = Counter()
    for (u, d), t in chosen_pages(caps, {"site"}).items():
        last = dict(statistics_lines(t) or [])
        want[(u, d, *[last.get(k) for k in labels])] += 1
    got = Counter(tuple(r) for r in q.site_statistics_wide(spark, odd_dir).select("url", "crawl_date", *labels.values()).collect())
    assert got == want, diff(got, want)


def test_extract_all_text(spark, odd_dir, caps):
    want = Counter()
    for (u, d), t in chosen_pages(caps, {"hospital"}).items():
        root = tree(t)
        texts = [c for n in root.walk() if n.tag == "span" and n.attrs.get("class") == "hospital-label-item"
                 and n.parent.tag == "div" and n.parent.attrs.get("class") == "h-d-title"
                 for c in n.children if isinstance(c, str)]
        want[(u, d, tuple(texts))] += 1
    got = Counter((r.url, r.crawl_date, tuple(r.labels)) for r in q.hospital_grade_labels(spark, odd_dir).collect())
    assert got == want, diff(got, want)


def json_chosen(caps, k):
    best = {}
    for c in caps:
        if kind(c.url) != k or c.body is None or c.attempt > 12:
            continue
        t = bytes(c.body).decode("utf-8", "replace").lstrip()
        try:
            v = json.loads(t)
        except ValueError:
            continue
        if not (t.startswith("{") and isinstance(v, dict)):
            continue
        key = (c.url, c.crawl_date)
        if key not in best or c.attempt < best[key][0]:
            best[key] = (c.attempt, v)
    return {k2: v for k2, (_, v) in best.items()}


def test_explode_records(spark, odd_dir, caps):
    want = Counter()
    for (u, d), v in json_chosen(caps, "vote_page").items():
        items = (v.get("data") or {}).get("list") if isinstance(v.get("data"), dict) else None
        for i, it in enumerate(items or []):
            pc = it.get("postCnt")
            pc = int(str(pc).strip(" ")) if pc is not None and re.fullmatch("[0-9]+", str(pc).strip(" ")) else None
            want[(u, d, i + 1, it.get("typeDesc"), it.get("effect"), it.get("attitude"), pc, it.get("time"),
                  it.get("jsdetailurl"))] += 1
    cols = ["url", "crawl_date", "pos", "category", "effect", "attitude", "reply_no", "time_text", "vote_url"]
    got = Counter(tuple(r) for r in q.vote_list_items(spark, odd_dir).select(*cols).collect())
    assert got == want, diff(got, want)


def test_extract_records_and_marker(spark, odd_dir, caps):
    want, marked = Counter(), set()
    for (u, d), v in json_chosen(caps, "article_page").items():
        content = v.get("content")
        if not isinstance(content, str):
            continue
        if "<div" in content:
            marked.add((u, d))
        for i, it in enumerate(content.split("<li>")[1:]):
            def grab(p):
                m = re.search(p, it)
                return html.unescape(m.group(1)) if m else None
            title = grab(r'<p class="l-title">([^<]*)</p>')
            label = grab(r'<span class="l-l-pay">([^<]*)</span>')
            want[(u, d, i + 1, grab(r'<a href="([^"]*)"'), title.strip(WS) if title else None,
                  label.strip(WS) if label else None,
                  (grab(r'<div class="l-i-publish fl"><span>([^<]*)</span>') or None),
                  (grab(r'<span class="l-i-e-number"><span>([^<]*)</span>') or None))] += 1
    cols = ["url", "crawl_date", "pos", "article_link", "article_title", "label", "publish_text", "reads_text"]
    got = Counter(tuple(r) for r in q.article_list_items(spark, odd_dir).select(*cols).collect())
    assert got == want, diff(got, want)
    assert {(r.url, r.crawl_date) for r in q.article_pages_with_markup(spark, odd_dir).collect()} == marked


def test_resolve_requests(spark, odd_dir, caps):
    urls = {"https:" + r.url for r in spark.read.parquet(f"{odd_dir}/doctor_list.parquet").collect() if r.url}
    want = {}
    for u in urls:
        mine = [c for c in caps if c.url == u]
        ok = [c for c in mine if c.body is not None and len(c.body) > 0 and c.attempt <= 12]
        if ok:
            best = min(ok, key=lambda c: c.attempt)
            want[u] = (best.attempt, "resolved")
        else:
            want[u] = (None, "failed" if mine else "pending")
    got = {r.url: (r.attempt, r.status) for r in q.profile_requests(spark, odd_dir).collect()}
    assert got == want


def test_expand_periods(spark, odd_dir):
    keys = q.vote_key_map(spark, odd_dir).collect()
    got = {(r.doctor_id, r.period): r.url for r in q.vote_first_pages(spark, odd_dir).collect()}
    assert len(got) == 2 * len(keys)
    for k in keys:
        for p in (0, 1):
            assert got[(k.doctor_id, p)] == (
                f"https://m.yiyuan.test/ndoctor/ajaxshowlist?is2YearsAgo={p}&diseasekey=all&doctorPinyin={k.pinyin}"
                f"&doctorId={k.vote_doctor_id}&pinyinRef={k.pinyin}&num=1&size=10")


def test_extract_fields(spark, odd_dir, caps):
    want = Counter()
    for (u, d), t in chosen_pages(caps, {"info"}).items():
        f = info_fields(t)
        want[(u, d, f["doc_name"], f["doc_hosp"], f["homepage"])] += 1
    got = Counter(tuple(r) for r in q.info_fields_raw(spark, odd_dir).select(
        "url", "crawl_date", "doc_name", "doc_hosp", "homepage").collect())
    assert got == want, diff(got, want)
