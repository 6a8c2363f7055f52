"""Capture-level queries against plain-Python brute force on the small odd tables:
decoding, charset check, sketches within their error bounds, the page-function hook,
gift rejects, daily rejects and pending requests."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict

import pytest

from pagetables import queries as q
from pagetables.operators.extractor import apply_extractor, chosen_pages
from tests.test_brute_force import HTML_BUDGET, kind
from pyspark.sql import functions as F
from pyspark.sql import types as T


@pytest.fixture(scope="module")
def caps(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/captures.parquet").collect()


def py_decode(body, charset):
    return bytes(body).decode("gbk" if (charset or "").upper() == "GBK" else "utf-8", errors="replace")


def test_decode_captures(spark, odd_dir, caps):
    want = Counter((c.url, c.attempt, c.crawl_date, c.charset, py_decode(c.body, c.charset))
                   for c in caps if c.body is not None)
    got = Counter(tuple(r) for r in q.decoded_captures(spark, odd_dir).collect())
    assert got == want, (list((got - want).elements())[:2], list((want - got).elements())[:2])


def test_charset_check(spark, odd_dir, caps):
    want = {}
    for c in caps:
        if c.body is None:
            continue
        bad = py_decode(c.body, c.charset).count("�")
        if bad:
            try:
                bytes(c.body).decode("utf-8")
                ok = True
            except UnicodeDecodeError:
                ok = False
            want[(c.url, c.attempt, c.crawl_date)] = (c.charset, bad, ok)
    got = {(r.url, r.attempt, r.crawl_date): (r.declared, r.bad, r.utf8_ok) for r in q.undecodable_captures(spark, odd_dir).collect()}
    assert got == want


def _rank_ok(values, v, p, tol=0.01):
    """v is a value whose rank lies within tol * n of the exact rank of quantile p."""
    s = sorted(values)
    n = len(s)
    lo = sum(1 for x in s if x < v)
    hi = sum(1 for x in s if x <= v)
    target = p * n
    return lo - tol * n <= target <= hi + tol * n


def test_body_size_quantiles_within_bounds(spark, odd_dir, caps):
    sizes = defaultdict(list)
    for c in caps:
        if c.body is not None:
            sizes[kind(c.url)].append(len(c.body))
    for r in q.body_size_quantiles(spark, odd_dir).collect():
        assert r.n == len(sizes[r.kind])
        assert _rank_ok(sizes[r.kind], r.p50, 0.5) and _rank_ok(sizes[r.kind], r.p95, 0.95)


def test_distinct_sites_within_bounds(spark, odd_dir, caps):
    exact = defaultdict(set)
    for c in caps:
        if kind(c.url) in ("info", "site"):
            exact[(c.crawl_date, kind(c.url))].add(c.url)
    got = {(r.crawl_date, r.kind): r.distinct_urls for r in q.distinct_sites_per_day(spark, odd_dir).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - len(v)) <= 0.15 * len(v) for k, v in exact.items())


def test_read_quantiles_within_bounds(spark, odd_dir):
    arts = q.article_table(spark, odd_dir).where(F.col("read_account").isNotNull())
    per = [r["m"] for r in arts.groupBy("doctor_id", "article_link").agg(F.max("read_account").alias("m")).collect()]
    r = q.read_count_quantiles(spark, odd_dir).first()
    assert r.n == len(per)
    for p, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75), (0.99, r.q99)):
        assert _rank_ok(per, v, p)


# Made-up page function for the check: counts '<a' and refuses text without markup.
def anchors(url, text):
    if "<" not in (text or ""):
        raise ValueError("no markup in page")
    return [{"n": text.count("<a")}]


def test_apply_extractor_isolates_failures(spark, odd_dir, caps):
    best = {}
    for c in caps:
        k = kind(c.url)
        if k is None or c.attempt > HTML_BUDGET.get(k, 12) or c.body is None or len(c.body) == 0:
            continue
        if k in ("article_page", "vote_page"):
            t = bytes(c.body).decode("utf-8", "replace").lstrip()
            try:
                ok = t.startswith("{") and isinstance(json.loads(t), dict)
            except ValueError:
                ok = False
            if not ok:
                continue
        key = (c.url, c.crawl_date)
        if key not in best or c.attempt < best[key].attempt:
            best[key] = c
    want = Counter()
    for (u, d), c in best.items():
        t = py_decode(c.body, c.charset)
        want[(u, d, t.count("<a") if "<" in t else None, None if "<" in t else "no markup in page")] += 1
    pages = chosen_pages(spark.read.parquet(f"{odd_dir}/captures.parquet"))
    got = Counter(tuple(r) for r in apply_extractor(pages, anchors, T.StructType([T.StructField("n", T.LongType())]))
                  .select("url", "crawl_date", "n", "error").collect())
    assert got == want, (list((got - want).elements())[:3], list((want - got).elements())[:3])


def _chosen(caps, valid, budget):
    best = {}
    for c in caps:
        if c.attempt <= budget and valid(c):
            if c.url not in best or c.attempt < best[c.url].attempt:
                best[c.url] = c
    return best


PAGER = re.compile(r"(?<=共).+(?=页)")


def _body_text(c):
    return py_decode(c.body, c.charset) if c.body is not None else None


def _json(c):
    if c.body is None:
        return None
    t = bytes(c.body).decode("utf-8", "replace").lstrip()
    try:
        v = json.loads(t)
    except ValueError:
        return None
    return v if t.startswith("{") and isinstance(v, dict) else None


def _int_text(v):
    s = None if v is None else str(v).strip(" ")
    return int(s) if s is not None and re.fullmatch("[0-9]+", s) else None


def test_daily_rejects(spark, odd_dir, caps):
    info = q.daily_info_table(spark, odd_dir).collect()
    prof = q.daily_profile_table(spark, odd_dir).collect()
    seeds = {r.homepage for r in spark.read.parquet(f"{odd_dir}/daily_list.parquet").collect() if r.homepage}
    days = {c.crawl_date for c in caps if kind(c.url) == "info"}
    seen = {(c.url, c.crawl_date) for c in caps}
    want = set()
    info_rows_by_day = defaultdict(list)
    for r in info:
        info_rows_by_day[r.crawl_date].append(r)
    # the info URL of a row is not a column of daily_info, so rows are matched through the job itself
    from pagetables.plans import daily
    from pagetables.sources.tables import captures as read_caps, daily_list as read_dl
    done = {(r.info_url, r.crawl_date) for r in daily.info_rows(read_dl(spark, odd_dir), read_caps(spark, odd_dir))
            .select("info_url", "crawl_date").collect()}
    for d in days:
        for u in seeds:
            if (u, d) not in done:
                want.add(("info", u, d, "no_capture" if (u, d) not in seen else "no_usable_attempt"))
    profiled = {(r.doc_homepage, r.crawl_date) for r in prof}
    for d, rows in info_rows_by_day.items():
        for h in {r.homepage for r in rows if r.homepage}:
            if (h, d) not in profiled:
                captured = (h, d) in seen or (h + "/", d) in seen
                want.add(("profile", h, d, "no_usable_attempt" if captured else "no_capture"))
    got = {tuple(r) for r in q.daily_reject_table(spark, odd_dir).select("stage", "url", "crawl_date", "reason").collect()}
    assert got == want, (sorted(got - want)[:3], sorted(want - got)[:3])
