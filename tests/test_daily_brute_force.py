"""The daily info and profile jobs checked against a plain-Python brute force.

The brute force builds a naive element tree with the standard library's tokenizer (close
the nearest matching open element on an end tag, close everything at the end of input)
and walks the same paths by hand.  It shares no code with the library's markup step.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pytest

from pagetables import queries as q
from pagetables.plans import daily

VOID = set("area base br col embed hr img input link meta param source track wbr".split())


class Node:
    def __init__(self, tag, attrs, parent):
        self.tag, self.attrs, self.parent, self.children = tag, dict(attrs), parent, []

    def text(self) -> str:
        return "".join(c if isinstance(c, str) else c.text() for c in self.children)

    def elements(self):
        return [c for c in self.children if isinstance(c, Node)]

    def walk(self):
        for c in self.elements():
            yield c
            yield from c.walk()


class Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", [], None)
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        n = Node(tag, attrs, self.cur)
        self.cur.children.append(n)
        if tag not in VOID:
            self.cur = n

    def handle_endtag(self, tag):
        n = self.cur
        while n is not self.root and n.tag != tag:
            n = n.parent
        if n is not self.root:
            self.cur = n.parent

    def handle_data(self, data):
        self.cur.children.append(data)


def tree(text: str) -> Node:
    b = Builder()
    b.feed(text)
    b.close()
    return b.root


def steps(node_set, path: str):
    """Child steps like 'div[2]/div/table[1]' from a set of nodes, in document order."""
    for step in path.strip("/").split("/"):
        m = re.fullmatch(r"([a-z0-9]+)(?:\[(\d+)\])?", step)
        tag, idx = m.group(1), m.group(2)
        nxt = []
        for n in node_set:
            kids = [c for c in n.elements() if c.tag == tag]
            nxt += kids if idx is None else kids[int(idx) - 1: int(idx)]
        node_set = nxt
    return node_set


def by_id(root: Node, ident: str):
    return [n for n in root.walk() if n.attrs.get("id") == ident]


def first_text(nodes):
    return nodes[0].text() if nodes else None


def has_classes(n: Node, classes) -> bool:
    tokens = (n.attrs.get("class") or "").split()
    return all(c in tokens for c in classes)


def css_first(root: Node, selector: str):
    """First element matching a 'tag.a.b tag.c' descendant chain, in document order."""
    ctx = [root]
    for part in selector.split():
        tag, *classes = part.split(".")
        found, seen = [], set()
        for c in ctx:
            for n in c.walk():
                if n.tag == tag and has_classes(n, classes) and id(n) not in seen:
                    seen.add(id(n))
                    found.append(n)
        ctx = found
    order = {id(n): i for i, n in enumerate(root.walk())}
    ctx.sort(key=lambda n: order[id(n)])
    return ctx[0].text() if ctx else None


WS = " \t\r\n"


def trim(s):
    return None if s is None else s.strip(WS)


def first_digits(s, strip_commas=False):
    if s is None:
        return None
    if strip_commas:
        s = s.replace(",", "")
    m = re.search(r"[0-9]+", s)
    return int(m.group(0)) if m else None


def lenient_int(s):
    if s is None:
        return None
    s = s.strip(WS)
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", s):
        return None
    return int(float(s)) if "." in s else int(s)


def lenient_float(s):
    if s is None:
        return None
    s = s.strip(WS)
    return float(s) if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", s) else None


def decode(body, charset):
    return bytes(body).decode("gbk" if (charset or "").upper() == "GBK" else "utf-8", errors="replace")


def info_fields(text: str) -> dict:
    root = tree(text)
    about = [c for n in by_id(root, "bp_doctor_about") for c in n.elements() if c.tag == "div"]
    second = steps(about, "div[2]/div")

    def f(base, path, text_node=False):
        nodes = steps(base, path)
        if text_node:
            for n in nodes:
                for c in n.children:
                    if isinstance(c, str):
                        return c
            return None
        return first_text(nodes)

    see = first_text(steps(by_id(root, "toptr_type_all"), "div[1]/div[3]/span"))
    return {
        "doc_name": trim(f(about, "div[1]/div[1]/div[1]/h1/a")),
        "doc_hosp": trim(f(second, "table[1]/tbody/tr/td[3]/a")),
        "homepage": trim(f(second, "div[1]/span[3]/a")),
        "see_ex_count": lenient_int(None if see is None else trim(see).replace("(", "").replace("|", "").replace(")", "")),
        "tl_num": first_digits(trim(f(second, "table[1]/tbody/tr/td[4]/a[1]"))),
        "gift_num": first_digits(trim(f(second, "table[1]/tbody/tr/td[4]/a[2]"))),
        "hot": lenient_float(trim(f(second, "div/div/div[1]/p[1]", text_node=True))),
        "total_patient": first_digits(trim(f(second, "div[2]/div/div[2]/p[1]/span[2]"))),
        "patient_tw": first_digits(trim(f(second, "div[2]/div/div[2]/p[2]/span[2]"))),
        "info_visit_total": first_digits(trim(first_text(by_id(root, "hitcnt")))),
    }


@pytest.fixture(scope="module", params=["odd", "small"])
def folder(request, odd_dir, small_dir):
    return {"odd": odd_dir, "small": small_dir}[request.param]


@pytest.fixture(scope="module")
def page_rows(spark, folder):
    return (spark.read.parquet(f"{folder}/captures.parquet").collect(),
            spark.read.parquet(f"{folder}/daily_list.parquet").collect())


def brute_info(caps, daily_list):
    seeds = {r.homepage for r in daily_list if r.homepage}
    groups = {}
    for c in caps:
        if c.url in seeds and c.url.startswith("https://www.yiyuan.test/doctor/") and c.attempt <= 9 \
                and c.body is not None and len(c.body) > 0:
            groups.setdefault((c.url, c.crawl_date), {})[c.attempt] = c
    out = []
    for (url, day), by_attempt in groups.items():
        parsed = {a: info_fields(decode(c.body, c.charset)) for a, c in by_attempt.items()}
        named = [a for a, p in parsed.items() if p["doc_name"]]
        a = min(named) if named else min(parsed)
        out.append({**parsed[a], "time": by_attempt[a].fetched_at, "crawl_date": day, "_url": url})
    return out


def test_daily_info(spark, folder, page_rows):
    want = Counter(tuple(r[c] for c in daily.INFO_COLUMNS) for r in brute_info(*page_rows))
    got = Counter(tuple(r) for r in q.daily_info_table(spark, folder).select(*daily.INFO_COLUMNS).collect())
    assert got == want, (list((got - want).elements())[:4], list((want - got).elements())[:4])


COUNTS = {"总访问": "visit_total", "昨日访问": "visit_yesterday", "总文章": "article", "总患者": "total_patient",
          "昨日诊后报到患者": "exam_yesterday", "微信诊后报到患者": "exam_wechat", "总诊后报到患者": "exam_total",
          "患者投票": "patient_vote", "感谢信": "tl_num", "心意礼物": "gift_num"}
TEXTS = {"上次在线": "ol_time", "开通时间": "open_time"}


def profile_fields(text: str) -> dict:
    root = tree(text)
    html_el = [n for n in root.elements() if n.tag == "html"]
    head = steps(html_el, "body/div[2]/div[1]/div[2]/div[2]")
    name = trim(first_text(steps(head, "div[1]/h3")))
    m = re.search("[一-鿿]+", name) if name is not None else None
    out = {
        "doc_name": m.group(0) if m else None,
        "doc_hosp": trim(first_text(steps(head, "div[2]/div/p/a[1]"))),
        "attribution": trim(css_first(root, "ul.doc_info_ul1 a.blue")),
        "doc_group": trim(css_first(root, "p.fr.fs.gray3.pr10.pt10 span.orange1")),
        "online_consult": trim(css_first(root, "a.zixun span.d-s-icon")),
        "personal_dc": trim(css_first(root, "a.familydoc")),
        "oder": trim(css_first(root, "a.guahao")),
        "doc_team": trim(css_first(root, "a.teamdoc")),
    }
    stats = {}
    block = css_first(root, "ul.space_statistics")
    for line in (trim(block) or "").split("\n") if block is not None else []:
        line = line.strip(WS)
        if not line:
            continue
        item, sep, value = line.partition("：")
        stats[item.replace(" ", "").strip(WS)] = value.strip(WS) if sep else ""
    for label, col in COUNTS.items():
        out[col] = first_digits(stats.get(label), strip_commas=True)
    for label, col in TEXTS.items():
        out[col] = stats.get(label)
    return out


def test_daily_profile(spark, folder, page_rows):
    caps, daily_list = page_rows
    info = brute_info(caps, daily_list)
    wanted = {(r["homepage"], r["crawl_date"]) for r in info if r["homepage"]}
    best = {}
    for c in caps:
        if c.body is None or len(c.body) == 0 or c.attempt > 9:
            continue
        for h in {c.url, c.url[:-1] if c.url.endswith("/") else None}:
            if (h, c.crawl_date) in wanted and (c.url == h or c.url == h + "/"):
                key = (h, c.crawl_date)
                if key not in best or c.attempt < best[key].attempt:
                    best[key] = c
    cols = daily.PROFILE_COLUMNS
    want = Counter()
    for (h, day), c in best.items():
        row = {**profile_fields(decode(c.body, c.charset)), "time": c.fetched_at, "doc_homepage": h, "crawl_date": day}
        want[tuple(row[k] for k in cols)] += 1
    got = Counter(tuple(r) for r in q.daily_profile_table(spark, folder).select(*cols).collect())
    assert got == want, (list((got - want).elements())[:3], list((want - got).elements())[:3])
