"""The daily crawl: stage 1 reads doctors' info pages, stage 2 their personal sites.

Both stages produce one row per page and crawl day.  Stage 2 visits the personal-site
links that stage 1 found on the same day.  Results are stored partitioned by
``crawl_date`` so a re-run of one day replaces only that day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetables.functions.numbers import first_int, lenient_double, lenient_long
from pagetables.functions.text import build_url, first_match, strip_tokens, trim_ws
from pagetables.functions.urls import BUDGETS
from pagetables.operators.keyvalue import kv_pairs, pivot_pairs
from pagetables.operators.markup import css_path, read_fields
from pagetables.operators.rows import distinct_rows, usable_key
from pagetables.plans.base import captures_for
from pagetables.operators.attempts import choose_attempt
from pagetables.sources.captures import decode_body, has_body

INFO_BUDGET = BUDGETS["info"]
SITE_BUDGET = BUDGETS["site"]

INFO_COLUMNS = ["doc_name", "doc_hosp", "homepage", "see_ex_count", "tl_num", "gift_num", "hot",
                "total_patient", "patient_tw", "info_visit_total", "time", "crawl_date"]
PROFILE_COLUMNS = ["visit_total", "visit_yesterday", "article", "total_patient", "exam_yesterday", "exam_wechat",
                   "exam_total", "patient_vote", "tl_num", "gift_num", "ol_time", "open_time", "doc_name",
                   "doc_hosp", "attribution", "online_consult", "personal_dc", "oder", "doc_group", "doc_team",
                   "time", "doc_homepage", "crawl_date"]

# What a personal site's page itself says.
SITE_FIELDS = [c for c in PROFILE_COLUMNS if c not in ("time", "doc_homepage", "crawl_date")]

_ABOUT = '//*[@id="bp_doctor_about"]/div'
INFO_PATHS = {
    "doc_name": _ABOUT + "/div[1]/div[1]/div[1]/h1/a",
    "doc_hosp": _ABOUT + "/div[2]/div/table[1]/tbody/tr/td[3]/a",
    "homepage": _ABOUT + "/div[2]/div/div[1]/span[3]/a",
    "see_ex": '//*[@id="toptr_type_all"]/div[1]/div[3]/span',
    "tl": _ABOUT + "/div[2]/div/table[1]/tbody/tr/td[4]/a[1]",
    "gift": _ABOUT + "/div[2]/div/table[1]/tbody/tr/td[4]/a[2]",
    "hot": _ABOUT + "/div[2]/div/div/div/div[1]/p[1]/text()",
    "pa_count": _ABOUT + "/div[2]/div/div[2]/div/div[2]/p[1]/span[2]",
    "pa_tw": _ABOUT + "/div[2]/div/div[2]/div/div[2]/p[2]/span[2]",
    "visit": '//*[@id="hitcnt"]',
}

# The info-page text that each field is read from.
INFO_FIELDS = {
    "doc_name": "doc_name", "doc_hosp": "doc_hosp", "homepage": "homepage", "see_ex_count": "see_ex", "tl_num": "tl",
    "gift_num": "gift", "hot": "hot", "total_patient": "pa_count", "patient_tw": "pa_tw", "info_visit_total": "visit",
}

SITE_PATHS = {
    "_name": "/html/body/div[2]/div[1]/div[2]/div[2]/div[1]/h3",
    "doc_hosp": "/html/body/div[2]/div[1]/div[2]/div[2]/div[2]/div/p/a[1]",
    "attribution": css_path("ul.doc_info_ul1 a.blue"),
    "doc_group": css_path("p.fr.fs.gray3.pr10.pt10 span.orange1"),
    "online_consult": css_path("a.zixun span.d-s-icon"),
    "personal_dc": css_path("a.familydoc"),
    "oder": css_path("a.guahao"),
    "doc_team": css_path("a.teamdoc"),
    "_stats": css_path("ul.space_statistics"),
}

# Statistics labels on a personal site and the columns they fill.
COUNT_LABELS = {
    "总访问": "visit_total",
    "昨日访问": "visit_yesterday",
    "总文章": "article",
    "总患者": "total_patient",
    "昨日诊后报到患者": "exam_yesterday",
    "微信诊后报到患者": "exam_wechat",
    "总诊后报到患者": "exam_total",
    "患者投票": "patient_vote",
    "感谢信": "tl_num",
    "心意礼物": "gift_num",
}
TEXT_LABELS = {"上次在线": "ol_time", "开通时间": "open_time"}

CJK_RUN = "[一-鿿]+"


def info_seeds(daily_list: DataFrame) -> DataFrame:
    """Distinct usable info-page URLs with their first position in the list."""
    d = distinct_rows(daily_list, ["homepage"])
    return d.where(usable_key("homepage")).select(F.col("homepage").alias("info_url"), F.col("seq").alias("seed_seq"))


# The two info-page fields stage 2 needs: the name (to choose the attempt) and the link.
LINK_PATHS = {k: INFO_PATHS[k] for k in ("doc_name", "homepage")}


def info_values(texts: dict[str, Column]) -> dict[str, Column]:
    """The typed info fields from the trimmed text of each place in INFO_PATHS."""
    return {
        "doc_name": texts["doc_name"],
        "doc_hosp": texts["doc_hosp"],
        "homepage": texts["homepage"],
        "see_ex_count": lenient_long(strip_tokens(texts["see_ex"], ["(", "|", ")"])),
        "tl_num": first_int(texts["tl"]),
        "gift_num": first_int(texts["gift"]),
        "hot": lenient_double(texts["hot"]),
        "total_patient": first_int(texts["pa_count"]),
        "patient_tw": first_int(texts["pa_tw"]),
        "info_visit_total": first_int(texts["visit"]),
    }


def info_rows(daily_list: DataFrame, captures: DataFrame, links_only: bool = False) -> DataFrame:
    """Stage 1 with the info URL and seed order kept (internal columns ``info_url``, ``seed_seq``).

    With ``links_only`` only the name and the personal-site link are read from each page
    (same attempt choice), which is all stage 2 needs; the other fields are then never
    looked for.
    """
    seeds = info_seeds(daily_list)
    caps = captures_for(captures, "info").join(seeds.select(F.col("info_url").alias("url")), "url", "left_semi")
    pages = caps.where(has_body() & (F.col("attempt") <= INFO_BUDGET)).select(
        "url", "attempt", "crawl_date", "fetched_at", decode_body().alias("_html"))
    parsed, raw = read_fields(pages, "_html", LINK_PATHS if links_only else INFO_PATHS)
    vals = {k: trim_ws(v) for k, v in raw.items()}
    named = F.coalesce(F.length(vals["doc_name"]) > 0, F.lit(False))
    if links_only:
        chosen = choose_attempt(
            parsed, ["url", "crawl_date"], valid=F.lit(True), budget=INFO_BUDGET,
            carry={"homepage": vals["homepage"], "time": F.col("fetched_at")},
            prefer=F.when(named, F.lit(0)).otherwise(F.lit(1)),
        )
        return chosen.join(seeds.withColumnRenamed("info_url", "url"), "url").withColumnRenamed("url", "info_url")
    fields = info_values(vals) | {"time": F.col("fetched_at")}
    chosen = choose_attempt(
        parsed, ["url", "crawl_date"], valid=F.lit(True), budget=INFO_BUDGET, carry=fields,
        prefer=F.when(named, F.lit(0)).otherwise(F.lit(1)),
    )
    return chosen.join(seeds.withColumnRenamed("info_url", "url"), "url").withColumnRenamed("url", "info_url")


def daily_info(daily_list: DataFrame, captures: DataFrame) -> DataFrame:
    """One row per info page and crawl day: counters and the personal-site link."""
    return info_rows(daily_list, captures).select(*INFO_COLUMNS)


def profile_inputs(info: DataFrame) -> DataFrame:
    """Per crawl day: stage-1 rows, last per homepage in seed order, usable homepages only."""
    last = info.groupBy("crawl_date", "homepage").agg(F.max("seed_seq").alias("seed_seq"))
    return last.where(usable_key("homepage"))


def site_captures(inputs: DataFrame, captures: DataFrame) -> DataFrame:
    """Captures of the sites in ``inputs`` (crawl_date, homepage) with ``doc_homepage``; the capture URL is H or H + '/'."""
    wanted = inputs.select("crawl_date", F.col("homepage").alias("doc_homepage"))
    req = wanted.select(
        "crawl_date", "doc_homepage",
        F.explode(F.array(F.col("doc_homepage"), build_url(F.col("doc_homepage"), "/"))).alias("url"),
    ).distinct()
    return captures_for(captures, "site").join(req, ["url", "crawl_date"])


def site_fields(pages: DataFrame, *keep: str) -> DataFrame:
    """The profile fields on each personal site (SITE_FIELDS), read from its charset and body, after the columns to keep."""
    parsed, vals = read_fields(pages.select(*keep, decode_body().alias("_html")), "_html", SITE_PATHS)
    pairs = kv_pairs(trim_ws(vals["_stats"]))
    wide = parsed.select(*keep, pairs.alias("_kv"), *[
        v.alias(k) for k, v in vals.items() if k != "_stats"
    ])
    stats = pivot_pairs("_kv", {**COUNT_LABELS, **TEXT_LABELS})
    cols = {name: first_int(stats[name], strip_commas=True) for name in COUNT_LABELS.values()}
    cols.update({name: stats[name] for name in TEXT_LABELS.values()})
    cols["doc_name"] = first_match(trim_ws(F.col("_name")), CJK_RUN)
    for c in ("doc_hosp", "attribution", "online_consult", "personal_dc", "oder", "doc_group", "doc_team"):
        cols[c] = trim_ws(F.col(c))
    return wide.withColumns(cols).select(*keep, *SITE_FIELDS)


def profile_rows(inputs: DataFrame, captures: DataFrame) -> DataFrame:
    """Stage 2 for (crawl_date, homepage) inputs."""
    usable = site_captures(inputs, captures).where(has_body() & (F.col("attempt") <= SITE_BUDGET))
    # Pages are read before one attempt is chosen, so that no page is sorted for the choice.
    read = site_fields(usable, "doc_homepage", "crawl_date", "attempt", "fetched_at")
    return choose_attempt(read, ["doc_homepage", "crawl_date"], valid=F.lit(True), budget=SITE_BUDGET,
                          carry={"time": F.col("fetched_at"), **{c: F.col(c) for c in SITE_FIELDS}}).select(*PROFILE_COLUMNS)


def daily_profile(daily_list: DataFrame, captures: DataFrame) -> DataFrame:
    """One row per personal site found by stage 1 and crawl day."""
    info = info_rows(daily_list, captures, links_only=True)
    return profile_rows(profile_inputs(info), captures)


def daily_rejects(daily_list: DataFrame, captures: DataFrame, info: DataFrame | None = None) -> DataFrame:
    """Usable requests of either stage that produced no row that day, with a reason.

    Stage one's rows are needed several times; pass them as ``info`` if they are stored.
    """
    info = info_rows(daily_list, captures, links_only=True) if info is None else info
    seeds = info_seeds(daily_list).select(F.col("info_url").alias("url"))
    icaps = captures_for(captures, "info", ("url", "crawl_date"))
    days = icaps.select("crawl_date").distinct()
    # every usable seed on every crawl day of the info stage (days: a handful of rows)
    expected = seeds.crossJoin(F.broadcast(days))
    got = info.select(F.col("info_url").alias("url"), "crawl_date")
    missing = expected.join(got, ["url", "crawl_date"], "left_anti")
    seen = icaps.distinct()
    info_rej = missing.join(seen.withColumn("_seen", F.lit(True)), ["url", "crawl_date"], "left").select(
        F.lit("info").alias("stage"), "url", "crawl_date",
        F.when(F.col("_seen"), F.lit("no_usable_attempt")).otherwise(F.lit("no_capture")).alias("reason"),
    )
    inputs = profile_inputs(info).select(F.col("homepage").alias("url"), "crawl_date")
    prof = profile_rows(profile_inputs(info), captures).select(F.col("doc_homepage").alias("url"), "crawl_date")
    pmiss = inputs.join(prof, ["url", "crawl_date"], "left_anti")
    scaps = captures_for(captures, "site", ("url", "crawl_date")).distinct()
    # A site is asked for under its homepage as listed, and with a slash added.
    asked = pmiss.select("url", "crawl_date", F.explode(F.array("url", F.concat("url", F.lit("/")))).alias("_u"))
    seen_sites = asked.join(scaps.withColumnRenamed("url", "_u"), ["_u", "crawl_date"], "left_semi")
    seen_sites = seen_sites.select("url", "crawl_date").distinct().withColumn("_seen", F.lit(True))
    prof_rej = pmiss.join(seen_sites, ["url", "crawl_date"], "left").select(
        F.lit("profile").alias("stage"), "url", "crawl_date",
        F.when(F.col("_seen"), F.lit("no_usable_attempt")).otherwise(F.lit("no_capture")).alias("reason"),
    )
    return info_rej.unionByName(prof_rej)
