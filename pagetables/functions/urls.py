"""URL layout of the doctor-directory site: hosts, request templates and response kinds.

These are the addresses the crawler requests; jobs build them from seed columns and match
them exactly against ``captures.url``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagetables.functions.text import _col, build_url, id_from_url

MOBILE_HOST = "m.yiyuan.test"
DESKTOP_HOST = "www.yiyuan.test"
SITE_DOMAIN = "yiyuan.test"

# Response kinds, in the order they are tested (article pages live under /touch/doctor/).
KINDS = ("article_page", "vote_page", "gift_page", "vote_index", "profile", "hospital", "info", "site")

# Text that every URL of a kind holds.  A Parquet scan can look for it, unlike kind_of.
URL_MARKS = {
    "article_page": "/loadmorearticle?",
    "vote_page": "/ajaxshowlist?",
    "gift_page": "/ajaxgetpresentlist.htm",
    "vote_index": "/jingyan/",
    "profile": "/touch/doctor/",
    "hospital": "/hospital/",
    "info": f"//{DESKTOP_HOST}/doctor/",
    "site": f".{SITE_DOMAIN}",
}

# What the requests of a kind start with, where the jobs build them from an id alone.
ARTICLE_PAGES = f"https://{MOBILE_HOST}/touch/doctor/loadmorearticle?id="
VOTE_PAGES = f"https://{MOBILE_HOST}/ndoctor/ajaxshowlist?"
GIFT_PAGES = f"http://{DESKTOP_HOST}/api/doctor/"
HOSPITAL_PAGES = f"http://{DESKTOP_HOST}/hospital/"

# The page number in the address of a list page.
PAGE_NUMBER = r"(?<=[?&]p=)[1-9][0-9]*$|(?<=&num=)[1-9][0-9]*(?=&)"
_BEFORE_AND_NUMBER = r"([?&]p=)[1-9][0-9]*$|(&num=)[1-9][0-9]*(?=&)"

# Attempt budgets per kind (first try included): daily pages 9, gift pages 11, else 12.
DEFAULT_BUDGET = 12
BUDGETS = {"info": 9, "site": 9, "gift_page": 11}

# Kinds whose body must be one JSON object to be usable.
JSON_KINDS = ("article_page", "vote_page")
# Kinds holding HTML markup (the vote index is script text, the list pages are JSON).
HTML_KINDS = ("profile", "gift_page", "hospital", "info", "site")


def kind_of(url) -> Column:
    """Response kind of a captured URL, or null for anything else."""
    u = _col(url)
    return (
        F.when(u.contains(URL_MARKS["article_page"]), F.lit("article_page"))
        .when(u.contains(URL_MARKS["vote_page"]), F.lit("vote_page"))
        .when(u.contains(URL_MARKS["gift_page"]), F.lit("gift_page"))
        .when(u.contains(URL_MARKS["vote_index"]), F.lit("vote_index"))
        .when(u.rlike(r"^https?://[^/]+/touch/doctor/[^/?]+\.htm$"), F.lit("profile"))
        .when(u.contains(URL_MARKS["hospital"]), F.lit("hospital"))
        .when(u.rlike(r"^https?://" + DESKTOP_HOST.replace(".", r"\.") + "/doctor/"), F.lit("info"))
        .when(u.rlike(r"^https?://[^/.]+\." + SITE_DOMAIN.replace(".", r"\.") + r"/?$")
              & ~u.rlike(r"^https?://(www|m)\."), F.lit("site"))
    )


def budget_of(kind) -> Column:
    k = _col(kind)
    out = F.lit(DEFAULT_BUDGET)
    for name, b in BUDGETS.items():
        out = F.when(k == F.lit(name), F.lit(b)).otherwise(out)
    return out


def doctor_id_from_seed_url(url) -> Column:
    """Doctor id of a mobile profile link ``//host/touch/doctor/<id>.htm``."""
    return id_from_url(url, "/touch/doctor/")


def profile_url(seed_url) -> Column:
    return build_url("https:", _col(seed_url))


def article_page_url(doctor_id, page) -> Column:
    return build_url(ARTICLE_PAGES, _col(doctor_id),
                     "&p=", _col(page).cast("string"))


def gift_page_url(doctor_id, page) -> Column:
    return build_url(GIFT_PAGES, _col(doctor_id),
                     "/ajaxgetpresentlist.htm?p=", _col(page).cast("string"))


def info_url(doctor_id) -> Column:
    return build_url(f"https://{DESKTOP_HOST}/doctor/", _col(doctor_id), ".htm")


def hospital_url(hosp_id) -> Column:
    return build_url(HOSPITAL_PAGES, _col(hosp_id), ".htm")


def vote_page_url(period, pinyin, vote_doctor_id, page) -> Column:
    return build_url(
        VOTE_PAGES + "is2YearsAgo=", _col(period).cast("string"),
        "&diseasekey=all&doctorPinyin=", _col(pinyin), "&doctorId=", _col(vote_doctor_id),
        "&pinyinRef=", _col(pinyin), "&num=", _col(page).cast("string"), "&size=10",
    )


def list_of_page(url) -> Column:
    """A list page's address without PAGE_NUMBER, which names its list."""
    # Looking back from every character, as PAGE_NUMBER does, takes several times as long.
    return F.regexp_replace(_col(url), _BEFORE_AND_NUMBER, "$1$2")


# Link to a doctor's vote index as it appears in profile markup.
VOTE_INDEX_LINK = r"//" + MOBILE_HOST.replace(".", r"\.") + r"/jingyan/all-[^\"'<>\s]+?\.htm"
