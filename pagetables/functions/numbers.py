"""Number parsing for scraped counters: digit runs, 万 scaling, percentages, lenient casts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagetables.functions.text import _col, extract_between, trim_ws

WAN = "万"  # ten thousand


def first_int(c, strip_commas: bool = False) -> Column:
    """First ASCII digit run as a 64-bit integer; null when none.

    With ``strip_commas`` the thousands separators are removed first, so ``1,234`` reads
    as 1234; without it ``1,234`` reads as 1.
    """
    x = _col(c)
    if strip_commas:
        x = F.replace(x, F.lit(","), F.lit(""))
    return F.regexp_substr(x, F.lit("[0-9]+")).try_cast("bigint")


def lenient_long(c) -> Column:
    """Text to integer the way R's as.integer() reads it: surrounding blanks allowed,
    decimals truncated toward zero, anything else null."""
    d = trim_ws(_col(c)).try_cast("decimal(38,6)")
    return F.when(d.isNotNull(), d.cast("bigint"))


def lenient_double(c) -> Column:
    """Text to double; null when the trimmed text is not a plain decimal number."""
    t = trim_ws(_col(c))
    ok = t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    return F.when(ok, t.try_cast("double"))


def scale_wan(c) -> Column:
    """Counter text to BIGINT, times 10,000 exactly when it holds 万.

    Scaling happens in decimal so that ``0.57万`` is 5700, not 5699.  Thousands
    separators and blanks are dropped; malformed text gives null.
    """
    x = F.regexp_replace(_col(c), r"[,\s]", "")
    has_wan = x.contains(WAN)
    num = F.replace(x, F.lit(WAN), F.lit("")).try_cast("decimal(30,6)")
    scaled = F.when(has_wan, num * F.lit(10000)).otherwise(num)
    return F.when(scaled.isNotNull(), scaled.cast("bigint"))


def percent_to_ratio(c) -> Column:
    """Percentage text (``96``) to a fraction (0.96); null when not a number."""
    x = F.regexp_replace(_col(c), r"\s", "")
    return x.try_cast("double") / F.lit(100.0)


def page_count(c) -> Column:
    """Page count of a ``共 N 页`` pager: the first digit run between 共 and the last 页."""
    return first_int(extract_between(c, "共", "页"))
