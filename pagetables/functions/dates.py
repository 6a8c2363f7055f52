"""Date handling: UTC crawl dates, relative day words, year completion and run labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagetables.functions.text import _col

TODAY = "今天"
YESTERDAY = "昨天"

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def relative_date(c, as_of) -> Column:
    """Replace 今天 and 昨天 with ``as_of`` and the day before, as ``yyyy-MM-dd`` text."""
    day = _col(as_of)
    x = F.replace(_col(c), F.lit(TODAY), F.date_format(day, "yyyy-MM-dd"))
    return F.replace(x, F.lit(YESTERDAY), F.date_format(F.date_sub(day, 1), "yyyy-MM-dd"))


def complete_year(c, as_of) -> Column:
    """Prefix ``as_of``'s year and a dash to non-null text shorter than 10 characters."""
    x = _col(c)
    return F.when(
        x.isNotNull() & (F.length(x) < 10),
        F.concat(F.year(_col(as_of)).cast("string"), F.lit("-"), x),
    ).otherwise(x)


def normalise_date(c, as_of) -> Column:
    """Relative words replaced, year completed, then read strictly as ``yyyy-MM-dd``."""
    text = complete_year(relative_date(c, as_of), as_of)
    ok = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))


def date_tokens(c, fmt: str = "yyyyMMdd") -> Column:
    """Run labels such as ``20180501`` or ``2018.05.01.12.30.00`` for file names."""
    return F.date_format(_col(c), fmt)
