"""String expressions: trimming, squashing, label-delimited extraction and URL building."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters R's trimws() strips: space, tab, carriage return, line feed.
TRIM_CHARS = " \t\r\n"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Strip space, tab, CR and LF from both ends (Spark's trim() keeps tabs and newlines)."""
    return F.btrim(_col(c), F.lit(TRIM_CHARS))


def squash_ws(c) -> Column:
    """Collapse each run of whitespace, ideographic space included, to one ASCII space."""
    return F.regexp_replace(_col(c), r"[\s　]+", " ")


def strip_tokens(c, tokens: Iterable[str]) -> Column:
    """Delete every occurrence of each literal token."""
    out = _col(c)
    for tok in tokens:
        out = F.replace(out, F.lit(tok), F.lit(""))
    return out


def extract_between(c, left: str, right: str | None = None) -> Column:
    """Greedy text between two labels on one line, or from a label to the end of the line.

    The match runs to the *last* right-hand label on the line; null when either label is
    absent or nothing lies between them.
    """
    left_q = re.escape(left)
    if right is None:
        pattern = f"(?<={left_q}).+"
    else:
        pattern = f"(?<={left_q}).+(?={re.escape(right)})"
    return F.regexp_substr(_col(c), F.lit(pattern))


def id_from_url(c, prefix: str, suffix: str = ".htm") -> Column:
    """The id between a URL path prefix and ``.htm`` (greedy), null when absent."""
    return extract_between(c, prefix, suffix)


def first_match(c, pattern: str) -> Column:
    """First match of a regular expression, null when there is none."""
    return F.regexp_substr(_col(c), F.lit(pattern))


def labelled_dates(c, label: str = "时间：") -> Column:
    """Array of every ``yyyy-MM-dd`` that directly follows a label, duplicates kept."""
    return F.regexp_extract_all(_col(c), F.lit(re.escape(label) + r"([0-9]{4}-[0-9]{2}-[0-9]{2})"), 1)


def drop_time(c) -> Column:
    """Cut text at its first space (``2018-05-01 12:30`` -> ``2018-05-01``)."""
    return F.regexp_replace(_col(c), " .+", "")


def build_url(*parts) -> Column:
    """Concatenate literal and column parts; any null part gives a null URL."""
    cols = [F.lit(p) if isinstance(p, str) else p for p in parts]
    return F.concat(*cols)


def join_labels(c) -> Column:
    """Join an array of labels, each trimmed, with single spaces; an empty array gives ''."""
    return F.array_join(F.transform(_col(c), lambda x: trim_ws(x)), " ")
