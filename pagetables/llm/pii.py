"""Personal data in texts: patterns propose spans, checksums confirm them, context adjusts the score.

All work is done by Spark's own functions on whole texts.  Positions are in characters
(code points), the end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetables.llm import ranges
from pagetables.llm.columns import unused

LEAST_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.2
MASK = "<PII>"
SPANS = "array<struct<kind: string, start: int, end: int, score: double>>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    """Whether the digits pass the Luhn check: from the right, every second one counts double."""
    digits = F.reverse(_digits(match))

    def weight(i: Column) -> Column:
        d = F.substring(digits, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return F.when(d > 9, d - 9).otherwise(d)

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda t, i: t + weight(i))
    return total % 10 == 0


def _mod97(match: Column) -> Column:
    """Whether an account number, its first four characters last and A-Z as 10-35, is 1 modulo 97."""
    plain = F.regexp_replace(match, " ", "")
    turned = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))

    def add(rest: Column, i: Column) -> Column:
        code = F.ascii(F.substring(turned, i, F.lit(1)))
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), add) == 1


def _phone_length(match: Column) -> Column:
    return F.length(_digits(match)).between(8, 15)


def _address_parts(match: Column) -> Column:
    """Whether each of the four numbers is at most 255."""
    return match.rlike(r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})){3}$")


class Kind(NamedTuple):
    """A pattern, the check its matches must pass, their score and the words that raise it."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str


# A pattern starts where no longer match could have started, and its repetitions do not
# backtrack; so a search takes time in proportion to the text.
_LOCAL = "[A-Za-z0-9._%+-]"
KINDS = (
    Kind("email", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.8, "mail|contact|kontakt|correo|courriel"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _address_parts, 0.6, "ip|host|server|address|login"),
    # 16 to 19 digits, with no further digit beside them that belongs to the number
    Kind("card", "(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])", _luhn, 0.7,
         "card|visa|credit|karte|tarjeta|carte"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", _phone_length, 0.5, "phone|tel|call|mobile|fax|handy"),
    Kind("iban", "(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}+(?![A-Za-z0-9])", _mod97, 0.7,
         "iban|account|bank|konto|cuenta|compte"),
    # Short numbers pass their checks by chance, so these need a context word.
    Kind("short_card", "(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,14}+(?![ -]?[0-9])", _luhn, 0.4,
         "card|visa|credit|amex|karte|tarjeta|carte"),
    Kind("ssn", "(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda m: F.lit(True), 0.4,
         "ssn|social security"),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def _spans(text: Column, matches: Column, kind: Kind) -> Column:
    """Spans of the matches that pass: the text is what lies between matches, and the matches, in turn."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    turns = F.zip_with(F.slice(F.split(text, kind.pattern, -1), F.lit(1), F.size(matches)), matches,
                       lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match")))

    def add(done: Column, x: Column) -> Column:
        first = done["at"] + x["gap"]
        past = first + F.length(x["match"])
        begin = F.greatest(first - CONTEXT_CHARS, F.lit(0))
        near = F.lower(F.concat(F.substring(text, begin + 1, first - begin), F.lit(" "),
                                F.substring(text, past + 1, F.lit(CONTEXT_CHARS))))
        score = kind.score + F.when(near.rlike(rf"\b(?:{kind.context})"), CONTEXT_BONUS).otherwise(0.0)
        span = F.struct(F.lit(kind.name).alias("kind"), first.alias("start"), past.alias("end"), score.alias("score"))
        return F.struct(past.alias("at"), F.when(
            kind.valid(x["match"]) & (score >= LEAST_SCORE), F.concat(done["spans"], F.array(span).cast(SPANS))
        ).otherwise(done["spans"]).alias("spans"))

    return F.when(F.size(matches) > 0, F.aggregate(turns, start, add)["spans"]).otherwise(F.array().cast(SPANS))


def find_personal_data(docs: DataFrame, text: str = "text", into: str = "pii") -> DataFrame:
    """``docs`` with a column ``into``: an array of spans (kind, start, end, score), by kind, then start.

    Matches of one kind do not overlap; spans of different kinds may.  Null and empty texts
    have no spans.  All rows and columns stay; a column already named ``into`` is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    names = unused(docs, *[f"_{k.name}" for k in KINDS])
    found = docs.withColumns({name: F.regexp_extract_all(body, F.lit(k.pattern), F.lit(0)) for name, k in zip(names, KINDS)})
    return found.withColumn(into, F.concat(*[_spans(body, F.col(name), k) for name, k in zip(names, KINDS)])).drop(*names)


def mask_personal_data(docs: DataFrame, text: str = "text", mask: str = MASK) -> DataFrame:
    """``docs`` with each span of personal data in its text replaced by ``mask``; overlapping spans get one."""
    body = F.col(text)
    found, joined = unused(docs, "_pii", "_cut")
    spans = F.transform(found, lambda x: F.struct(x["start"].cast("long").alias("first"),
                                                   x["end"].cast("long").alias("past")))
    cut = F.col(joined)
    past = lambda i: F.when(i > 0, F.get(cut, i - 1)["past"]).otherwise(0).cast("int")
    pieces = F.transform(cut, lambda x, i: F.concat(
        F.substring(body, past(i) + 1, x["first"].cast("int") - past(i)), F.lit(mask)))
    masked = F.concat(F.array_join(pieces, ""), F.substring(body, past(F.size(cut)) + 1, F.length(body)))
    return find_personal_data(docs, text, found).withColumn(joined, ranges.joined(spans)).withColumn(
        text, F.when(F.size(joined) > 0, masked).otherwise(body)).drop(found, joined)
