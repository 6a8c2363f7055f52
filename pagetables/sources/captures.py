"""The captures table: decoding bodies, classifying URLs and parsing JSON payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetables.functions.text import _col
from pagetables.functions.urls import JSON_KINDS, budget_of, kind_of

REPLACEMENT = "�"


def decode_body(body="body", charset="charset") -> Column:
    """Body bytes as text: GBK when the declared charset is GBK (any case), else UTF-8.

    Invalid byte sequences become U+FFFD (needs ``spark.sql.legacy.codingErrorAction``,
    set by :func:`pagetables.session.configure`).
    """
    b, cs = _col(body), _col(charset)
    return F.when(F.upper(cs) == F.lit("GBK"), F.decode(b, "GBK")).otherwise(F.decode(b, "UTF-8"))


def json_object(text) -> Column:
    """Parsed VARIANT when the text is exactly one JSON object, else null.

    The parser stops after the first value, so the text is parsed as the first of two list
    items: whatever follows the object then breaks the list or moves the second item.  Of
    repeated keys the last one counts (set by :func:`pagetables.session.configure`).
    """
    t = F.ltrim(_col(text))
    pair = F.try_parse_json(F.concat(F.lit("["), t, F.lit(',"end"]')))
    whole = lambda p: t.startswith("{") & (F.try_variant_get(p, "$[1]", "string") == "end")
    # The pair is an array's item, since an expression that is named twice can be worked out twice.
    return F.get(F.transform(F.array(pair), lambda p: F.when(whole(p), F.try_variant_get(p, "$[0]", "variant"))), F.lit(0))


def has_body(body="body") -> Column:
    """A body that decodes to non-empty text: any non-empty byte string does."""
    b = _col(body)
    return b.isNotNull() & (F.octet_length(b) > 0)


def with_kind(df: DataFrame) -> DataFrame:
    """Add the response kind of each URL; a stored ``kind`` column is kept as it is, so a
    filter on it prunes the partitions of a table written by :func:`stage_captures`."""
    if "kind" in df.columns:
        return df
    return df.withColumn("kind", kind_of("url"))


def narrow(captures: DataFrame, *cols: str) -> DataFrame:
    """The named columns, plus a stored ``kind`` column when the table has one."""
    extra = ["kind"] if "kind" in captures.columns and "kind" not in cols else []
    return captures.select(*cols, *extra)


def stage_captures(captures: DataFrame, path: str) -> None:
    """Store captures partitioned by crawl day and response kind.

    Every job reads the captures of one or two kinds.  On the raw table each job scans all
    bodies; on the staged copy a job reads only its kinds' folders (and one day's folder
    for the daily run).  Re-staging a day replaces only that day's folders.
    """
    (with_kind(captures).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("crawl_date", "kind").parquet(path))


def generic_usable(kind="kind", body="body", charset="charset") -> Column:
    """Usable response: non-empty body, and one JSON object for the JSON list kinds."""
    k = _col(kind)
    is_json_kind = k.isin(*JSON_KINDS)
    return has_body(body) & (
        ~F.coalesce(is_json_kind, F.lit(False))
        | json_object(decode_body(body, charset)).isNotNull()
    )


def decode_captures(captures: DataFrame) -> DataFrame:
    """One row per capture with a body: url, attempt, crawl_date, charset and decoded text."""
    return captures.where(F.col("body").isNotNull()).select(
        "url", "attempt", "crawl_date", "charset", decode_body().alias("text")
    )


def json_payloads(captures: DataFrame) -> DataFrame:
    """Article and vote list captures parsed as JSON: corrupt flag, page count, item count."""
    rows = captures.where(
        F.col("body").isNotNull()
        & (F.col("url").contains("/loadmorearticle?") | F.col("url").contains("/ajaxshowlist?"))
    )
    text = F.decode(F.col("body"), "UTF-8")
    v = json_object(text)
    is_article = F.col("url").contains("/loadmorearticle?")
    pages_text = F.when(is_article, F.try_variant_get(v, "$.pageInfo.pages", "string")).otherwise(
        F.try_variant_get(v, "$.data.pageInfo.totalPage", "string")
    )
    content = F.try_variant_get(v, "$.content", "string")
    items = F.when(
        is_article,
        F.when(content.isNotNull(), F.size(F.regexp_extract_all(content, F.lit(r"<li[\s>/]"), 0)).cast("bigint")),
    ).otherwise(F.size(F.try_variant_get(v, "$.data.list", "array<variant>")).cast("bigint"))
    items = F.when(items >= 0, items)
    return rows.select(
        "url", "attempt", "crawl_date",
        v.isNull().alias("corrupt"),
        integer_text(pages_text).alias("page_count"),
        items.alias("items"),
    )


def integer_text(c) -> Column:
    """BIGINT from text holding only digits (JSON integers or numeric strings), else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("bigint"))


def with_budget(df: DataFrame) -> DataFrame:
    return df.withColumn("budget", budget_of("kind"))
