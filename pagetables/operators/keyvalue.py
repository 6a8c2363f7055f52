"""Key/value text blocks: ``label：value`` lines to long rows or to fixed columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetables.functions.text import trim_ws

COLON = "："  # full-width colon separating a label from its value


def kv_pairs(block) -> Column:
    """Array<struct<item, value>> of the block's non-empty lines, in order.

    Each line is split at its first full-width colon; the label loses ASCII spaces and is
    trimmed, the value is trimmed; a line without a colon has value ''.
    """
    b = F.col(block) if isinstance(block, str) else block
    lines = F.filter(F.transform(F.split(b, "\n", -1), lambda x: trim_ws(x)), lambda x: F.length(x) > 0)

    def pair(line: Column) -> Column:
        has = F.locate(COLON, line) > 0
        item = trim_ws(F.replace(F.substring_index(line, COLON, 1), F.lit(" "), F.lit("")))
        value = F.when(has, trim_ws(F.substr(line, F.locate(COLON, line) + 1))).otherwise(F.lit(""))
        return F.struct(item.alias("item"), value.alias("value"))

    return F.transform(lines, pair)


def kv_lines(df: DataFrame, block: str, keep: list[str]) -> DataFrame:
    """Long table: one row per non-empty line with ``pos`` (1-based), ``item``, ``value``."""
    return df.select(*keep, F.posexplode(kv_pairs(block)).alias("_p", "_kv")).select(
        *keep, (F.col("_p") + 1).cast("int").alias("pos"), F.col("_kv.item").alias("item"), F.col("_kv.value").alias("value")
    )


def pivot_pairs(pairs, labels: Mapping[str, str]) -> dict[str, Column]:
    """Columns for known labels from an array of pairs: the last repeat wins, absent is null.

    Works inside each row, so no shuffle is needed; unknown labels are ignored here and
    stay available through :func:`kv_lines`.
    """
    p = F.col(pairs) if isinstance(pairs, str) else pairs
    out = {}
    def matching(label: str):
        return lambda x: x["item"] == F.lit(label)

    for label, name in labels.items():
        hits = F.filter(p, matching(label))
        out[name] = F.when(F.size(hits) > 0, F.element_at(hits, -1)["value"])
    return out
