"""Row-level table operators on seed lists: distinct, keep-last, required fields, unions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame, cols: Sequence[str], order: str = "seq") -> DataFrame:
    """Whole-row distinct over ``cols`` (nulls equal), keeping the smallest ``order`` value.

    Applying it twice changes nothing.
    """
    return df.groupBy(*cols).agg(F.min(order).alias(order)).select(order, *cols)


def distinct_keys(df: DataFrame, key: str, count_as: str = "n") -> DataFrame:
    """Distinct values of one column, null and '' included, with how often each occurs."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(count_as))


def usable_key(c) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & (F.length(col) > 0)


def dedup_keep_last(df: DataFrame, key: str, order: str = "seq") -> DataFrame:
    """One row per key value, the one with the greatest ``order``; null and '' keys dropped.

    Deduplication treats null and '' as values; the filter runs after it and only tests
    the key, so the two steps commute.  Partial aggregation makes a hot key cheap.
    """
    others = [c for c in df.columns if c not in (key, order)]
    agg = df.groupBy(key).agg(F.max_by(F.struct(order, *others), order).alias("_last"))
    return agg.where(usable_key(key)).select(F.col(f"_last.{order}").alias(order), key,
                                             *[F.col(f"_last.{c}").alias(c) for c in others])


def filter_required(df: DataFrame, not_null: Sequence[str] = (), non_empty: Sequence[str] = ()) -> DataFrame:
    """Rows whose ``not_null`` columns are present and ``non_empty`` columns hold text."""
    cond = F.lit(True)
    for c in not_null:
        cond = cond & F.col(c).isNotNull()
    for c in non_empty:
        cond = cond & usable_key(c)
    return df.where(cond)


def coverage_counts(lists: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per named list: raw row count and distinct usable (non-null, non-empty) key values."""
    parts = []
    for name, (df, key) in lists.items():
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("raw"),
                F.count_distinct(F.when(usable_key(key), F.col(key))).alias("usable"),
            ).select(F.lit(name).alias("list"), "raw", "usable")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def union_fill(tables: Mapping[str, DataFrame], tag: str = "list") -> DataFrame:
    """UNION ALL by column name; columns a table lacks are null; ``tag`` names the source."""
    out = None
    for name, df in tables.items():
        d = df.select(F.lit(name).alias(tag), *df.columns)
        out = d if out is None else out.unionByName(d, allowMissingColumns=True)
    return out
