"""A stored table of the personal sites' daily statistics with one column for each label.

Nobody lists the labels: a day is stored with the columns its pages show, and reading merges
the days' columns.  So a new label needs no rewrite of earlier days, which read as null there.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetables.operators.keyvalue import pivot_pairs
from pagetables.sources import files

STATS = "array<struct<label: string, value: string>>"


def column_name(label: str) -> str:
    """A column name for a label; characters that differ by case only, or mean something in a name, are escaped."""
    def plain(c: str) -> bool:
        return c.isalnum() and c == c.lower() == c.upper().lower()

    kept = plain if label != "url" else lambda c: False  # the table has a column url of its own
    return "".join(c if kept(c) else "".join(f"%{b:02x}" for b in c.encode()) for c in label)


def store_day(pages: DataFrame, path: str, day) -> None:
    """Store one crawl day's statistics, replacing only that day.

    ``pages`` holds url and ``pairs``, an array of (item, value) in page order; of a repeated
    item the last one counts, and pages without items have no row.
    """
    pages = pages.select("url", F.filter("pairs", lambda x: x["item"] != "").alias("pairs")).where(F.size("pairs") > 0)
    labels = [r[0] for r in pages.select(F.explode("pairs.item")).distinct().collect()]  # the table's columns
    columns = pivot_pairs("pairs", {label: column_name(label) for label in labels})
    files.write_days(pages.select("url", *[value.alias(name) for name, value in columns.items()]), path, day=day)


def read_statistics(spark: SparkSession, path: str) -> DataFrame:
    """All stored days with every column any of them has."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def by_label(stored: DataFrame) -> DataFrame:
    """url, crawl_date and ``stats``: label and value of each column, labels in code-point order."""
    labels = sorted((unquote(name), name) for name in stored.columns if name not in ("url", "crawl_date"))
    stats = F.array(*[F.struct(F.lit(label).alias("label"), F.col(f"`{name}`").alias("value")) for label, name in labels])
    return stored.select("url", "crawl_date", stats.cast(STATS).alias("stats"))
