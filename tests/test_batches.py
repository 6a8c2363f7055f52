"""Pages reach Python in batches of bounded size; the pages are made up for the test."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetables.sources.tables import captures


@F.arrow_udf(T.LongType())
def batch_bytes(pages: pa.Array) -> pa.Array:
    return pa.array([pages.nbytes] * len(pages))


def test_large_pages_come_a_few_at_a_time(spark, tiny_dir):
    captures(spark, tiny_dir)
    pages = spark.range(0, 3_000, 1, 1).select(F.concat(F.repeat(F.lit("<p>"), 4_000), F.col("id").cast("string")).alias("html"))
    assert pages.select(batch_bytes("html").alias("n")).agg(F.max("n")).first()[0] < 6_000_000
