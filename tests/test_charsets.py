"""Charsets told from bytes: against the declared ones, and after hiding or swapping these."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pagetables.operators.charsets import recover_charsets
from pagetables.sources.captures import decode_body
from tests.oracle import rows_of_spark

KEY = ["url", "attempt", "crawl_date"]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_at_most_one_in_a_hundred_differs(spark, request, folder):
    caps = spark.read.parquet(f"{request.getfixturevalue(folder)}/captures.parquet").where("body is not null")
    wide = caps.where(F.decode("body", "ISO-8859-1").rlike("[\\x80-\\xff]") & F.col("charset").isNotNull())
    found = recover_charsets(wide, "found").groupBy("charset").agg(
        F.count("*").alias("n"), F.count_if(F.col("found") != F.col("charset")).alias("wrong")).collect()
    assert {r.charset for r in found} == {"GBK", "UTF-8"}
    assert all(100 * r.wrong <= r.n for r in found), found


def test_declared_charsets_have_no_influence(spark, odd_dir):
    caps = spark.read.parquet(f"{odd_dir}/captures.parquet")
    swapped = caps.withColumn("charset", F.when(F.col("charset") == "GBK", "UTF-8").when(F.col("attempt") > 1, "GBK"))
    was, now = (recover_charsets(df).select(*KEY, "charset", decode_body().alias("text")) for df in (caps, swapped))
    assert rows_of_spark(was, was.columns) == rows_of_spark(now, now.columns)


def test_short_cut_and_damaged_bodies(spark):
    text = "医生主页关注度排名累计访问量感谢信心意礼物患者投票总文章昨日访问" * 3
    parts = [text[i:i + 6] for i in range(60)]
    rows = [(i, t.encode(c), c) for i, t in enumerate([text, *parts]) for c in ("GBK", "UTF-8")]
    rows += [(100, text.encode("GBK")[:-1], "GBK"), (101, text.encode()[:-1], "UTF-8"), (102, b"\xff" + text.encode(), "UTF-8"),
             (103, b"plain", "UTF-8"), (104, b"", "UTF-8"), (105, None, "UTF-8")]
    df = spark.createDataFrame(rows, "id int, body binary, want string")
    assert [r.id for r in recover_charsets(df).where("charset != want").collect()] == []
    assert recover_charsets(df.limit(0)).count() == 0
