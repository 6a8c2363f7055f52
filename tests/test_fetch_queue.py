"""The fetch queue against a plain-Python crawl plan, and after any split or restart of its stream."""

from __future__ import annotations

import json
import re

from pyspark.sql import functions as F

from pagetables import queries
from pagetables.plans.base import FEW_PAGES, list_pages
from pagetables.streaming import captures_stream as cs
from tests.oracle import rows_of_spark
from tests.test_streaming import _run_in_rounds, landing

HOST = "https://m.yiyuan.test"


def _table(spark, folder, name, *columns):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(*columns).collect()]


def test_queue_after_splits_restarts_and_repeated_files(spark, odd_dir, landing):
    lists = [spark.read.parquet(f"{odd_dir}/{t}.parquet") for t in ("doctor_list", "hospital_list")]
    got = _run_in_rounds(landing, "queue", lambda source, sink, ckpt: cs.fetch_queue(
        spark, source, *lists, sink, ckpt, glob="*.parquet", files_per_batch=2))
    want = queries.requests_to_fetch(spark, odd_dir)
    assert rows_of_spark(got, want.columns) == rows_of_spark(want, want.columns)


def test_pages_of_a_count_beyond_belief(spark):
    lists = spark.createDataFrame([("a", 2), ("b", 2_000_000), ("c", 10**12), ("d", None), ("e", 0)], "id string, n bigint")
    stored = spark.createDataFrame([(f"x?id={i}&p={p}",) for i in "abcde" for p in ("1", "02", "7", "7")] + [("x?id=c&p=9999999999999",)], "url string")
    pages = list_pages(lists, stored, lambda page: F.concat(F.lit("x?id="), "id", F.lit("&p="), page))
    got = {r.id: (r.n, r.top) for r in pages.groupBy("id").agg(F.count("*").alias("n"), F.max("page").alias("top")).collect()}
    assert got == {"a": (2, 2), "b": (2_000_000, 2_000_000), "c": (2, 7)}


def test_only_stored_pages_of_a_long_list_are_listed_for_reading(spark):
    lists = spark.createDataFrame([("a", 3), ("b", 9_000_000)], "id string, n bigint")
    stored = spark.createDataFrame([(f"x?id={i}&p={p}",) for i in "ab" for p in (1, 7, 2_000_000, 9_000_001)], "url string")
    pages = list_pages(lists, stored, lambda page: F.concat(F.lit("x?id="), "id", F.lit("&p="), page), most=FEW_PAGES)
    assert sorted((r.id, r.page) for r in pages.collect()) == [("a", 1), ("a", 2), ("a", 3), ("b", 1), ("b", 7), ("b", 2_000_000)]
