"""Streaming jobs equal their batch versions however the input arrives.

The captures are split into files that land in two rounds, one file is delivered twice,
the stream is stopped between rounds and restarted from its checkpoint, and a final
restart finds no new input.
"""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from pagetables.operators.attempts import first_valid_attempt
from pagetables.plans import daily
from pagetables.streaming import captures_stream as cs
from tests.oracle import rows_of_spark


@pytest.fixture(scope="module")
def landing(spark, odd_dir, tmp_path_factory):
    """Captures of the odd tables as 6 files in a staging folder, in shuffled order."""
    base = tmp_path_factory.mktemp("landing")
    staged = str(base / "staged")
    caps = spark.read.parquet(f"{odd_dir}/captures.parquet")
    caps.repartition(6, F.xxhash64("url", "attempt")).write.parquet(staged)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    return str(base), staged, files, caps


def _run_in_rounds(landing, name, job):
    base, staged, files, _ = landing
    src, sink, ckpt = (os.path.join(base, name, d) for d in ("src", "sink", "ckpt"))
    os.makedirs(src)
    half = len(files) // 2
    for f in files[:half]:
        shutil.copy(os.path.join(staged, f), os.path.join(src, f))
    job(src, sink, ckpt)
    for f in files[half:]:
        shutil.copy(os.path.join(staged, f), os.path.join(src, f))
    # the first file delivered again under a new name
    shutil.copy(os.path.join(staged, files[0]), os.path.join(src, "again-" + files[0]))
    job(src, sink, ckpt)
    return job(src, sink, ckpt)


def test_stream_first_valid_equals_batch(spark, landing):
    caps = landing[3]
    out = _run_in_rounds(landing, "fva", lambda s, k, c: cs.stream_first_valid(
        spark, s, k, c, glob="*.parquet", files_per_batch=1))
    want = first_valid_attempt(caps)
    assert rows_of_spark(out, want.columns) == rows_of_spark(want, want.columns)


def test_capture_dedup_stores_each_capture_once(spark, landing):
    caps = landing[3]
    out = _run_in_rounds(landing, "dedup", lambda s, k, c: cs.capture_stream_dedup(
        spark, s, k, c, glob="*.parquet", files_per_batch=2))
    cols = ["url", "attempt", "crawl_date", "fetched_at", "charset", "body", "error"]
    assert rows_of_spark(out, cols) == rows_of_spark(caps.dropDuplicates(["url", "attempt", "crawl_date"]), cols)


def test_incremental_extract_equals_daily_info(spark, landing, odd_dir):
    caps = landing[3]
    dl = spark.read.parquet(f"{odd_dir}/daily_list.parquet")
    out = _run_in_rounds(landing, "info", lambda s, k, c: cs.incremental_extract(
        spark, s, dl, k, c, glob="*.parquet", files_per_batch=2))
    want = daily.daily_info(dl, caps)
    assert rows_of_spark(out, daily.INFO_COLUMNS) == rows_of_spark(want, daily.INFO_COLUMNS)


def test_stream_run_report_counts_every_row(spark, landing):
    caps = landing[3]
    out = _run_in_rounds(landing, "report", lambda s, k, c: cs.stream_run_report(
        spark, s, k, c, glob="*.parquet", files_per_batch=3))
    per = cs.with_kind(caps).groupBy("crawl_date", "kind").agg(
        F.count(F.lit(1)).alias("captures"), F.count("error").alias("errors"),
        F.min("fetched_at").alias("first_fetch"), F.max("fetched_at").alias("last_fetch"))
    # the re-delivered file is counted again: a stream cannot tell a copy from a new row
    first = landing[2][0]
    again = cs.with_kind(spark.read.parquet(os.path.join(landing[1], first))).groupBy("crawl_date", "kind").agg(
        F.count(F.lit(1)).alias("c2"), F.count("error").alias("e2"))
    want = per.join(again, ["crawl_date", "kind"], "left").select(
        "crawl_date", "kind", (F.col("captures") + F.coalesce("c2", F.lit(0))).alias("captures"),
        (F.col("errors") + F.coalesce("e2", F.lit(0))).alias("errors"), "first_fetch", "last_fetch")
    assert rows_of_spark(out, want.columns) == rows_of_spark(want, want.columns)


def test_hourly_counts_in_one_batch_count_every_row(spark, landing):
    base, staged, files, caps = landing
    src = os.path.join(base, "hourly", "src")
    os.makedirs(src)
    for f in files:
        shutil.copy(os.path.join(staged, f), os.path.join(src, f))
    out = cs.windowed_fetch_counts(spark, src, os.path.join(base, "hourly", "sink"),
                                   os.path.join(base, "hourly", "ckpt"), glob="*.parquet")
    want = caps.groupBy(F.window("fetched_at", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("captures")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "captures")
    assert rows_of_spark(out, want.columns) == rows_of_spark(want, want.columns)
