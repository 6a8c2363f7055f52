"""One crawl day run by several workers into one folder: file names, contents, and runs done again."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from pagetables.plans import daily, runs, sharded

DAYS = ("2018-05-02", "2018-05-03")


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    caps = spark.read.parquet(f"{odd_dir}/captures.parquet").where(F.col("crawl_date").isin(*DAYS))
    return spark.read.parquet(f"{odd_dir}/daily_list.parquet"), caps


def test_a_site_belongs_to_the_worker_that_names_it_last(spark, tables, tmp_path):
    folder = sharded.DayFolder(spark, str(tmp_path), tables[1], DAYS[0], 2)
    folder.start()
    first, second = [r.doc_homepage for r in daily.daily_profile(*tables).where(F.col("crawl_date") == DAYS[0]).limit(2).collect()]
    names = [f.split()[0] for f in sharded.INFO_SCHEMA.split(", ")]
    empty = dict.fromkeys(names) | {"crawl_date": folder.captures.first().crawl_date}
    for shard, homes in {1: [first, second], 2: [first, None]}.items():
        rows = [tuple((empty | {"homepage": h}).values()) for h in homes]
        folder.write(spark.createDataFrame(rows, sharded.INFO_SCHEMA), 1, shard)
    for shard in (1, 2):
        sharded.profile_worker(folder, shard)
    found = folder.read(2, (1, 2), daily.daily_profile(*tables).schema).collect()
    assert {(r.doc_homepage, r.shard) for r in found} == {(first, 2), (second, 1)} and len(found) == 2
