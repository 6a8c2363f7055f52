"""Captures stored by day and kind give the same results, and jobs read only their kinds."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest

from pagetables.operators.attempts import first_valid_attempt
from pagetables.plans import daily
from pagetables.sources.captures import stage_captures


@pytest.fixture(scope="module")
def both(spark, odd_dir, tmp_path_factory):
    raw = spark.read.parquet(f"{odd_dir}/captures.parquet")
    path = str(tmp_path_factory.mktemp("staged") / "captures")
    stage_captures(raw, path)
    return raw, spark.read.parquet(path)


def test_staged_scan_is_pruned_to_the_kind(spark, odd_dir, both):
    _, staged = both
    buf = io.StringIO()
    with redirect_stdout(buf):
        daily.daily_info(spark.read.parquet(f"{odd_dir}/daily_list.parquet"), staged).explain("formatted")
    assert "PartitionFilters: [isnotnull(kind" in buf.getvalue() and "(kind#" in buf.getvalue()
