"""Folders of part files, repeated writes, exact CSV text, JSON objects and damaged markup."""

from __future__ import annotations

import pytest

from pagetables import queries
from pagetables.operators.markup import tidy_one
from pagetables.sources.captures import json_object

TEXTS = ["", None, 'say "hi"', "two\nlines", "a,b", "back\\slash", " spaces ", "汉字"]


@pytest.fixture(scope="module")
def part_folder(spark, odd_dir, tmp_path_factory):
    """The small tables, with captures as a folder of part files."""
    root = str(tmp_path_factory.mktemp("parts"))
    for name in ("captures", "daily_list"):
        spark.read.parquet(f"{odd_dir}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


def test_streams_read_a_folder_of_part_files(spark, odd_dir, part_folder):
    for query in (queries.streamed_run_report, queries.streamed_hourly_fetches):
        one, parts = (query(spark, d) for d in (odd_dir, part_folder))
        assert one.count() > 0
        assert one.exceptAll(parts.select(*one.columns)).count() == parts.count() - one.count() == 0


@pytest.mark.parametrize(("text", "valid"), [
    ('{"a":1}', True), (' {"a":{"b":[1]}} \n', True), ('{"a":1,"a":2}', True), ("{}", True),
    ('{"a":1} xyz', False), ('{"a":1}{"b":2}', False), ('{"a":1},{"b":2}', False), ('{"a":1}] x', False),
    ("[1]", False), ('{"a":', False), ("", False), (None, False)])
def test_one_whole_json_object(spark, text, valid):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(json_object("t").isNotNull()).first()[0] is valid


def test_damaged_markup_keeps_its_content():
    page = tidy_one("<p><a href='x'>1</a><![foo[bar]]><a href='y'>2</a></p>")
    assert 'href="x"' in page and 'href="y"' in page
    assert len(tidy_one("<li><a href='1'>one<li><a href='2'>two</a></li>", "li")) == 2
    nested = tidy_one("<li>a<ul><li>b</li></ul></li><li>c</li>", "li")
    assert len(nested) == 2 and nested[0].count("<li>") == 2
    assert tidy_one("<table><tr><td><b>1<td>2<tr><td>3</table>").count("<tr>") == 2
