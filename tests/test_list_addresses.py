"""Addresses of list pages: the list a page belongs to, by its address without the page number."""

from pyspark.sql import functions as F

from pagetables.functions.urls import PAGE_NUMBER, list_of_page
from pagetables.plans.base import list_pages


def test_list_of_page(spark):
    urls = ["https://a/more?id=x&p=12", "https://a/more?p=3", "https://a/more?p=3&q=1", "https://a/more?p=0", "https://a/b.htm?p=",
            "https://a/list?k=1&num=7&size=10", "https://a/list?num=7&size=10", "https://a/list?k=1&num=7", "https://a/list?k=1&num=7&num=8&p=9",
            "https://a/list?k=$1&num=07&size=10", "", None]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    pairs = df.select("url", list_of_page("url"), F.regexp_replace("url", PAGE_NUMBER, "")).collect()
    assert [r[1] for r in pairs] == [r[2] for r in pairs]
    assert pairs[0][1] == "https://a/more?id=x&p=" and pairs[5][1] == "https://a/list?k=1&num=&size=10"


def test_pages_of_long_lists_are_the_stored_ones(spark):
    lists = spark.createDataFrame([("short", 2), ("long", 7)], "id string, n bigint")
    stored = spark.createDataFrame([(f"https://a/more?id={i}&p={p}",) for i in ("short", "long") for p in (1, 2, 7, 8)], "url string")
    pages = list_pages(lists, stored, lambda page: F.concat(F.lit("https://a/more?id="), "id", F.lit("&p="), page), most=5)
    assert sorted((r.id, r.page) for r in pages.collect()) == [("long", 1), ("long", 2), ("long", 7), ("short", 1), ("short", 2)]
