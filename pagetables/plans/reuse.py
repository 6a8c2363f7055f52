"""The daily profile job for sites that seldom change: a page is parsed once, however often it comes back.

The fields of each page are stored by its content, a SHA-256 of the body with the charset.  A
day's pages are chosen and looked up by content; bodies are read again only for pages never seen
before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetables.operators.attempts import choose_attempt
from pagetables.plans import daily
from pagetables.sources import files
from pagetables.sources.captures import has_body


def _content():
    """A text that is equal for pages of equal body and charset."""
    return F.concat(F.sha2("body", 256), F.coalesce(F.concat(F.lit(":"), "charset"), F.lit("")))


class ProfileStore:
    """``<root>/pages`` holds parsed fields by content and first day, ``<root>/profiles`` the daily profile table."""

    def __init__(self, spark: SparkSession, root: str, captures: DataFrame, daily_list: DataFrame):
        self.spark, self.pages, self.profiles = spark, f"{root}/pages", f"{root}/profiles"
        self.captures, self.daily_list = captures, daily_list
        fields = daily.site_fields(captures.limit(0), "url").drop("url").schema
        self.empty = spark.createDataFrame([], fields).select(F.lit("").alias("content"), "*", F.lit(None).cast("date").alias("first_day"))

    def parsed(self) -> DataFrame:
        """Fields of every page parsed so far: content, SITE_FIELDS and first_day."""
        # Nothing is there before the first day has run.
        self.empty.write.mode("append").partitionBy("first_day").parquet(self.pages)
        return self.spark.read.schema(self.empty.schema).parquet(self.pages)

    def run_day(self, day) -> None:
        """Store a day's profiles, parsing only new pages.  Days come in order; a day run again parses nothing."""
        caps = self.captures.where(F.col("crawl_date") == F.lit(day))
        inputs = daily.profile_inputs(daily.info_rows(self.daily_list, caps, links_only=True))
        chosen = choose_attempt(
            daily.site_captures(inputs, caps), ["doc_homepage", "crawl_date"], valid=has_body(), budget=daily.SITE_BUDGET,
            carry={"fetched_at": F.col("fetched_at"), "content": _content(), "url": F.col("url")})
        # Chosen by content, so no body is sorted or shuffled.
        staged = f"{self.profiles}_chosen"
        files.write_days(chosen, staged, day=day)
        chosen = files.read_day(self.spark, staged, day)
        new = chosen.join(self.parsed().select("content"), "content", "left_anti").groupBy("content").agg(
            F.min(F.struct("url", "attempt")).alias("of")).select("content", "of.url", "of.attempt")
        bodies = caps.select("url", "attempt", "charset", "body").join(new, ["url", "attempt"])
        fields = daily.site_fields(bodies, "content").dropDuplicates(["content"])  # a capture may be stored twice
        fields.withColumn("first_day", F.lit(day)).write.mode("append").partitionBy("first_day").parquet(self.pages)
        rows = chosen.join(self.parsed(), "content").withColumnRenamed("fetched_at", "time")
        files.write_days(rows.select(*daily.PROFILE_COLUMNS), self.profiles, day=day)

    def report(self) -> DataFrame:
        """Per stored day: its pages, how many contents it was the first to show, and the pages taken from the store."""
        pages = self.spark.read.parquet(self.profiles).groupBy("crawl_date").agg(F.count("*").alias("pages"))
        parsed = self.parsed().groupBy(F.col("first_day").alias("crawl_date")).agg(F.count("*").alias("parsed"))
        parsed_here = F.coalesce("parsed", F.lit(0))
        return pages.join(parsed, "crawl_date", "left").select(
            "crawl_date", "pages", parsed_here.alias("parsed"), (F.col("pages") - parsed_here).alias("reused"))
