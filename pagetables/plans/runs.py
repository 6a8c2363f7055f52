"""Runs that write tables: the daily run, the directory build and their variants.

Every run takes the folder it writes to as an argument.  Writes replace only what the run
owns: the daily run overwrites one day's partition, the directory build its five tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetables.functions.text import build_url
from pagetables.operators.rows import distinct_rows, usable_key
from pagetables.operators.sharding import shard_contiguous
from pagetables.plans import affiliations as aff_job
from pagetables.plans import articles as art_job
from pagetables.plans import daily
from pagetables.plans import gifts as gift_job
from pagetables.plans import hospitals as hosp_job
from pagetables.plans import votes as vote_job
from pagetables.plans.base import captures_for
from pagetables.plans.reports import daily_info_upsert
from pagetables.session import checkpoint_root
from pagetables.sources import files

REPORT_COLUMNS = ["stage", "crawl_date", "seeds", "usable", "extracted", "failed", "first_fetch", "last_fetch"]


def _day_captures(captures: DataFrame, day) -> DataFrame:
    return captures.where(F.col("crawl_date") == F.lit(day).cast("date"))


def daily_run(spark: SparkSession, daily_list: DataFrame, captures: DataFrame, day, root: str) -> DataFrame:
    """One crawl day's dataflow, stored and exported, and a report per stage.

    Writes ``root/daily_info`` and ``root/daily_profile`` (partitioned by crawl_date,
    only day ``day`` replaced), GBK exports under ``root/export/<yyyyMMdd>/`` and the
    rejects under ``root/rejects``.  Returns one report row per stage.
    """
    caps = _day_captures(captures, day)
    info = daily.info_rows(daily_list, caps)
    files.write_days(info.select(*daily.INFO_COLUMNS, "info_url", "seed_seq"), f"{root}/daily_info", day=day)
    stored_info = files.read_day(spark, f"{root}/daily_info", day)
    prof = daily.profile_rows(daily.profile_inputs(stored_info), caps)
    files.write_days(prof, f"{root}/daily_profile", day=day)
    stored_prof = files.read_day(spark, f"{root}/daily_profile", day)
    tag = str(day).replace("-", "")
    files.gbk_export(stored_info.select(*daily.INFO_COLUMNS[:-1]), f"{root}/export/{tag}/daily_info")
    files.gbk_export(stored_prof.select(*daily.PROFILE_COLUMNS[:-1]), f"{root}/export/{tag}/daily_profile")
    rejects = daily.daily_rejects(daily_list, caps)
    files.write_days(rejects, f"{root}/rejects", day=day)

    d = F.lit(day).cast("date")
    seeds = daily_list.agg(
        F.count(F.lit(1)).alias("seeds"), F.count_distinct(F.when(usable_key("homepage"), F.col("homepage"))).alias("usable"))
    icaps = captures_for(caps, "info", ("url",)).distinct()
    usable_info = daily_list.where(usable_key("homepage")).select(F.col("homepage").alias("url")).distinct()
    info_failed = usable_info.join(icaps, "url", "left_semi").join(
        stored_info.select(F.col("info_url").alias("url")), "url", "left_anti").agg(F.count(F.lit(1)).alias("failed"))
    info_stats = stored_info.agg(F.count(F.lit(1)).alias("extracted"), F.min("time").alias("first_fetch"),
                                 F.max("time").alias("last_fetch"))
    info_row = seeds.crossJoin(info_stats).crossJoin(info_failed).select(
        F.lit("info").alias("stage"), d.alias("crawl_date"), *REPORT_COLUMNS[2:])

    p_seeds = stored_info.agg(
        F.count(F.lit(1)).alias("seeds"), F.count_distinct(F.when(usable_key("homepage"), F.col("homepage"))).alias("usable"))
    homes = stored_info.where(usable_key("homepage")).select(F.col("homepage").alias("h")).distinct()
    scaps = captures_for(caps, "site", ("url",)).distinct()
    asked = homes.select("h", F.explode(F.array("h", build_url(F.col("h"), "/"))).alias("url"))
    reached = asked.join(scaps, "url", "left_semi").select("h").distinct()
    p_failed = reached.join(stored_prof.select(F.col("doc_homepage").alias("h")), "h", "left_anti").agg(
        F.count(F.lit(1)).alias("failed"))
    p_stats = stored_prof.agg(F.count(F.lit(1)).alias("extracted"), F.min("time").alias("first_fetch"),
                              F.max("time").alias("last_fetch"))
    prof_row = p_seeds.crossJoin(p_stats).crossJoin(p_failed).select(
        F.lit("profile").alias("stage"), d.alias("crawl_date"), *REPORT_COLUMNS[2:])
    return info_row.unionByName(prof_row).select(
        "stage", "crawl_date", *[F.col(c).cast("bigint") for c in ("seeds", "usable", "extracted", "failed")],
        "first_fetch", "last_fetch")


def directory_build(spark: SparkSession, doctor_list: DataFrame, captures: DataFrame, root: str) -> DataFrame:
    """Build articles, votes, gifts and affiliations, then hospitals from the affiliations.

    Each table (and its pending and rejects) is overwritten under ``root``; the returned
    counts are read back from what was written.
    """
    jobs = {
        "articles": art_job.articles(doctor_list, captures),
        "votes": vote_job.votes(doctor_list, captures),
        "gifts": gift_job.gifts(doctor_list, captures),
        "affiliations": aff_job.affiliations(doctor_list, captures),
    }
    for name, result in jobs.items():
        _write_job(root, name, result)
    stored_aff = spark.read.parquet(f"{root}/affiliations")
    hosp = hosp_job.hospitals(stored_aff.select("hosp_id"), captures)
    _write_job(root, "hospitals", hosp)
    counts = None
    for name in ["articles", "votes", "gifts", "affiliations", "hospitals"]:
        c = spark.read.parquet(f"{root}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def _write_job(root: str, name: str, result) -> None:
    result.rows.write.mode("overwrite").parquet(f"{root}/{name}")
    result.rejects.write.mode("overwrite").parquet(f"{root}/{name}_rejects")
    result.pending.write.mode("overwrite").parquet(f"{root}/{name}_pending")


def hospitals_from_affiliations(doctor_list: DataFrame, captures: DataFrame) -> DataFrame:
    """Hospital statistics for exactly the hospital ids the affiliations job finds."""
    aff = aff_job.affiliations(doctor_list, captures).rows
    return hosp_job.hospitals(aff.select("hosp_id"), captures).rows


def daily_info_shard(spark: SparkSession, daily_list: DataFrame, captures: DataFrame, g: int, k: int, day,
                     root: str) -> DataFrame:
    """Shard k of g of the info stage for one day, written as CSV and journaled.

    Seeds are the list after whole-row distinct on homepage, split into contiguous shards.
    The shard's rows go to ``root/snapshot/crawl_date=<day>/batch_id=k``.  Each extracted row is also
    appended to the headerless journal ``root/journal`` (null written as ``NA``), one line
    per processed URL and day, so a stopped run shows what it had finished.
    """
    seeds = distinct_rows(daily_list, ["homepage"])
    shard = shard_contiguous(seeds, g).where(F.col("batch_id") == k).drop("batch_id")
    rows = daily.info_rows(shard, _day_captures(captures, day))
    out = rows.select(*daily.INFO_COLUMNS, F.lit(k).cast("int").alias("batch_id"))
    files.csv_snapshot_sink(out.drop("crawl_date"), f"{root}/snapshot/crawl_date={day}", shard=k)
    files.csv_append_sink(out.select(*daily.INFO_COLUMNS[:-1]), f"{root}/journal", null_value="NA")
    return out


def daily_info_upsert_run(spark: SparkSession, daily_list: DataFrame, captures: DataFrame, root: str,
                          again=None) -> DataFrame:
    """Merge each crawl day's info rows into a stored history, in day order, then one day again.

    The history (``root/history``) is partitioned by crawl_date.  A day's rows only touch
    keys of that day, so each merge reads and rewrites that day's partition alone: the
    work per merge does not grow with the history.  Merging a day again gives the same
    partition.
    """
    days = [r[0] for r in captures_for(captures, "info", ("url", "crawl_date")).select("crawl_date").distinct()
            .orderBy("crawl_date").collect()]
    order = days + ([again] if again is not None else ([days[0]] if days else []))
    # Extract every day once into a day-partitioned table; each merge then reads one day.
    staged = f"{root}/info"
    files.write_days(daily.daily_info(daily_list, captures), staged)
    history = f"{root}/history"
    for day in order:
        merge_info_day(spark, history, files.read_day(spark, staged, day), day)
    return spark.read.parquet(history).select(*UPSERT_COLUMNS)


UPSERT_COLUMNS = ["homepage", "crawl_date", "doc_name", "doc_hosp", "see_ex_count", "tl_num", "gift_num", "hot",
                  "total_patient", "patient_tw", "info_visit_total", "time"]


def merge_info_day(spark: SparkSession, history: str, day_rows: DataFrame, day) -> None:
    """Merge one day's info rows into the day-partitioned history at ``history``.

    The stored partition of that day is read, merged by key, cut from its lineage with a
    reliable checkpoint (the write replaces what it read) and written back with dynamic
    partition overwrite, so other days stay as they are.
    """
    checkpoint_root(spark)
    stored = None
    if _has_table(spark, history):
        stored = files.read_day(spark, history, day).select(*UPSERT_COLUMNS)
    merged = daily_info_upsert(stored, day_rows).checkpoint()
    files.write_days(merged, history)


def _has_table(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)
