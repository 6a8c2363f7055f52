"""One crawl day handled by several workers that write named files into one shared folder.

``<root>/daily_data_YYYYMMDD`` holds a CSV with header and a headerless journal for each stage
and worker, ``<root>/daily_data_gbk_YYYYMMDD`` a GBK copy of each CSV.  The names carry the
stage, the worker and the time span of the day's captures.  Worker k of g reads the k-th block
of the daily list; stage two takes its sites from the files of stage one.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetables.functions.dates import date_tokens
from pagetables.operators.rows import distinct_rows, usable_key
from pagetables.operators.sharding import select_shard
from pagetables.plans import daily
from pagetables.sources import files

STAGES = {1: "info", 2: "profile"}
PLAN_COLUMNS = ["stage", "shard", "crawl_date", "file_name", "journal_name"]


class DayFolder:
    """The files of one crawl day and ``workers`` workers below ``root``."""

    def __init__(self, spark: SparkSession, root: str, captures: DataFrame, day, workers: int):
        if workers < 1:
            raise ValueError("need at least one worker")
        self.spark, self.day, self.workers = spark, day, workers
        self.captures = captures.where(F.col("crawl_date") == F.lit(day).cast("date"))
        tag = str(day).replace("-", "")
        self.path, self.gbk_path = f"{root}/daily_data_{tag}", f"{root}/daily_data_gbk_{tag}"
        label = lambda t: date_tokens(F.to_utc_timestamp(t, F.current_timezone()), "yyyy.MM.dd.HH.mm.ss")
        self.begin, self.end = self.captures.agg(label(F.min("fetched_at")), label(F.max("fetched_at"))).first()

    def file_name(self, stage: int, shard: int) -> str:
        return f"daily_{stage}.part_{shard}_of_{self.workers}.{self.end}.csv"

    def journal_name(self, stage: int, shard: int) -> str:
        return f"daily.data.{stage}.{shard}.of.{self.workers}.begins.{self.begin}.csv"

    def start(self) -> None:
        """Begin the day anew: what an earlier run of this day wrote is replaced by the list of files to come."""
        for path in (self.path, self.gbk_path):
            self.plan().coalesce(1).write.mode("overwrite").json(path)

    def plan(self) -> DataFrame:
        """One row for each stage and worker with the names of its files."""
        rows = [(name, shard, str(self.day), self.file_name(stage, shard), self.journal_name(stage, shard))
                for stage, name in STAGES.items() for shard in range(1, self.workers + 1)]
        plan = self.spark.createDataFrame(rows, "stage string, shard int, day string, file_name string, journal_name string")
        return plan.withColumn("crawl_date", F.to_date("day")).select(*PLAN_COLUMNS)

    def write(self, rows: DataFrame, stage: int, shard: int) -> None:
        """Write a worker's rows, replacing its own file only; its journal and GBK copy are made from that file."""
        target = f"{self.path}/{self.file_name(stage, shard)}"
        files.csv_write(rows, target)
        stored = self.read(stage, [shard], rows.schema).drop("shard")
        files.csv_append_sink(stored, f"{self.path}/{self.journal_name(stage, shard)}", null_value="NA")
        files.gbk_export(stored, f"{self.gbk_path}/{self.file_name(stage, shard)}")

    def read(self, stage: int, shards: Iterable[int], schema) -> DataFrame:
        """The rows of some workers' files of one stage, with their ``shard``."""
        paths = [f"{self.path}/{self.file_name(stage, shard)}" for shard in shards]
        rows = files.csv_scan(self.spark, paths, schema, null_value="")
        shard = F.regexp_extract(F.col("_metadata.file_path"), r"\.part_([0-9]+)_of_", 1).cast("int")
        return rows.select("*", shard.alias("shard"))


def info_worker(folder: DayFolder, daily_list: DataFrame, shard: int) -> None:
    """Stage one for one block of the daily list."""
    seeds = select_shard(distinct_rows(daily_list, ["homepage"]), folder.workers, shard)
    folder.write(daily.info_rows(seeds, folder.captures).select(*daily.INFO_COLUMNS), 1, shard)


def profile_worker(folder: DayFolder, shard: int) -> None:
    """Stage two for the sites whose last mention stands in this worker's stage-one file.

    The blocks follow the list, so a site's last mention is in the highest block that names it.
    """
    info = folder.read(1, range(1, folder.workers + 1), INFO_SCHEMA)
    last = info.where(usable_key("homepage")).groupBy("crawl_date", "homepage").agg(F.max("shard").alias("shard"))
    folder.write(daily.profile_rows(last.where(F.col("shard") == shard), folder.captures), 2, shard)


INFO_SCHEMA = ("doc_name string, doc_hosp string, homepage string, see_ex_count bigint, tl_num bigint, gift_num bigint, "
               "hot double, total_patient bigint, patient_tw bigint, info_visit_total bigint, time timestamp, crawl_date date")


def daily_sharded_run(spark: SparkSession, daily_list: DataFrame, captures: DataFrame, day, root: str, workers: int = 3) -> DataFrame:
    """Both stages of one crawl day, worker by worker; returns what each wrote, counted in its file.

    A run replaces the day's folders and leaves other days alone.  The workers of a stage don't
    depend on each other, so :func:`info_worker` and :func:`profile_worker` may also be started
    as separate applications once :meth:`DayFolder.start` has run.
    """
    folder = DayFolder(spark, root, captures, day, workers)
    folder.start()
    shards = range(1, workers + 1)
    for shard in shards:
        info_worker(folder, daily_list, shard)
    for shard in shards:
        profile_worker(folder, shard)
    written = None
    for stage, name in STAGES.items():
        counts = folder.read(stage, shards, "first_field string").groupBy("shard").agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("stage"), "shard", "rows")
        written = counts if written is None else written.unionByName(counts)
    return folder.plan().join(written, ["stage", "shard"], "left").select(*PLAN_COLUMNS, F.coalesce("rows", F.lit(0)).alias("rows"))
