"""Incremental processing of captures as they land.

Each job reads a folder of parquet capture files as a stream, keeps its progress in a
checkpoint, and writes a table.  Results do not depend on how the input was split into
batches or on stops and restarts:

- aggregations keep per-key state (the best attempt so far, counts, spans) and emit
  updated keys, which ``foreachBatch`` upserts into the table by key;
- re-delivered identical rows change no state, so they change no output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetables.functions.numbers import first_int, lenient_double, lenient_long
from pagetables.functions.text import strip_tokens, trim_ws
from pagetables.functions.urls import budget_of
from pagetables.operators.markup import tidy_html, with_fields
from pagetables.operators.rows import distinct_rows, usable_key
from pagetables.plans import daily, queue
from pagetables.sources.captures import decode_body, generic_usable, has_body, with_kind
from pagetables.session import checkpoint_root, configure

CAPTURE_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("crawl_date", T.DateType()),
    T.StructField("charset", T.StringType()),
    T.StructField("body", T.BinaryType()),
    T.StructField("error", T.StringType()),
])


def read_capture_stream(spark: SparkSession, folder: str, glob: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Captures landing in ``folder`` (parquet files, optionally filtered by a name glob)."""
    configure(spark)
    r = spark.readStream.schema(CAPTURE_SCHEMA)
    if glob:
        r = r.option("pathGlobFilter", glob)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(folder)


def upsert_by_key(path: str, keys: Sequence[str], partition_col: str | None = None) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink that replaces rows by key in a parquet table at ``path``.

    With ``partition_col`` (a key column such as ``crawl_date``) the table is partitioned
    by it and a batch rewrites only the partitions it touches: the stored rows of those
    partitions are merged with the batch, cut from their lineage with ``checkpoint()``
    and written back with dynamic partition overwrite.  A replayed batch merges the same
    rows again, so replays are harmless.

    Without it the merged table is written as a new version folder and a small pointer
    file names the current version (for small tables, such as hourly counts).
    """
    def write_versioned(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        current = current_version(spark, path)
        new = batch
        if current is not None:
            old = spark.read.parquet(current)
            new = old.join(batch.select(*keys), list(keys), "left_anti").unionByName(batch.select(*old.columns))
        target = f"{path}/v{batch_id:08d}"
        new.write.mode("overwrite").parquet(target)
        _point_to(spark, path, target)

    def write_partitions(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        checkpoint_root(spark)
        # The batch's updated keys are staged once, so the stateful plan runs only once.
        stage = f"{path}/_staging/batch-{batch_id:08d}"
        batch.write.mode("overwrite").parquet(stage)
        staged = spark.read.parquet(stage)
        # the handful of partition values this batch touches, to prune the stored table
        touched = [r[0] for r in staged.select(partition_col).distinct().collect()]
        merged = staged
        if touched and _exists(spark, path):
            old = spark.read.parquet(path).where(F.col(partition_col).isin(touched))
            merged = old.join(staged.select(*keys), list(keys), "left_anti").unionByName(
                staged.select(*old.columns)).checkpoint()
        (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition_col).parquet(path))
        _remove(spark, stage)

    return write_partitions if partition_col else write_versioned


def _point_to(spark: SparkSession, path: str, version: str) -> None:
    """Name the current version of the table at ``path``."""
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("overwrite").json(f"{path}/_current")


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this sink wrote in the same batch."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark._jsc.hadoopConfiguration()).delete(p, True)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p) and any(not st.getPath().getName().startswith(("_", ".")) for st in fs.listStatus(p))


def current_version(spark: SparkSession, path: str) -> str | None:
    try:
        rows = spark.read.json(f"{path}/_current").collect()
    except Exception:
        return None
    return rows[0]["version"] if rows else None


def read_upserted(spark: SparkSession, path: str, schema: T.StructType | str,
                  partitioned: bool = False) -> DataFrame:
    """The current content of an upserted table (empty with ``schema`` before any batch)."""
    empty = spark.createDataFrame([], schema)
    if partitioned:
        if not _exists(spark, path):
            return empty
        return spark.read.parquet(path).select(*empty.columns)
    cur = current_version(spark, path)
    if cur is None:
        return empty
    return spark.read.parquet(cur)


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


# ---------------------------------------------------------------------------------------
def incremental_extract(spark: SparkSession, source: str, daily_list: DataFrame, sink: str, checkpoint: str,
                        glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Streaming info-page stage: extract captures as they arrive, keep the best attempt per
    (url, crawl_date), and upsert it into ``sink``.  Returns the current daily_info rows."""
    seeds = distinct_rows(daily_list, ["homepage"]).where(usable_key("homepage")).select(
        F.col("homepage").alias("url"), F.col("seq").alias("seed_seq"))
    stream = read_capture_stream(spark, source, glob, files_per_batch)
    caps = with_kind(stream).where((F.col("kind") == "info") & has_body() & (F.col("attempt") <= daily.INFO_BUDGET))
    caps = caps.join(seeds.select("url"), "url", "left_semi")
    parsed = caps.select("url", "attempt", "crawl_date", "fetched_at", tidy_html(decode_body()).alias("_xml"))
    parsed, vals = with_fields(parsed, "_xml", daily.INFO_PATHS)
    v = {k: trim_ws(c) for k, c in vals.items()}
    named = F.coalesce(F.length(v["doc_name"]) > 0, F.lit(False))
    cand = F.struct(
        F.when(named, F.lit(0)).otherwise(F.lit(1)).alias("pref"), F.col("attempt").alias("attempt"),
        v["doc_name"].alias("doc_name"), v["doc_hosp"].alias("doc_hosp"), v["homepage"].alias("homepage"),
        lenient_long(strip_tokens(v["see_ex"], ["(", "|", ")"])).alias("see_ex_count"),
        first_int(v["tl"]).alias("tl_num"), first_int(v["gift"]).alias("gift_num"),
        lenient_double(v["hot"]).alias("hot"), first_int(v["pa_count"]).alias("total_patient"),
        first_int(v["pa_tw"]).alias("patient_tw"), first_int(v["visit"]).alias("info_visit_total"),
        F.col("fetched_at").alias("time"),
    )
    best = parsed.groupBy("url", "crawl_date").agg(F.min(cand).alias("b")).select("url", "crawl_date", "b.*").drop("pref", "attempt")
    _run(best.writeStream.outputMode("update").foreachBatch(upsert_by_key(sink, ["url", "crawl_date"], "crawl_date")),
         checkpoint)
    return info_from_sink(spark, sink)


INFO_SINK_SCHEMA = ("url string, crawl_date date, doc_name string, doc_hosp string, homepage string, see_ex_count bigint, "
                    "tl_num bigint, gift_num bigint, hot double, total_patient bigint, patient_tw bigint, "
                    "info_visit_total bigint, time timestamp")


def info_from_sink(spark: SparkSession, sink: str) -> DataFrame:
    return read_upserted(spark, sink, INFO_SINK_SCHEMA, partitioned=True).select(*daily.INFO_COLUMNS)


def capture_stream_dedup(spark: SparkSession, source: str, sink: str, checkpoint: str,
                         glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Store each capture (url, attempt, crawl_date) once, however often it is delivered."""
    stream = read_capture_stream(spark, source, glob, files_per_batch)
    once = stream.dropDuplicates(["url", "attempt", "crawl_date"])
    _run(once.writeStream.outputMode("append").format("parquet").option("path", sink), checkpoint)
    return spark.read.schema(CAPTURE_SCHEMA).parquet(sink)


def stream_first_valid(spark: SparkSession, source: str, sink: str, checkpoint: str,
                       glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Per (url, crawl_date), the earliest usable attempt within budget, kept up to date as
    retries arrive in any order."""
    stream = with_kind(read_capture_stream(spark, source, glob, files_per_batch))
    ok = generic_usable() & (F.col("attempt") <= budget_of("kind"))
    cand = F.when(ok, F.struct(F.col("attempt"), F.col("fetched_at"), F.col("charset")))
    g = stream.groupBy("url", "crawl_date").agg(F.min(cand).alias("b"), F.collect_set("attempt").alias("_a"))
    out = g.where(F.col("b").isNotNull()).select(
        "url", "crawl_date", F.col("b.attempt").alias("attempt"), F.col("b.fetched_at").alias("fetched_at"),
        F.col("b.charset").alias("charset"),
        F.size(F.filter("_a", lambda a: a <= F.col("b.attempt"))).cast("bigint").alias("tries"),
    )
    _run(out.writeStream.outputMode("update").foreachBatch(upsert_by_key(sink, ["url", "crawl_date"], "crawl_date")),
         checkpoint)
    return read_upserted(spark, sink, "url string, crawl_date date, attempt int, fetched_at timestamp, charset string, "
                                      "tries bigint", partitioned=True)


def stream_run_report(spark: SparkSession, source: str, sink: str, checkpoint: str,
                      glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Running per-day, per-kind capture and error counts and fetch span; late rows counted."""
    stream = with_kind(read_capture_stream(spark, source, glob, files_per_batch))
    g = stream.groupBy("crawl_date", "kind").agg(
        F.count(F.lit(1)).alias("captures"), F.count("error").alias("errors"),
        F.min("fetched_at").alias("first_fetch"), F.max("fetched_at").alias("last_fetch"),
    )
    _run(g.writeStream.outputMode("update").foreachBatch(upsert_by_key(sink, ["crawl_date", "kind"], "crawl_date")),
         checkpoint)
    return read_upserted(spark, sink, "crawl_date date, kind string, captures bigint, errors bigint, "
                                      "first_fetch timestamp, last_fetch timestamp", partitioned=True)


def windowed_fetch_counts(spark: SparkSession, source: str, sink: str, checkpoint: str, lateness: str = "2 hours",
                          glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Hourly capture counts by fetch time.  Rows older than the watermark (the latest
    fetch time seen minus ``lateness``) are dropped, which bounds the state kept."""
    stream = read_capture_stream(spark, source, glob, files_per_batch).withWatermark("fetched_at", lateness)
    g = stream.groupBy(F.window("fetched_at", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("captures"))
    out = g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "captures")
    _run(out.writeStream.outputMode("update").foreachBatch(upsert_by_key(sink, ["window_start"])), checkpoint)
    return read_upserted(spark, sink, "window_start timestamp, window_end timestamp, captures bigint")


def fetch_queue(spark: SparkSession, source: str, doctor_list: DataFrame, hospital_list: DataFrame, sink: str,
                checkpoint: str, glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Live list of the requests to fetch next, renewed after each arrival of captures.

    A batch of captures is parsed once and adds one small table of facts under
    ``sink/facts``; the queue is then worked out anew from all facts and the seed lists and
    becomes the current version under ``sink/queue``.  A batch that runs again after a stop
    replaces its own facts, so nothing is lost or asked for twice.  Before the first capture
    the queue holds the seeds' first requests.
    """
    def renew(facts: DataFrame, version: str) -> None:
        target = f"{sink}/queue/{version}"
        queue.due_requests(doctor_list, hospital_list, facts).write.mode("overwrite").parquet(target)
        _point_to(spark, f"{sink}/queue", target)

    def arrive(batch: DataFrame, batch_id: int) -> None:
        queue.response_facts(batch).write.mode("overwrite").parquet(f"{sink}/facts/batch={batch_id}")
        renew(queue.merged_facts(spark.read.parquet(f"{sink}/facts")), f"v{batch_id:08d}")

    if current_version(spark, f"{sink}/queue") is None:
        renew(queue.response_facts(spark.createDataFrame([], CAPTURE_SCHEMA)), "start")
    _run(read_capture_stream(spark, source, glob, files_per_batch).writeStream.foreachBatch(arrive), checkpoint)
    return spark.read.parquet(current_version(spark, f"{sink}/queue"))
