"""Session settings the jobs rely on, and where jobs put the files they write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Runtime settings every job needs:
# - GBK is not one of Spark's default charsets for decode() and the CSV writer;
# - an invalid byte must become U+FFFD instead of failing the task;
# - of a JSON object's repeated keys the last one counts.
_RUNTIME_CONF = {
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings that only make sense when nothing else has chosen them.
_DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs need to an existing session."""
    for key, value in _RUNTIME_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    for key, value in _DEFAULT_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "pagetables") -> SparkSession:
    """A session for local runs and tests: UTC, AQE on, no UI."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def bound_batches(spark: SparkSession) -> None:
    """Hand pages to Python a few megabytes at a time, unless the session says how many.

    Spark's own limit, 10,000 rows or 64 MB, lets a worker's memory grow with the size of pages and tables.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "2m")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach.  Only when it is
    unset (local runs and tests) a fresh local folder is made and registered.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        # Local runs only: the setting is static, so the folder is registered with the
        # context, where the next call finds it.
        root = tempfile.mkdtemp(prefix="pagetables-ckpt-")
        spark.sparkContext.setCheckpointDir(root)
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else root
    elif not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one job's written tables."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/pagetables/{name}-{uuid.uuid4().hex[:12]}"
