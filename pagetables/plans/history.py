"""Daily snapshots kept as periods of validity.

A period is an unbroken run of days on which a site's attributes stayed the same.  Merging a
day cuts it out of the stored periods, puts its rows in and joins neighbours that agree.  Only
periods next to that day can change, so days may come in any order and as often as one likes.

Periods are stored by the month they end in.  A merge writes the months from that day on anew,
in its own folder, and then renames what counts in one small table; a merge that stops halfway
leaves the history as it was.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


class History:
    """The periods stored below ``root``: ``key``, valid_from, valid_to (both included) and ``attributes``."""

    def __init__(self, spark: SparkSession, root: str, key: str, attributes: Sequence[str]):
        self.spark, self.root, self.key, self.attributes = spark, root, key, list(attributes)
        self.columns = [key, "valid_from", "valid_to", *attributes]

    def _months(self) -> dict[str, str]:
        """The folder that holds each month's periods."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/_months")
        if not path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path):
            return {}
        return {r.month: r.folder for r in self.spark.read.schema("month string, folder string").json(f"{self.root}/_months").collect()}

    def _read(self, folders: Sequence[str]) -> DataFrame:
        dates = ("valid_from", "valid_to")
        schema = T.StructType([T.StructField(c, T.DateType() if c in dates else T.StringType()) for c in self.columns])
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def periods(self) -> DataFrame:
        return self._read(list(self._months().values()))

    def as_of(self, day: dt.date) -> DataFrame:
        """Every site's attributes on a day: the snapshot that was stored for it."""
        months = {m: folder for m, folder in self._months().items() if m >= f"{day:%Y-%m}"}
        return self._read(list(months.values())).where(F.lit(day).between(F.col("valid_from"), F.col("valid_to"))).select(
            self.key, *self.attributes)

    def merge(self, rows: DataFrame, day: dt.date) -> None:
        """Store one day's snapshot (one row for each key), in place of what was stored for that day."""
        before, after = day - dt.timedelta(1), day + dt.timedelta(1)
        months = self._months()
        later = {m: folder for m, folder in months.items() if m >= f"{before:%Y-%m}"}
        stored = self._read(list(later.values()))
        near = (F.col("valid_from") <= F.lit(after)) & (F.col("valid_to") >= F.lit(before))
        beside = stored.where(near)
        pieces = beside.where(F.col("valid_from") < F.lit(day)).withColumn("valid_to", F.least("valid_to", F.lit(before))).unionByName(
            beside.where(F.col("valid_to") > F.lit(day)).withColumn("valid_from", F.greatest("valid_from", F.lit(after)))).unionByName(
            rows.select(self.key, F.lit(day).alias("valid_from"), F.lit(day).alias("valid_to"), *self.attributes))
        merged = stored.where(~near).unionByName(self._joined(pieces))
        folder = f"{self.root}/{day}-{uuid.uuid4().hex[:12]}"
        month = F.date_format("valid_to", "yyyy-MM")
        merged.withColumn("month", month).repartition("month", self.key).write.partitionBy("month").parquet(folder)
        written = self._read([folder]).select(month.alias("month")).distinct().collect()
        now = {m: f for m, f in months.items() if m not in later} | {r.month: f"{folder}/month={r.month}" for r in written}
        self.spark.createDataFrame(list(now.items()), "month string, folder string").coalesce(1).write.mode("overwrite").json(
            f"{self.root}/_months")

    def _joined(self, pieces: DataFrame) -> DataFrame:
        """Periods of one key that follow each other without a gap and agree in all attributes become one."""
        order = Window.partitionBy(self.key).orderBy("valid_from")
        goes_on = F.lag("valid_to").over(order) == F.date_sub("valid_from", 1)
        for name in self.attributes:
            goes_on &= F.lag(name).over(order).eqNullSafe(F.col(name))
        runs = pieces.withColumn("_new", (~F.coalesce(goes_on, F.lit(False))).cast("int")).withColumn("_run", F.sum("_new").over(order))
        return runs.groupBy(self.key, "_run", *self.attributes).agg(
            F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to")).select(*self.columns)
