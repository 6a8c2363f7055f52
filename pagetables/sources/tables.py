"""Reading the input tables by name from a folder of parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagetables.session import bound_batches, configure

SEED_TABLES = ("doctor_list", "daily_list", "hospital_list")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet``; columns are pruned and filters pushed by Catalyst."""
    configure(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def doctor_list(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "doctor_list")


def daily_list(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "daily_list")


def hospital_list(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "hospital_list")


def captures(spark: SparkSession, folder: str) -> DataFrame:
    bound_batches(spark)
    return read_table(spark, folder, "captures")
