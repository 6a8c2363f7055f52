"""A training corpus from raw documents, in stages that each read what the one before has written.

Toxic documents go, one document of each group of near duplicates stays, benchmark passages
are cut out, personal data is masked, and the rest is encoded for training.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetables.llm import decontamination, pii, sentencepieces, simhash, toxicity
from pagetables.llm.columns import unused
from pagetables.session import scratch_dir
from pagetables.sources.tables import read_table

MOST_TOXIC = 0.5


def _recounted(docs: DataFrame) -> DataFrame:
    """``n_chars`` after a change of texts; a document without a text keeps its count."""
    return docs.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier, fitted on the labelled ones among them, scores below MOST_TOXIC."""
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    model = toxicity.fit(docs.select("doc_id", "text").join(labels, "doc_id"))
    score, = unused(docs, "_toxicity")
    return toxicity.score(docs, model, into=score).where(F.col(score) < MOST_TOXIC).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id; of rows with equal ids, one.

    The numbered rows are written once and read again: numbers made anew for a second job could
    fall on other rows, since Spark cuts files by the cores it has when it plans a job.
    """
    path = scratch_dir(spark, "numbered")
    row, = unused(docs, "_row")
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    numbered = spark.read.parquet(path)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(row).alias("row"))
    groups = simhash.near_duplicates(numbered.select(order.alias("order"), "text"), key="order")
    kept = groups.where("order = component").select(F.col("order.row").alias(row))
    return numbered.join(kept, row, "left_semi").drop(row)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the words that benchmark items share with them."""
    return _recounted(decontamination.remove_test_items(docs, read_table(spark, folder, "benchmark")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by a mark."""
    return _recounted(pii.mask_personal_data(docs))


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The SentencePiece ids of each document."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = sentencepieces.encode(docs, model)
    return encoded.select("doc_id", "lang", "source", F.size("ids").cast("long").alias("n_ids"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", cut_benchmark_passages),
    ("personal data", mask_personal_data),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The stages applied to ``documents``; each result is written to the shared checkpoint folder and read again."""
    path = scratch_dir(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
