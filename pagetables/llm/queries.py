"""Ready-to-run jobs over ``documents``, ``embeddings``, ``benchmark`` and ``labels`` in a folder.

Each takes (spark, folder) and runs one operator over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetables.llm import (decontamination, embeddings, lexical, licenses, merkle, nearest, passages, pii, quality,
                            sentencepieces, simhash, tokenfiles, toxicity)
from pagetables.session import scratch_dir
from pagetables.sources.tables import read_table


def fold(key: str, folds: int) -> Column:
    """A row's fold: the CRC-32 of its key, written as text, modulo the number of folds."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the words and benchmark items whose passages they hold."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_test_items(docs, read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "contamination.n_words", "contamination.n_hit",
        F.size("contamination.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("contamination.items", ","), 256).alias("items_sha256"),
        (F.col("contamination.n_hit") > 0).alias("contaminated"),
        F.col("contamination.items").alias("items"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, from a model fitted on four of five folds of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(fold("doc_id", 5) != 0).select("doc_id", "toxic")
    model = toxicity.fit(docs.join(labels, "doc_id"))
    return toxicity.score(docs, model, into="score").select(
        "doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that each document names or quotes, and where."""
    found = licenses.find_licenses(read_table(spark, folder, "documents"))
    base = F.filter("places", lambda x: x["exact"])
    starts = F.transform(base, lambda x: x["first"])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda x: x["label"]))), ",")
    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda x: x["score"])), F.lit(0.0)).alias("score"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts by kind, and all spans as kind:start:end."""
    found = pii.find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("pii", lambda x: x["kind"] == kind)).cast("long")
    written = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    base = F.filter("pii", lambda x: x["kind"].isin(*pii.BASE_KINDS))
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in pii.BASE_KINDS],
                        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("pii")).alias("spans"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash of each document, and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        F.col("component").alias("component_id"))


def token_files(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Documents written as packed token ids, and read back: where each one's ids start, their number and checksum."""
    path = scratch_dir(spark, "token-files")
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenfiles.write_token_files(read_table(spark, folder, "documents"), path, tokenizer, end_id=2)
    return tokenfiles.read_token_files(spark, path, with_ids=False).withColumnRenamed("key", "doc_id")


def sentence_pieces(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """SentencePiece ids of each document, and whether decoding them gives the document back."""
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = sentencepieces.encode(read_table(spark, folder, "documents").select("doc_id", "text"), model)
    return sentencepieces.decode(encoded, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_ids"), "ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document, from a model fitted on three of four folds of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(fold("doc_id", 4) != 2).select("doc_id", "quality")
    model = quality.fit(docs.join(labels, "doc_id"))
    return quality.score(docs, model, into="score").select(
        "doc_id", F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages of 35 words or more that stand in more than one place."""
    found = passages.remove_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "passages.n_words", "passages.n_removed",
                        F.sha2("passages.kept", 256).alias("kept_sha256"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors with the number of near duplicates under the same label, and the one of each group to keep."""
    found = embeddings.near_duplicates(read_table(spark, folder, "embeddings"))
    return found.select("vec_id", "n_links", F.col("component").alias("component_id"),
                        (F.col("vec_id") == F.col("component")).alias("kept"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that best match the words of each benchmark item."""
    return lexical.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), k=50)


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in a Merkle tree, and whether its proof exposes a tampered text.

    Of every third document, by CRC-32 of its id, the text is put in lower case before it is verified.
    """
    docs = read_table(spark, folder, "documents")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    text = F.when(fold("doc_id", 3) == 0, merkle.ascii_lower(F.col("text"))).otherwise(F.col("text"))
    shown = merkle.row_digest(*[F.col(c) for c in columns[:-1]], text)
    found = merkle.manifest(docs, columns, carry={"shown": shown})
    root = merkle.folded(F.col("shown"), F.col("proof"))
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(merkle.siblings(F.col("proof")), 256).alias("proof_sha256"),
                        root.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the highest inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest.top_matches(vectors.where("vec_id % 20 = 0"), vectors, k=20)
