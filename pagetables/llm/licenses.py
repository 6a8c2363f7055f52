"""License notices in texts, found by diagonal voting over word pairs.

Every pair of neighbouring words of every text is joined with the pairs of known phrases and
notices.  A match votes for a diagonal: the place in the text minus the place in the phrase.
A phrase stands where one diagonal has all its pairs.  A notice may be worded a little
differently, so its neighbouring diagonals are merged and most of its pairs are enough.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Phrases that name a license, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Opening words of common notices, which need not name the license.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "you may not use this file except in compliance with the license": "apache",
    "this program is free software you can redistribute it and or modify it under the terms": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this work is licensed under a creative commons attribution": "cc-by",
}
LEAST_SHARE = 0.7
LEAST_VOTES = 3
MERGED_DIAGONALS = 3

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _templates(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """A row for each word pair of each phrase and notice, and one for the mark that every text carries."""
    rows = [("", None, None, 0, 0, False)]
    for exact, known in ((True, phrases), (False, notices)):
        for phrase, label in known.items():
            pairs = [" ".join(p) for p in pairwise(phrase.split())]
            if not 1 <= len(pairs) <= 63:
                raise ValueError(f"a phrase has 2 to 64 words: {phrase}")
            rows += [(pair, phrase, label, i, len(pairs), exact) for i, pair in enumerate(pairs)]
    return spark.createDataFrame(
        rows, "pair string, phrase string, label string, place int, n_pairs int, exact boolean").select(
        F.xxhash64("pair").alias("hash"), "*")


def find_licenses(docs: DataFrame, text: str = "text", key: str = "doc_id", phrases: dict[str, str] | None = None,
                  notices: dict[str, str] | None = None) -> DataFrame:
    """One row per row of ``docs``: key, n_words, places (phrase, label, first, past, score, exact) in word numbers.

    Words are runs of ASCII digits, letters and non-ASCII characters, A-Z in lower case.  A
    null or empty text has no words and no places.  Repeated rows stay, and a null key is a key
    like any other.
    """
    spark = docs.sparkSession
    templates = F.broadcast(_templates(spark, PHRASES if phrases is None else phrases,
                                       NOTICES if notices is None else notices))
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), _UPPER, _LOWER)
    # Rows equal in key and text are searched as one and counted by their marks; within a
    # partition only, so that a count stays small enough to be dealt out again.
    read = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), F.spark_partition_id().alias("part"),
                       F.regexp_extract_all(lower, F.lit(_WORD), F.lit(0)).alias("words"))
    # The last word has no successor; its place holds the mark, so that a text without any
    # match, or without words, still has one row.
    pairs = F.transform(F.sequence(F.lit(1), F.greatest(F.size("words"), F.lit(1))), lambda i: F.when(
        i < F.size("words"), F.concat_ws(" ", F.get("words", i - 1), F.get("words", i))).otherwise(""))
    votes = (
        read.select("key", "text_hash", "part", F.size("words").alias("n_words"), F.posexplode(pairs).alias("at", "pair"))
        .withColumn("hash", F.xxhash64("pair"))
        .join(templates.withColumnRenamed("pair", "known"), "hash").where("pair = known")
        .withColumn("diagonal", F.when(F.col("phrase").isNotNull(), F.col("at") - F.col("place")).otherwise(0))
        .groupBy("key", "text_hash", "part", "n_words", "phrase", "label", "n_pairs", "exact", "diagonal")
        .agg(F.expr("bit_or(shiftleft(1L, place))").alias("seen"), F.count("*").alias("n"))
    )
    # Phrases keep their diagonals apart; a notice's close ones are numbered as one.
    by_notice = Window.partitionBy("key", "text_hash", "part", "phrase").orderBy("diagonal")
    votes = votes.where(~F.col("exact") | (F.bit_count("seen") == F.col("n_pairs")) | F.col("phrase").isNull())
    apart = F.col("exact") | F.coalesce(
        F.col("diagonal") - F.lag("diagonal").over(by_notice) > MERGED_DIAGONALS, F.lit(True))
    spans = (
        votes.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(by_notice))
        .groupBy("key", "text_hash", "part", "n_words", "phrase", "label", "n_pairs", "exact", "span")
        .agg(F.min("diagonal").alias("first"), F.max("diagonal").alias("last"), F.expr("bit_or(seen)").alias("seen"),
             F.max("n").alias("n"))
        .withColumn("score", F.when(F.col("phrase").isNotNull(), F.bit_count("seen") / F.col("n_pairs")))
        .where(F.col("phrase").isNull() | (F.col("score") >= LEAST_SHARE)
               & (F.bit_count("seen") >= F.least(F.lit(LEAST_VOTES), F.col("n_pairs"))))
    )
    place = F.struct("phrase", "label", "first", (F.col("last") + F.col("n_pairs") + 1).alias("past"), "score", "exact")
    found = spans.groupBy("key", "text_hash", "part").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.collect_list(F.when(F.col("phrase").isNotNull(), place))).alias("places"),
        F.max(F.when(F.col("phrase").isNull(), F.col("n"))).alias("n_rows"),
    )
    return found.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("n_rows").cast("int")))).select(
        F.col("key").alias(key), "n_words", "places")
