"""Columns that share a name with a helper column stay as they are."""

from __future__ import annotations

import corpus_pipeline
from pagetables.llm import decontamination, passages, pii

NAMES = ["_email", "_ip", "_card", "_phone", "_pii", "_cut", "_found_0", "_HITS", "_contamination", "_row", "repeated", "row", "_toxicity"]


def _docs(spark):
    # The address is made up for the test.
    text = "write to someone@example.test about " + " ".join(f"w{i}" for i in range(50))
    rows = [(i, text, "en", "s", len(text), *[f"{name} {i}" for name in NAMES]) for i in range(2)]
    return spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", "n_chars", *NAMES])


def _kept(docs, out):
    assert set(docs.columns) <= set(out.columns)
    want = {tuple(r) for r in docs.select("doc_id", *NAMES).collect()}
    return {tuple(r) for r in out.select("doc_id", *NAMES).collect()} == want


def test_operators_keep_columns_of_any_name(spark):
    docs = _docs(spark)
    items = spark.createDataFrame([("a", " ".join(f"w{i}" for i in range(12)))], "item_id string, text string")
    assert _kept(docs, pii.find_personal_data(docs))
    assert _kept(docs, pii.mask_personal_data(docs))
    assert _kept(docs, decontamination.find_test_items(docs, items))
    assert _kept(docs, decontamination.remove_test_items(docs, items))
    assert _kept(docs, decontamination.remove_test_items(docs, items.union(items.selectExpr("'b'", "text")), block_bytes=30))
    assert _kept(docs, passages.remove_repeated_passages(docs))


def test_stages_keep_columns_of_any_name(spark, tmp_path):
    docs = _docs(spark)
    spark.createDataFrame([(0, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert _kept(docs, corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)))
    assert set(docs.columns) == set(corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path)).columns)
