"""The language-model operators against plain-Python versions, on small rows made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pagetables.llm import packing, queries, quality, sentencepieces, tokenfiles, toxicity
from tests.llm import brute

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint, ids string, pii string",
    "benchmark": "item_id bigint, text string, hits string",
    "labels": "doc_id bigint, quality int, toxic int, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int, node string",
}
VOCABULARY = [f"{a}{b}{c}" for a in ("to", "ra", "mi", "ÿe", "Sol") for b in ("", "na", "de", "x1") for c in ("", "r", "st", ".")]


def _texts() -> list[str | None]:
    """Invented words with copies, shared passages, made-up personal data, license lines and odd rows."""
    rng = random.Random(3)
    words = lambda n: [rng.choice(VOCABULARY) for _ in range(n)]
    shared, item = " ".join(words(60)), " ".join(words(14))
    texts = [" ".join(words(rng.randrange(1, 150))) for _ in range(40)]
    texts += texts[:6] + [texts[0] + " end", f"{' '.join(words(20))}  {shared}\n{' '.join(words(9))}", f"a {shared} b", shared]
    texts += [f"{' '.join(words(5))} {item} {' '.join(words(5))}", item, "same " * 90]
    texts += [
        "Released under the MIT License. GNU General Public License, apache-license; CC BY 4.0 and cc  by",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "mail a.b@c.d_e@f.gh or x@y, card 4111 1111 1111 1111, 4111-1111-1111-1112 at 1.2.3.4.5 or 300.1.1.1.1",
        "Ü+49 (30) 1234-5678 and +1 2, IBAN GB82 WEST 1234 5698 7654 32, ssn 078-05-1120, 𝄞 10.0.0.255",
        "", None, None, " \n\t ", "▁ literal ▁▁ mark <0x0A>\0 and  spaces \n x ", "Ω≈ç√ 你好 \x1c\x85  end\n", "w" * 5000,
        " ".join(words(30_000)),
    ]
    return texts


@pytest.fixture(scope="module")
def rows():
    texts = _texts()
    rng = np.random.default_rng(5)
    base = rng.normal(size=(12, 16))
    near = [(base[i % 12] + rng.normal(size=16) * (0.05 if i % 3 else 0)).astype(np.float32).tolist() for i in range(60)]
    vectors = [(i, v, i % 2) for i, v in enumerate(near)]
    vectors += [(100, None, 1), (101, [0.0] * 16, 1), (102, [float("nan")] * 16, 1), (103, near[0], None), (104, [], 0),
                (105, near[0][:8], 0), (106, [None, *near[0][1:]], 0), (107, [float("inf")] * 16, 0)]
    words = brute.alnum_words(texts[-1])
    return {
        "documents": [(i * 3, t, "en", None, len(t or ""), "x", "y") for i, t in enumerate(texts)],
        "benchmark": [(1, texts[51], "x"), (20, "to ra", None), (3, None, "x"), (4, "", "x"), (5, " ".join(words[:30]), "x")],
        "labels": [(i * 3, i % 2, i % 3 == 0 and 1 or 0, "x") for i in range(len(texts))] + [(0, None, None, None)],
        "embeddings": [(i, v, x, "n") for i, v, x in vectors],
    }


@pytest.fixture(scope="module")
def folders(spark, rows, tmp_path_factory):
    """The made-up tables, and the same tables without rows."""
    full, empty = (str(tmp_path_factory.mktemp(x)) for x in ("full", "empty"))
    for name, schema in TABLES.items():
        df = spark.createDataFrame(rows[name], schema)
        df.write.parquet(f"{full}/{name}.parquet")
        df.limit(0).write.parquet(f"{empty}/{name}.parquet")
    return full, empty


def _found(df, *columns):
    return {r[0]: tuple(r[1:]) for r in df.select(*columns).collect()}


def _docs(rows):
    return [(r[0], r[1]) for r in rows["documents"]]


def test_benchmark_hits(spark, rows, folders):
    got = _found(queries.benchmark_hits(spark, folders[0]), "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert got == brute.benchmark_hits(_docs(rows), [r[:2] for r in rows["benchmark"]])
    assert sum(x[4] for x in got.values()) > 3


def test_benchmark_in_blocks_gives_the_same(spark, folders):
    from pagetables.llm.decontamination import find_test_items, remove_test_items
    docs, items = (spark.read.parquet(f"{folders[0]}/{t}.parquet") for t in ("documents", "benchmark"))
    whole, blocks = (_found(find_test_items(docs, items, block_bytes=n), "doc_id", "contamination") for n in (1 << 20, 60))
    assert whole == blocks
    left = find_test_items(remove_test_items(docs, items), items)
    assert left.where("contamination.n_words < 60 and contamination.n_hit > 0").count() == 0


def test_license_places(spark, rows, folders):
    found = queries.license_labels(spark, folders[0])
    assert _found(found, "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels") == brute.base_licenses(_docs(rows))
    notice = next(i for i, t in _docs(rows) if t and t.startswith("Permission"))
    assert found.where(F.col("doc_id") == notice).first().labels == "mit"


def test_notice_with_a_word_put_in(spark):
    from pagetables.llm.licenses import find_licenses
    notice = "this work is licensed under a creative commons attribution".split()
    texts = [" ".join([*notice[:i], "also", *notice[i:]]) for i in range(1, len(notice))]
    found = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert {r.doc_id: [(p.label, p.score) for p in r.places] for r in found} == {i: [("cc-by", 7 / 8)] for i in range(len(texts))}


def test_licenses_of_repeated_rows(spark):
    from pagetables.llm.licenses import find_licenses
    rows = [(1, "the MIT license, the MIT license")] * 3 + [(None, "cc by")] * 5 + [(None, None)] * 2 + [(1, "")]
    for parts in (1, 4):
        found = find_licenses(spark.createDataFrame(rows, "doc_id int, text string").repartition(parts)).collect()
        assert sorted((r.doc_id or 0, r.n_words, len(r.places)) for r in found) == [
            (0, 0, 0), (0, 0, 0), *[(0, 2, 1)] * 5, (1, 0, 0), *[(1, 6, 2)] * 3]


def test_personal_data(spark, rows, folders):
    found = queries.personal_data(spark, folders[0])
    assert _found(found, "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256") == brute.base_personal_data(_docs(rows))
    kinds = {s.split(":")[0] for r in found.collect() for s in r.spans.split(",")}
    assert {"iban", "ssn"} <= kinds
    from pagetables.llm.pii import mask_personal_data
    masked = " ".join(r.text for r in mask_personal_data(spark.read.parquet(f"{folders[0]}/documents.parquet")).collect() if r.text)
    assert "@f.gh" not in masked and "4111 1111 1111 1111" not in masked and "4111-1111-1111-1112" in masked


def test_simhash_groups(spark, rows, folders):
    prints = {i: brute.fingerprint(t) for i, t in _docs(rows)}
    root = brute.simhash_groups(prints)
    assert _found(queries.simhash_groups(spark, folders[0]), "doc_id", "fingerprint", "component_id") == {
        i: (f"{p:016x}", root[i]) for i, p in prints.items()}


def test_index_finds_every_close_pair():
    from pagetables.llm.simhash import _gray_rank, _masks, close_pairs
    rng = np.random.default_rng(1)
    x = rng.integers(0, 2**63, 400, dtype=np.uint64)
    x = np.unique(np.concatenate([x, *(x ^ np.uint64(1 << int(a)) ^ np.uint64(1 << int(b)) for a, b in rng.integers(0, 63, (9, 2)))]))
    want = {(min(a, b), max(a, b)) for i, a in enumerate(x.tolist())
            for b in x[i + 1:][np.bitwise_count(x[i + 1:] ^ np.uint64(a)) <= 2].tolist()}
    got = set()
    for mask in _masks():
        own = x[np.lexsort((_gray_rank(x), x & np.uint64(mask)))]
        a, b = close_pairs(own, mask)
        got |= {(min(p), max(p)) for p in zip(own[a].tolist(), own[b].tolist())}
    assert got == want


def test_embedding_groups(spark, rows, folders):
    got = _found(queries.embedding_groups(spark, folders[0]), "vec_id", "n_links", "component_id", "kept")
    assert got == brute.vector_links([r[:3] for r in rows["embeddings"]])
    assert sum(x[0] > 0 for x in got.values()) > 20


def test_passage_removal(spark, rows, folders):
    got = _found(queries.passage_removal(spark, folders[0]), "doc_id", "n_words", "n_removed", "kept_sha256")
    assert got == brute.repeated_passages(_docs(rows))
    assert sum(x[1] > 0 for x in got.values()) == 11


def test_packing_restores_all_values():
    rng = np.random.default_rng(2)
    for top in (2, 300, 50_000, 2**32, 2**63):
        for n in (0, 1, 59, 60, 61, 3000):
            values = np.where(rng.random(n) < 0.5, rng.integers(0, top, n, dtype=np.uint64), np.uint64(1))
            if n > 1:
                values[[0, -1]] = 2**64 - 1
            assert np.array_equal(packing.unpack(packing.pack(values), n), values)


def test_token_files(spark, rows, folders, tmp_path):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    want = brute.token_rows(_docs(rows), Tokenizer.from_file(file))
    assert _found(queries.token_files(spark, folders[0]), "doc_id", "start", "n_tokens", "ids_crc32") == want
    tokenfiles.write_token_files(spark.read.parquet(f"{folders[0]}/documents.parquet"), str(tmp_path / "ids"), file, 2)
    assert all(len(r.ids) == r.n_tokens for r in tokenfiles.read_token_files(spark, str(tmp_path / "ids")).collect())


def test_encoder_equals_the_tokenizer_on_odd_spacing():
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(file, encoding="utf-8") as f:
        encoder = tokenfiles.Encoder(f.read())
    rng = random.Random(4)
    letters = " \n\tab1.,'é漢\u3000\u00a0\x1c\r\0"
    texts = ["", " a", "a  b", "Ġ Ġa", "don't we'll 12 34a", "end ", *(
        "".join(rng.choices(letters, [9] + [1] * (len(letters) - 1), k=rng.randrange(30))) for _ in range(500))]
    plain = Tokenizer.from_file(file)
    for text in texts:
        assert encoder([text])[0].tolist() == plain.encode(text, add_special_tokens=False).ids


def test_sentence_pieces_restore_every_text(spark, rows, folders):
    found = queries.sentence_pieces(spark, folders[0]).collect()
    assert len(found) == len(rows["documents"]) and all(r.restored for r in found)


def test_sentence_pieces_are_the_models_own(spark, small_dir):
    from sentencepiece import SentencePieceProcessor
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, rng = SentencePieceProcessor(model_file=file), random.Random(7)
    texts = [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").where("text is not null").collect()]
    texts += [t for t in _texts() if t and "▁" not in t and "\0" not in t]
    texts += ["".join(rng.choices("aabcdeinrst é你𝄞.", k=rng.randrange(1, 40))) for _ in range(3000)]
    found = sentencepieces.encode(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), file).collect()
    assert [r.id for r in found if r.ids != model.encode(texts[r.id])] == []


def test_benchmark_found_and_cut_in_one_step(spark, folders):
    from pagetables.llm.decontamination import remove_test_items
    docs, items = (spark.read.parquet(f"{folders[0]}/{t}.parquet") for t in ("documents", "benchmark"))
    one, many = (remove_test_items(docs, items, block_bytes=n) for n in (1 << 20, 60))
    assert one.columns == docs.columns and sorted(map(str, one.collect())) == sorted(map(str, many.collect()))


def test_best_segmentation(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        vocabulary = sentencepieces.Vocabulary(f.read())
    known = {piece: (score, i) for piece, (_, score, i) in vocabulary.automaton.items()}
    for word in ("▁international", "▁übergroß", "▁x你z", "▁"):
        best = [0.0]
        for end in range(1, len(word) + 1):
            best.append(max([best[end - 1] + vocabulary.unknown, *(
                best[a] + known[word[a:end]][0] for a in range(end) if word[a:end] in known)]))
        score = {i: s for s, i in known.values()}
        ids = vocabulary.best_ids(word)
        unknown = len(word) - sum(len(p) for i in ids for p, (_, j) in known.items() if i == j)
        assert sum(score.get(i, 0) for i in ids) + unknown * vocabulary.unknown == pytest.approx(best[-1])


@pytest.mark.parametrize(("query", "label", "least"), [("toxicity_scores", "toxic", 0.5), ("quality_scores", "quality", 0.7)])
def test_held_out_accuracy(spark, small_dir, query, label, least):
    labels = spark.read.parquet(f"{small_dir}/labels.parquet").where(F.col(label).isNotNull())
    held = getattr(queries, query)(spark, small_dir).where("held_out").join(labels, "doc_id").collect()
    assert len(held) > 50
    assert np.mean([r.predicted == r[label] for r in held]) > 0.94
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= least) for r in held)


def test_toxicity_weighs_a_wide_vocabulary(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("bdfgjkpqvwxz", k=8)) for _ in range(100)]  # invented words that stand for toxic ones
    rows = [(i, f"{words[i % 100]} aeiou", 1) for i in range(300)] + [(300 + i, f"{'mnst'[i % 4] * 3} aeiou", 0) for i in range(300)]
    model = toxicity.fit(spark.createDataFrame(rows, "doc_id int, text string, toxic int"))
    assert (model.weights[toxicity.ngrams(words)[1]] > 0).all()


def test_classifiers_without_labels(spark, folders):
    docs = spark.read.parquet(f"{folders[0]}/documents.parquet")
    for module in (toxicity, quality):
        for label, want in ((None, 0.0), (1, 1.0), (0, 0.0)):
            model = module.fit(docs.withColumn("mark", F.lit(label).cast("int")), label="mark")
            assert {round(r[0], 6) for r in module.score(docs, model, into="s").select("s").collect()} == {want}


@pytest.mark.parametrize("query", [
    "benchmark_hits", "toxicity_scores", "license_labels", "personal_data", "simhash_groups", "token_files",
    "sentence_pieces", "quality_scores", "passage_removal", "embedding_groups", "ranked_documents", "document_manifest",
    "nearest_vectors"])
def test_empty_tables_give_no_rows(spark, folders, query):
    assert getattr(queries, query)(spark, folders[1]).count() == 0


def test_pipeline_keeps_columns_and_clean_documents(spark, small_dir, folders):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, small_dir).columns == docs.columns, name
    clean = spark.read.parquet(f"{small_dir}/labels.parquet").where("toxic = 0")
    kept = corpus_pipeline.drop_toxic(spark, docs, small_dir)
    assert kept.join(clean, "doc_id", "left_semi").count() >= 0.99 * clean.join(docs, "doc_id").count()
    assert corpus_pipeline.run(spark, folders[1]).count() == 0
    twice = docs.limit(50).union(docs.limit(50)).withColumn("doc_id", F.when(F.col("doc_id") % 7 > 0, F.col("doc_id")))
    assert corpus_pipeline.drop_near_duplicates(spark, twice, small_dir).count() <= 50


def test_near_duplicates_keep_their_rows_when_files_are_cut_anew(spark, tmp_path):
    texts = [f"{a} {b} {c}" for a, b, c in zip(VOCABULARY, VOCABULARY[7:], VOCABULARY[3:])]
    rows = [(i, texts[i % len(texts)]) for i in range(2 * len(texts))]
    spark.createDataFrame(rows, "doc_id bigint, text string").repartition(8, "doc_id").write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    want = set(brute.simhash_groups({i: brute.fingerprint(t) for i, t in rows}).values())
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    try:
        spark.conf.set(size, "300")
        assert sorted(r.doc_id for r in kept.collect()) == sorted(want)
    finally:
        spark.conf.set(size, before)


def test_ranked_documents(spark, rows, folders):
    got = {tuple(r) for r in queries.ranked_documents(spark, folders[0]).select("item_id", "rank", "doc_id", "score").collect()}
    assert got == brute.ranked_documents(_docs(rows), [r[:2] for r in rows["benchmark"]]) and len(got) > 100


def test_ranked_documents_in_blocks_pieces_and_copies(spark):
    from pagetables.llm import arrays, lexical
    docs = [(i, "tora mi" if i % 3 else f"{VOCABULARY[i % 60]} mi tora " * (i % 5)) for i in range(300)]
    docs += [(7, "mi"), (7, "mi"), (None, "mi tora"), (900, " ".join(VOCABULARY * 40)), (901, "w" * 3000), (902, None)]
    items = [("a", "Tora x"), ("b", "mi mi"), (None, "tora w"), ("c", ""), ("d", None), ("e", " ".join(VOCABULARY))]
    want = brute.ranked_documents(docs, items, 5)
    tables = spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id string, text string")
    for size in (1 << 20, 90):  # one block of items and one for nearly each
        found = lexical.search(*tables, k=5, block_bytes=size).select("item_id", "rank", "doc_id", "score")
        assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, want))
    texts = lexical.pa.array([t for _, t in docs])
    for size in (1, 50, 1 << 20):  # pieces end between words and lose none
        words = [arrays.LOWER[part.data[a:b]].tobytes().decode() for part in lexical.pieces(texts, size)
                 for a, b in zip(*arrays.words(part, arrays.ALNUM)[:2])]
        assert words == [w for _, t in docs for w in brute.alnum_words(t)]


def test_document_manifest(spark, rows, folders):
    columns = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    docs = [r[:5] for r in rows["documents"]]
    got = _found(queries.document_manifest(spark, folders[0]), *columns)
    assert got == brute.document_manifest(docs) and {x[-1] for x in got.values()} == {True, False}


def test_manifest_of_many_groups_and_several_rounds(spark, tmp_path):
    langs = [None, "", "a", "b", "é", "zz", "Z", "one", "q", "r"]
    sizes = [1, 7, 8, 9, 4096, 4097, 64, 65, 2, 700]
    docs = [(i * 100_000 + j, f"T{j}", lang, "s", None) for i, (lang, n) in enumerate(zip(langs, sizes)) for j in range(n)]
    spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string, n_chars bigint").repartition(7).write.parquet(
        str(tmp_path / "documents.parquet"))
    found = queries.document_manifest(spark, str(tmp_path))
    assert _found(found, *found.columns) == brute.document_manifest(docs)


def test_manifest_keeps_repeated_rows_and_rows_without_key(spark):
    from pagetables.llm import merkle
    docs = spark.createDataFrame([(1, "x", "a")] * 20 + [(None, None, None)] * 3 + [(2, "y", None)], "doc_id int, place string, lang string")
    found = merkle.manifest(docs, ["doc_id", "place"], carry={"size": F.col("place")}).withColumn("up", merkle.folded(F.col("leaf"), F.col("proof")))
    assert found.count() == 24 and found.where("up != root or up is null").count() == 0
    assert found.where("size = 'x'").count() == 20


def test_nearest_vectors(spark, rows, folders):
    got = {tuple(r) for r in queries.nearest_vectors(spark, folders[0]).select("query_id", "rank", "vec_id", "score").collect()}
    assert got == brute.nearest_vectors([r[:2] for r in rows["embeddings"]]) and len(got) > 50


def test_nearest_vectors_with_ties_tiles_and_large_numbers(spark, monkeypatch):
    from pagetables.llm import nearest
    for name, value in (("BLOCK_VALUES", 40), ("TASK_SCORES", 300), ("TILE_SCORES", 200), ("FAN", 2)):
        monkeypatch.setattr(nearest, name, value)
    rng = np.random.default_rng(8)
    vectors = [(i, [float(x) for x in rng.integers(-2, 3, 4)]) for i in range(200)] + [(i, [1.0] * 4) for i in range(200, 300)]
    vectors += [(300, []), (320, []), (321, [2.0**70, 0.0, 0.0, 1.0]), (322, [3.0] * 2), (340, [1.0, 2.0]), (None, [1.0] * 4)]
    df = spark.createDataFrame(vectors, "vec_id bigint, embedding array<double>").repartition(9)
    found = nearest.top_matches(df.where("vec_id % 20 = 0").union(df.where("vec_id = 20")), df, k=6)
    top = 2**63 - 1  # scores beyond 64 bits are held there
    want = {(q, r, v, max(-top, min(top, score))) for q, r, v, score in brute.nearest_vectors(vectors[:-1], 6)}
    assert {tuple(r) for r in found.select("query_id", "rank", "vec_id", "score").collect()} == want
