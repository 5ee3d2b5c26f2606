"""The trained models by held-out accuracy and the vector search by recall."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from podium.llm import _training, language, text_quality, toxicity, vector_search
from podium.llm._tables import read_table


@pytest.fixture(scope="module")
def data_dir(test_data_root):
    return f"{test_data_root}/sf0.1"


def accuracy(rows, labels, label):
    joined = rows.where("held_out").join(labels.select("doc_id", F.col(label).alias("truth")), "doc_id").where("truth IS NOT NULL")
    return {r.truth: r.right for r in joined.groupBy("truth").agg(F.avg((F.col("predicted") == F.col("truth")).cast("int")).alias("right")).collect()}


def test_toxicity_of_held_out_documents(spark, data_dir):
    right = accuracy(toxicity.document_toxicity(spark, data_dir), read_table(spark, data_dir, "labels"), "toxic")
    # About a fifth of the texts that are labelled toxic here hold no word that sets them apart.
    assert right[0] > 0.99 and right[1] > 0.75


def test_quality_of_held_out_documents(spark, data_dir):
    right = accuracy(text_quality.document_quality(spark, data_dir), read_table(spark, data_dir, "labels"), "quality")
    assert right[0] > 0.95 and right[1] > 0.98


def test_language_of_held_out_documents(spark, data_dir):
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang")
    rows = language.document_languages(spark, data_dir).where("held_out").join(docs, "doc_id")
    assert rows.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_models_score_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (None, "words"), (4, "ab " * 50_000)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for scores in (toxicity.toxicity_scores(docs, labels), text_quality.quality_scores(docs, labels)):
        assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in scores.collect())
    known = docs.withColumn("lang", F.lit("en"))
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(known).collect()}
    assert found[1] == found[2] == found[3] == "und" and found[4] in ("en", "und")


def test_recall_and_scores_of_the_vector_search(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 16)) + 3 * rng.normal(size=(12, 16))[rng.integers(0, 12, 1500)]
    vectors[100:140] = vectors[100]  # one vector many times
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    unusable = [(2000, None), (2050, [0.0] * 16), (2100, [float("nan")] * 16), (2150, [None] * 16)]
    table = spark.createDataFrame([*rows, *unusable], "vec_id long, embedding array<double>")
    found = {}
    for r in vector_search.nearest(table, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, 1500, 50))
    lengths, hits = np.linalg.norm(vectors, axis=1), 0
    for query, pairs in found.items():
        cosine = vectors @ vectors[query] / lengths / lengths[query]
        assert all(abs(score - cosine[i]) < 1e-12 for i, score in pairs)
        cosine[query] = -2
        hits += len({i for i, _ in pairs} & set(np.lexsort((np.arange(1500), -cosine.round(12)))[:5].tolist()))
    assert hits >= 0.9 * 5 * len(found)
    assert [i for i, _ in found[100]] == [101, 102, 103, 104, 105]
    assert vector_search.nearest(table.limit(0), table.limit(0)).count() == 0


def test_repeated_ids_cannot_outgrow_the_sample(spark):
    docs = spark.createDataFrame([(1, f"text {n}") for n in range(50)] + [(2, None), (2, "other"), (None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (None, 1), (3, 1)], "doc_id long, toxic int")
    rows = _training.texts_with_labels(docs, labels, "toxic", 10).orderBy("doc_id").collect()
    assert [(r.doc_id, r.label, r.text) for r in rows] == [(1, 1, "text 9"), (2, 0, "other")]


def test_other_columns_change_no_prediction(spark):
    texts = ["good plain words here", "zorp blat zorp quix", "buenas palabras sencillas"] * 20
    docs = spark.createDataFrame([(n, f"{text} {n}", "es" if "buenas" in text else "en") for n, text in enumerate(texts)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(n, int("zorp" in text), int("zorp" not in text)) for n, text in enumerate(texts)], "doc_id long, toxic int, quality int")
    # Names that the operators use themselves.
    names = ("label", "weight", "score", "predicted", "held_out", "part", "lang_pred", "_label")
    more = docs.select("*", *(F.lit("x").alias(name) for name in names))
    for predict in (
        lambda rows: toxicity.toxicity_scores(rows, labels),
        lambda rows: text_quality.quality_scores(rows, labels),
        language.identify_languages,
    ):
        assert sorted(predict(more).collect()) == sorted(predict(docs).collect())


def test_many_shards_and_blocks_lose_no_query(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", 40)
    monkeypatch.setattr(vector_search, "BLOCK_NUMBERS", 200)
    vectors = np.random.default_rng(3).normal(size=(300, 8))
    table = spark.createDataFrame([(i, v.tolist(), "x", i) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, shard string, id int")
    rows = vector_search.nearest(table, table.where("vec_id % 3 = 0"), k=3).collect()
    unit = vectors.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    cosine = unit @ unit.T
    np.fill_diagonal(cosine, -2)
    expected = {(q, rank, int(i)) for q in range(0, 300, 3) for rank, i in enumerate(np.argsort(-cosine[q])[:3], 1)}
    assert vector_search.nearest(table, table.limit(0)).count() == 0
    assert {r.query_id for r in vector_search.nearest(table, table.where("vec_id = 7")).collect()} == {7}
    # Graphs of forty vectors are searched whole.
    assert {(r.query_id, r.rank, r.vec_id) for r in rows} == expected and len(rows) == 300


def test_shards_grow_once_there_are_enough():
    assert [vector_search.shards_for(n, 64) for n in (0, 8191, 8192, 500_000, 2_000_000)] == [1, 1, 2, 62, 64]
    assert vector_search.shards_for(10**9, 64) * 32_768 > 10**9
    assert vector_search.shards_for(10**6, 4096) == 10**6 * 4096 // vector_search.SHARD_NUMBERS + 1


def test_pipeline_keeps_the_columns_of_documents(spark, odd_dir):
    docs = read_table(spark, odd_dir, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd_dir)
        assert docs.columns == columns, name
    assert before / 2 < docs.count() < before


def test_long_texts_count_each_run_of_characters_once(monkeypatch):
    texts = ["", "a", "ab", "Straße " * 40, "İstanbul" * 30]
    whole = [language.bucket_counts(text) for text in texts]
    monkeypatch.setattr(language, "PART", 7)
    for text, (buckets, times) in zip(texts, whole):
        in_parts = language.bucket_counts(text)
        assert (in_parts[0] == buckets).all() and (in_parts[1] == times).all()
        n = len(text.lower())
        assert times.sum() == sum(max(0, n - size) for size in range(3))
