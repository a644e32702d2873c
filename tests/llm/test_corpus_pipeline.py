"""What each stage of the corpus pipeline keeps. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, score double, _id int, document string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    draw = random.Random(1)
    texts = [" ".join(draw.choices("ba be bi bo bu da de di do du".split(), k=40)) for _ in range(40)]
    texts = [t + " pfui grr" * (i % 5 == 0) for i, t in enumerate(texts)]
    near = texts[7].split()
    near[-1] = "other"
    rows = [(i, t, "aa", 7.5, i, "x") for i, t in enumerate(texts)]
    rows += [(None, texts[7], "aa", 1.0, 1, "x"), (7, " ".join(near), None, 2.0, 2, None), (90, "12 !", "aa", 3.0, 3, "x")]
    base = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{base}/documents.parquet")
    labels = [(i, int(i % 5 == 0)) for i in range(30)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{base}/labels.parquet")
    return str(base)


def _rows(df):
    return sorted(map(str, df.collect()))


def test_stages_keep_whole_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    known = pipeline.known_language(spark, docs, folder)
    assert _rows(known) == _rows(docs.where("_id <> 3 OR doc_id = 3").na.fill({"lang": "aa"}))
    clean = pipeline.not_toxic(spark, docs, folder)
    assert _rows(clean) == _rows(docs.where("doc_id % 5 <> 0 OR doc_id = 90 OR doc_id IS NULL"))
    assert _rows(pipeline.one_of_each_text(spark, docs, folder)) == _rows(docs.where("doc_id IS NOT NULL"))
    left = pipeline.one_of_each_group(spark, docs, folder)
    assert left.columns == docs.columns and left.count() == docs.count() - 2
    assert left.where("doc_id = 7 OR doc_id IS NULL").count() == 1


def test_a_corpus_without_languages_stays(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("doc_id", "text", "CAST(NULL AS string) lang")
    assert pipeline.known_language(spark, docs, folder).count() == docs.count() - 1


def test_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
