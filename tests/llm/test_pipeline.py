"""Each stage of the corpus pipeline on small texts made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def sentence(rng, n):
    return " ".join(f"word{rng.randrange(5000)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    shared, item = sentence(rng, 60), sentence(rng, 40)
    return {"clean": [sentence(rng, 120) for _ in range(6)], "shared": shared, "item": item,
            "passages": [f"{sentence(rng, 50)} {shared}", f"{shared} {sentence(rng, 50)}"], "leak": f"{sentence(rng, 30)} {item} {sentence(rng, 30)}"}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    """Labels tell long runs of words (good) from repeated junk (bad)."""
    root, rng = str(tmp_path_factory.mktemp("corpus")), random.Random(12)
    rows = [(i, sentence(rng, 150) if i % 2 else "buy now !!! " * 60, "en", "made up", 0) for i in range(200)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id bigint, quality int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, texts["item"]), (2, None)], "item_id bigint, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def documents(spark, rows):
    return spark.createDataFrame([(i, t, None, None, len(t or "")) for i, t in rows], SCHEMA)


def test_rejected_texts_go(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.keep_good_texts(spark, docs, folder)
    assert kept.columns == docs.columns
    good = kept.where("doc_id % 2 = 1").count()
    assert good >= 95 and kept.count() - good <= 5


def test_one_of_each_group_stays(spark, folder, texts):
    a, b, *_ = texts["clean"]
    docs = documents(spark, [(5, a), (3, a), (9, b), (7, None), (8, ""), (9, b)])
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, folder)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {3, 7, 9}


def test_repeated_passages_leave_the_texts(spark, folder, texts):
    rows = [(1, texts["passages"][0]), (2, texts["passages"][1]), (3, texts["clean"][0]), (4, None)]
    got = {r.doc_id: r for r in corpus_pipeline.drop_repeated_passages(spark, documents(spark, rows), folder).collect()}
    assert len(got) == 4 and got[3].text == texts["clean"][0] and not got[4].text
    for i in (1, 2):
        assert texts["shared"] not in got[i].text and len(got[i].text.split()) == 50 and got[i].n_chars == len(got[i].text)


def test_leaking_documents_go(spark, folder, texts):
    docs = documents(spark, [(1, texts["leak"]), (2, texts["clean"][0]), (3, None), (2, texts["clean"][0])])
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, folder)
    assert sorted(r.doc_id for r in kept.collect()) == [2, 2, 3]


def test_every_document_is_packed(spark, folder, texts):
    docs = documents(spark, [(1, texts["clean"][0]), (2, None), (3, "")])
    pieces = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert {r.doc_id for r in pieces.groupBy("doc_id").agg(F.sum("length")).collect()} == {1, 2, 3}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES, ids=[n for n, _ in corpus_pipeline.STAGES])
def test_an_empty_table_gives_no_rows(spark, folder, name, stage):
    assert stage(spark, documents(spark, []), folder).count() == 0
