"""Stages of the corpus pipeline over made-up documents whose columns have the names of computed figures."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

OWN = ["ratio", "n_words", "kept", "n_removed", "spans"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    draw = random.Random(8)
    vocabulary = ["".join(draw.choices("aeinrstolm", k=draw.randint(2, 7))) for _ in range(600)]
    words = lambda n: " ".join(draw.choices(vocabulary, k=n))
    passage = words(60)
    texts = [words(200) for _ in range(40)] + [f"{words(90)} {passage} {words(90)}" for _ in range(3)]
    texts += ["too short", None, "", f"{words(80)} write to someone@example.org now"]
    root = tmp_path_factory.mktemp("corpus")
    schema = "doc_id long, text string, ratio string, n_words date, kept string, n_removed string, spans int"
    spark.createDataFrame([(i, t, f"r{i}", None, "k", "n", i) for i, t in enumerate(texts)], schema).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(47)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return str(root)


def test_stages_keep_the_users_columns_and_take_effect(spark, tables):
    docs = start = spark.read.parquet(f"{tables}/documents.parquet")
    texts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables).cache()
        assert docs.schema.simpleString() == start.schema.simpleString()
        texts.append({r.doc_id: r for r in docs.collect()})
        assert all((r.ratio, r.n_words, r.kept, r.n_removed, r.spans) == (f"r{i}", None, "k", "n", i) for i, r in texts[-1].items())
    quality, near, passages, private = ({i: r.text for i, r in found.items()} for found in texts)
    assert set(quality) == set(near) == {*range(43), 46}
    assert [len(passages[i].split()) for i in (40, 41, 42)] == [240, 180, 180]
    assert "[EMAIL]" in private[46] and "example.org" not in private[46]


def test_stages_over_an_empty_table(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").where(F.lit(False))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, tables).count() == 0
