"""Learned operators: accuracy on documents that the models have not seen."""

from __future__ import annotations

from pyspark.sql import functions as F

from recallkit.llm import language_id, quality_grades
from recallkit.llm.queries import document_languages
from recallkit.sources.tables import read_table


def test_languages_of_held_out_documents(spark, tables_small):
    found = document_languages(spark, tables_small).join(read_table(spark, tables_small, "documents"), "doc_id")
    right, known = found.where("held_out and lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert known > 200 and right >= 0.97
    assert found.where("score < 0 or score > 1").count() == 0


def test_texts_without_letters_have_no_language(docs, no_docs):
    model = language_id.train(docs)
    odd = docs.where("text is null or text rlike '^\\\\s*$'")
    assert {tuple(r)[1:] for r in language_id.predict_languages(odd, model).collect()} == {("und", 0.0)}
    nothing = language_id.train(no_docs)
    assert {r.lang_pred for r in language_id.predict_languages(docs, nothing).collect()} == {"und"}


def test_grades_of_unseen_documents(spark, tables_small):
    docs = read_table(spark, tables_small, "documents")
    ratings = read_table(spark, tables_small, "labels").select(
        "doc_id", quality_grades.rating_grade(F.col("quality"), F.col("toxic")).alias("grade"))
    unseen = language_id.is_held_out(F.col("doc_id"))
    model = quality_grades.train(docs, ratings.where(~unseen))
    assert (model.thresholds[1:] > model.thresholds[:-1]).all()
    graded = quality_grades.graded(docs, model).join(ratings.where(unseen), "doc_id").groupBy("grade").agg(
        F.avg("expected_grade").alias("mean"), F.avg(F.col("selected").cast("int")).alias("selected")).collect()
    by_grade = {r.grade: r for r in graded}
    assert by_grade[2].selected >= 0.9 and by_grade[0].selected <= 0.5
    assert by_grade[0].mean < by_grade[2].mean


def test_grades_without_ratings_are_all_alike(docs, no_docs):
    model = quality_grades.train(docs, no_docs.select("doc_id", F.lit(1).alias("grade")))
    assert quality_grades.graded(docs, model).select("expected_grade").distinct().count() == 1
