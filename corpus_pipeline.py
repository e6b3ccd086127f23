"""Turn a table of raw documents into packed training batches.

The stages drop poor texts, keep one document of each group of near copies, cut
passages that stand elsewhere, mask personal data and pack what is left.  Each
stage reads all its predecessor kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallkit.llm import ngram_quality, passage_dedup, personal_data, simhash_groups
from recallkit.llm.queries import packed
from recallkit.llm.row_keys import with_row_keys
from recallkit.session import work_dir
from recallkit.sources.tables import read_table


def _like(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """``changed`` with the columns of ``docs``, its character counts brought up to date."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


def _apart(docs: DataFrame) -> DataFrame:
    """(doc_id, text, _rest) of ``docs``, so that no other column can clash with what a stage computes."""
    rest = [F.col(name) for name in docs.columns if name not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_none"), *rest).alias("_rest"))


def _together(docs: DataFrame, like: DataFrame) -> DataFrame:
    """The columns of ``like`` from what :func:`_apart` made of them."""
    return docs.select(*(F.col(name) if name in ("doc_id", "text") else F.col("_rest")[name].alias(name)
                         for name in like.columns))


def drop_poor_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents whose shape and wording pass the quality rules.

    Texts that the labels rate good set the standard.  A null, empty or very
    short text fails.  Repeated rows pass or fail together.
    """
    trusted = ngram_quality.trusted_ids(read_table(spark, tables_dir, "labels"))
    weights = ngram_quality.ngram_weights(docs, trusted)
    return _together(ngram_quality.quality_verdicts(_apart(docs), weights).where("kept"), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Of rows that repeat both id and text one stays.  Different texts under one
    id are judged each on its own, and so are rows without an id, which come last.
    """
    keyed = with_row_keys(docs)
    groups = simhash_groups.near_copy_groups(keyed.select(F.col("_row").alias("doc_id"), "text"))
    others = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("_row")).distinct()
    return keyed.join(others, "_row", "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that stand earlier in the corpus; all documents stay."""
    return _like(docs, _together(passage_dedup.without_repeated_passages(_apart(docs)), docs))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put the kind of personal data in its place; all documents stay."""
    return _like(docs, personal_data.without_personal_data(docs))


def pack_batches(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each stretch of tokens of each document stands in the training batches.

    Documents without tokens are in no batch.
    """
    return packed(docs)


STAGES = [
    ("quality rules", drop_poor_texts),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_batches),
]


def run(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Run all stages over the stored documents.

    Every stage's result is written below ``out`` (a new shared work folder if
    not given) and read again, so a lost executor costs one stage at most.
    """
    folder = out or work_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = os.path.join(folder, f"stage-{number}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
