"""One query per operator over the stored corpus tables; each takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recallkit.llm import (
    language_id, length_buckets, merkle_manifest, metric_links, ngram_quality, passage_dedup, personal_data,
    quality_grades, simhash_groups, vector_search, whitening, word_bpe,
)
from recallkit.llm.words import word_array
from recallkit.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def sha256(text: Column) -> Column:
    """Lower-case hex digest of the text's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


def tokenizer_definition(path: str | None = None) -> str:
    """Text of the tokenizer file at ``path``; by default the word tokenizer in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER), encoding="utf-8") as file:
        return file.read()


def packed(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``docs`` (doc_id, text) cut to the longest length in tokens and packed into batches.

    ``tokenizer`` is a path as in :func:`tokenizer_definition`.
    """
    counted = word_bpe.token_counts(docs, tokenizer_definition(tokenizer))
    return length_buckets.pack(length_buckets.sequences(counted, F.col("n_tokens")))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches by scaled integer inner product of every fiftieth vector."""
    vectors = read_table(spark, tables_dir, "embeddings").select(
        "vec_id", vector_search.scaled_components(F.col("embedding")).alias("components"))
    return vector_search.top_matches(vectors, F.col("vec_id") % 50 == 0, k=5)


def document_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected quality grade, chance of the best grade and selection of every document."""
    docs = read_table(spark, tables_dir, "documents")
    ratings = read_table(spark, tables_dir, "labels").select(
        "doc_id", quality_grades.rating_grade(F.col("quality"), F.col("toxic")).alias("grade"))
    return quality_grades.graded(docs, quality_grades.train(docs, ratings))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document by a model that has not seen the held-out third."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = language_id.is_held_out(F.col("doc_id"))
    model = language_id.train(docs.where(~held_out))
    return language_id.predict_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document stand earlier in the corpus, and a digest of the rest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    left = passage_dedup.without_repeated_passages(docs)
    kept = F.array_join(word_array(F.col("text")), " ")
    return left.select("doc_id", "n_words", "n_removed", sha256(kept).alias("kept_sha256"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts and places by fixed forms, and all places."""
    found = personal_data.personal_data(read_table(spark, tables_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    of_kind = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = [of_kind(kind) for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, sha256(listed("base")).alias("base_sha256"), listed("spans").alias("spans"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape figures, n-gram log-likelihood ratio and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    trusted = ngram_quality.trusted_ids(read_table(spark, tables_dir, "labels"))
    verdicts = ngram_quality.quality_verdicts(docs, ngram_quality.ngram_weights(docs, trusted))
    return verdicts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           "base_failed", "kept", "ratio")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-copy group of every document."""
    groups = simhash_groups.near_copy_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token count of every document and digests of its ids and of the text they decode to.

    ``tokenizer`` is a path as in :func:`tokenizer_definition`.
    """
    coded = word_bpe.encoded(read_table(spark, tables_dir, "documents"), tokenizer_definition(tokenizer))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        sha256(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        sha256(F.col("decoded")).alias("decoded_sha256"))


def training_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens, cut to the longest length and packed into batches with little padding."""
    return packed(read_table(spark, tables_dir, "documents"))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hash-tree proof of every document, tried on a copy in which every third text lost its capital letters."""
    docs = read_table(spark, tables_dir, "documents")
    fields = lambda text: [F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text]
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaf = merkle_manifest.leaf_digest(*fields(F.col("text")))
    offered = F.when(changed, merkle_manifest.leaf_digest(*fields(F.translate("text", UPPER, LOWER)))).otherwise(leaf)
    proven = merkle_manifest.with_proofs(
        docs.select("doc_id", "lang", leaf.alias("leaf"), offered.alias("offered")), "lang", ["doc_id"])
    return proven.select(
        "doc_id", "leaf", "subroot", "root", merkle_manifest.proof_digest(F.col("path")).alias("proof_sha256"),
        merkle_manifest.folded_root(F.col("offered"), F.col("path")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every vector among those with its label, and whether it stays when one of each group does."""
    groups = metric_links.near_vector_groups(read_table(spark, tables_dir, "embeddings"), least_cosine=0.98)
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector on the eight principal axes of all vectors, scaled to variance one."""
    scaled = vector_search.scaled_components(F.col("embedding"), 1024)
    vectors = read_table(spark, tables_dir, "embeddings").select(
        "vec_id", F.transform(scaled, lambda c: c + 100_000).alias("x"))
    return whitening.whitened(vectors).select(
        "vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")
