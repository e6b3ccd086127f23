"""Publish decisions: is a staged month new, grown, or to be skipped?"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def decide(staged_size, published_size):
    """'skip' for an empty staged file, else 'new', 'grown' or 'skip' (equal or smaller)."""
    return (F.when(staged_size == 0, F.lit("skip"))
            .when(published_size.isNull(), F.lit("new"))
            .when(staged_size > published_size, F.lit("grown"))
            .otherwise(F.lit("skip")))


def compare_manifests(staged: DataFrame, published: DataFrame, on: Sequence[str],
                      size: str = "length") -> DataFrame:
    """Pair each staged item with its published size (or NULL) and decide.

    Keys are matched null-safely, so a month without a report date still
    finds its stored counterpart.  Both sides are reduced to one row per key
    (greatest size) before the join.
    """
    on = list(on)
    s = staged.groupBy(*on).agg(F.max(size).alias("staged_length"))
    p = published.groupBy(*on).agg(F.max(size).alias("published_length"))
    cond = [s[k].eqNullSafe(p[k]) for k in on]
    joined = s.join(p, cond, "left").select(*[s[k] for k in on], "staged_length", "published_length")
    return joined.withColumn("decision", decide(F.col("staged_length"), F.col("published_length")))


def staged_file_decisions(listing: DataFrame) -> DataFrame:
    """Decisions for every staged file of an object listing.

    A staged file ``<path>`` in ``<folder>`` matches only the published object
    named exactly ``<folder>/<path>``; archive copies and temporary files do
    not match.  Repeated identical listing rows count once.
    """
    rows = listing.dropDuplicates()
    staged = rows.where(F.col("store") == "staged").select(
        "folder", "path", F.concat_ws("/", "folder", "path").alias("_key"), "length")
    published = rows.where(F.col("store") == "published").select(
        F.col("path").alias("_key"), F.col("folder").alias("_pfolder"), "length")
    s = staged.groupBy("folder", "path", "_key").agg(F.max("length").alias("staged_length"))
    p = published.groupBy("_key", "_pfolder").agg(F.max("length").alias("published_length"))
    joined = s.join(p, (s["_key"] == p["_key"]) & (s["folder"] == p["_pfolder"]), "left")
    return joined.select(
        "folder", "path", "staged_length", "published_length",
        decide(F.col("staged_length"), F.col("published_length")).alias("decision"))
