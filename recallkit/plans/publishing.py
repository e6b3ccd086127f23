"""Publish staged month files into the published store when they are new or larger."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallkit.operators.publishing import compare_manifests
from recallkit.sinks.publish import publish_months
from recallkit.sources.manifest import scan_file_manifest
from recallkit.session import checkpointed


def month_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Bytes per month file below ``root``; a month written as a folder of parts is summed."""
    return scan_file_manifest(spark, root).select(
        _month_of(F.col("path"), root).alias("path"), "length").groupBy("path").agg(
        F.sum("length").alias("length"))


def _month_of(path_column, root: str):
    """Name of the file or folder below ``root``; a partition folder ``column=name`` counts as ``name``."""
    base = root.removeprefix("file:").rstrip("/") + "/"
    inside = F.substring(F.regexp_replace(path_column, "^file:/*", "/"), len(base) + 1, 1 << 30)
    return F.regexp_replace(F.substring_index(inside, "/", 1), "^[^=]*=", "")


def month_records(spark: SparkSession, root: str) -> DataFrame:
    """Records per month file of landing lines below ``root`` (one JSON array per line)."""
    try:
        lines = spark.read.option("recursiveFileLookup", "true").text(root)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], "path string, length long")
        raise
    return lines.select(_month_of(F.col("_metadata.file_path"), root).alias("path"),
                        F.coalesce(F.json_array_length("value"), F.lit(0)).alias("n")).groupBy(
        "path").agg(F.sum("n").cast("long").alias("length"))


def publish_if_larger(spark: SparkSession, staged_root: str, published_root: str,
                      measure: str = "bytes", staged_prefix: str = "") -> DataFrame:
    """Decide per staged month file and copy the new and grown ones.

    A month is published when no published copy exists or the staged one is
    strictly larger, in bytes (``measure="bytes"``) or in records
    (``measure="rows"``, for landing-line files); an empty staged file is
    skipped.  Byte sizes are only comparable between files of the same
    writer.  A missing published folder counts as empty.  The published file
    gets exactly the staged bytes and replaces the old one in one step; months
    that Spark staged as partition folders are named by ``staged_prefix``
    (``column=``) and their path.  Returns the decisions.
    """
    size = {"bytes": month_sizes, "rows": month_records}[measure]
    decisions = checkpointed(compare_manifests(size(spark, staged_root),
                                               size(spark, published_root), ["path"]))
    publish_months(spark, decisions, staged_root, published_root, staged_prefix=staged_prefix)
    return decisions
