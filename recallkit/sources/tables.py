"""Stored Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def recall_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed recall records: one row per record of each landed monthly file version."""
    return read_table(spark, tables_dir, "recall_records")


def api_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored answers of the paged search service, one row per request."""
    return read_table(spark, tables_dir, "api_responses")


def file_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object listings of the staging and published stores."""
    return read_table(spark, tables_dir, "file_listing")


def recall_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record versions from the weekly exports, one row per version."""
    return read_table(spark, tables_dir, "recall_updates")
