"""Approximate reports and entity resolution over landed recall records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recallkit.operators import entities, sketches
from recallkit.sources.tables import recall_records


def approx_distinct_firms_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct recalling firms per report month."""
    return sketches.approx_distinct_firms_by_month(recall_records(spark, tables_dir))


def approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and tail durations of closed recalls per classification."""
    return sketches.approx_duration_quantiles(recall_records(spark, tables_dir))


def approx_heavy_hitter_firms(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Firms holding a large share of all landed records."""
    return sketches.approx_heavy_hitter_firms(recall_records(spark, tables_dir), share)


def firm_entity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Firm names grouped into likely companies through shared events or addresses."""
    return entities.firm_entity_clusters(recall_records(spark, tables_dir))
