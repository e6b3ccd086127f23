"""Typing, cleaning, enrichment, marts and period filters over landed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallkit.jobs import DEFAULT_AS_OF, DEFAULT_RANGE
from recallkit.operators import marts
from recallkit.operators.cleaning import clean_recalls as clean
from recallkit.operators.counts import ingest_counts as count_ingest
from recallkit.operators.enrichment import duration_as_of, enrich_recalls as enrich
from recallkit.operators.enrichment import explode_locations as explode
from recallkit.operators.paging import page_progress as progress
from recallkit.operators.paging import page_slice as slice_page
from recallkit.operators.periods import filter_date_range as in_range
from recallkit.operators.periods import filter_previous_month, month_windows as windows
from recallkit.operators.typing import parse_compact_dates, type_raw_records as type_records
from recallkit.sources.tables import recall_records


def curated_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Lazy merged, enriched and geo tables built from every landed record."""
    merged = recall_records(spark, tables_dir).transform(type_records).transform(clean)
    enriched, geo = enrich(merged)
    return {"merged": merged, "enriched": enriched, "geo": geo}


def type_raw_records(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Landed records with event id as INT and the four report dates as DATE."""
    return recall_records(spark, tables_dir).transform(type_records, strict=strict).select(
        "recall_number", "event_id", "recall_initiation_date", "center_classification_date",
        "termination_date", "report_date", "batch_name", "landed_at")


def clean_recalls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records with normalised country and state and filled defaults."""
    return curated_tables(spark, tables_dir)["merged"].select(
        "recall_number", "landed_at", "country", "state", "product_description",
        "termination_date")


def enrich_recalls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned records with recall duration and the high-risk flag."""
    return curated_tables(spark, tables_dir)["enriched"].select(
        "recall_number", "landed_at", "classification", "recall_initiation_date",
        "termination_date", "recall_duration", "is_high_risk")


def explode_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per comma-separated distribution location of each record."""
    return recall_records(spark, tables_dir).transform(explode).select(
        "recall_number", "landed_at", "distribution_pattern", "distribution_location")


def high_risk_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each high-risk recall was distributed and how long it lasted."""
    geo = curated_tables(spark, tables_dir)["geo"]
    return geo.where(F.col("is_high_risk")).select(
        "recall_number", "recalling_firm", "distribution_location", "recall_duration")


def product_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product mart of the enriched table."""
    return marts.product_mart(curated_tables(spark, tables_dir)["enriched"])


def geographic_mart(spark: SparkSession, tables_dir: str, with_location: bool = False) -> DataFrame:
    """Geographic mart of the geo table, one row per location piece."""
    return marts.geographic_mart(curated_tables(spark, tables_dir)["geo"], with_location)


def timeline_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timeline mart of the enriched table."""
    return marts.timeline_mart(curated_tables(spark, tables_dir)["enriched"])


def firm_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Firm mart of the enriched table."""
    return marts.firm_mart(curated_tables(spark, tables_dir)["enriched"])


def recall_duration_as_of(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Recall durations counting open recalls up to ``as_of``."""
    typed = recall_records(spark, tables_dir).transform(
        parse_compact_dates, columns=("recall_initiation_date", "termination_date"))
    return typed.transform(duration_as_of, as_of=as_of).select(
        "recall_number", "landed_at", "is_open", "recall_duration")


def month_windows(spark: SparkSession, tables_dir: str, prefix: str = "recalls") -> DataFrame:
    """Report-month bounds and batch file name of each record."""
    typed = recall_records(spark, tables_dir).transform(
        parse_compact_dates, columns=("report_date",))
    return typed.transform(windows, prefix=prefix).select(
        "recall_number", "landed_at", "month_start", "month_end", "file_name")


def filter_date_range(spark: SparkSession, tables_dir: str,
                      start=DEFAULT_RANGE[0], end=DEFAULT_RANGE[1]) -> DataFrame:
    """Records whose report date lies in [start, end]."""
    typed = recall_records(spark, tables_dir).transform(
        parse_compact_dates, columns=("report_date",))
    return in_range(typed, start, end).select(
        "recall_number", "report_date", "batch_name", "landed_at")


def previous_month_records(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Records reported in the calendar month before ``as_of``."""
    typed = recall_records(spark, tables_dir).transform(
        parse_compact_dates, columns=("report_date",))
    return filter_previous_month(typed, as_of).select(
        "recall_number", "report_date", "batch_name", "landed_at")


def ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per report month and in total."""
    typed = recall_records(spark, tables_dir).transform(
        parse_compact_dates, columns=("report_date",))
    return count_ingest(typed)


def page_slice(spark: SparkSession, tables_dir: str, skip: int = 0, limit: int = 100) -> DataFrame:
    """One offset/limit page of the records in a stable order."""
    order = ["recall_number", "landed_at", "product_description"]
    page = slice_page(recall_records(spark, tables_dir).select(order), order, skip, limit)
    return page.select("position", "recall_number", "landed_at")


def page_progress(spark: SparkSession, tables_dir: str, page_size: int = 100) -> DataFrame:
    """Per monthly batch and page: records, offsets and running totals."""
    return progress(recall_records(spark, tables_dir), page_size=page_size)
