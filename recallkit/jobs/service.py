"""Reports and reads over stored answers of the paged search service."""

from __future__ import annotations

import datetime
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallkit.operators import publishing, service
from recallkit.operators.periods import batch_month
from recallkit.plans.ingest import land_months
from recallkit.session import checkpointed, work_dir
from recallkit.sinks.publish import publish_months
from recallkit.sources.paged_service import service_pages
from recallkit.sources.tables import api_responses, file_listing, recall_records


def unwrap_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records inside every stored response body, one row per results element."""
    rows = service.unwrap_results(api_responses(spark, tables_dir))
    return rows.select("request_id", "position", "recall_number", "report_date",
                       "classification", "city")


def crawl_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl: did it fetch as many records as the service reported?"""
    return service.crawl_completeness(api_responses(spark, tables_dir))


def api_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service answers per endpoint and status with unreadable bodies and retries."""
    return service.api_error_summary(api_responses(spark, tables_dir))


def read_service(spark: SparkSession, url: str, start: str, end: str, endpoint: str = "food/enforcement",
                 api_key_env: str | None = None, fail_on_unreadable: bool = True) -> DataFrame:
    """Every record of a report-date range (yyyyMMdd) from the live service.

    The answers are stored once before they are read, so the service is asked once.
    """
    pages = checkpointed(service_pages(spark, url, start, end, [endpoint], api_key_env))
    return service.page_records(service.with_readable(pages), fail_on_unreadable)


def backfill_months(spark: SparkSession, tables_dir: str, endpoints: list[str] | None = None,
                    first: datetime.date | None = None, last: datetime.date | None = None,
                    out: str | None = None, url: str | None = None, api_key_env: str | None = None) -> DataFrame:
    """Land all months from ``first`` to ``last`` of every endpoint in one run; one row for each with its outcome.

    Replays stored answers, by default all of them, or asks the service at
    ``url``, which needs all three limits.  Files go to ``out``/months.  Months
    that fail keep their earlier file and can be asked for again.
    """
    root = out or work_dir(spark, "backfill")
    if url is not None:
        if not (endpoints and first and last):
            raise ValueError("a live backfill needs endpoints, first and last month")
        end = (last.replace(day=1) + datetime.timedelta(days=31)).replace(day=1) - datetime.timedelta(days=1)
        pages = service.full_month_responses(service_pages(
            spark, url, first.replace(day=1).strftime("%Y%m%d"), end.strftime("%Y%m%d"), endpoints, api_key_env))
    else:
        stored = service.full_month_responses(api_responses(spark, tables_dir))
        if endpoints is not None:
            stored = stored.where(F.col("endpoint").isin(endpoints))
        if first is not None:
            stored = stored.where(F.col("month") >= first.replace(day=1))
        if last is not None:
            stored = stored.where(F.col("month") <= last)
        pages = service.latest_crawl_pages(stored, ("endpoint", "month"))
    return land_months(spark, pages.select("endpoint", "month", "skip", "http_status", "body"),
                       os.path.join(root, "months"), os.path.join(root, f"staging-{uuid.uuid4().hex[:12]}"))


def service_lag_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from a month's end until the service was first crawled completely for it, per endpoint."""
    return service.service_lag_by_month(api_responses(spark, tables_dir))


def scan_paged_source(spark: SparkSession, tables_dir: str, endpoint: str = "food/enforcement",
                      start: str | None = None, end: str | None = None,
                      fail_on_unreadable: bool = False) -> DataFrame:
    """Every record of a report-date range, from the service's stored answers.

    Windows with a failed page give no rows; ``unreadable_windows`` lists them.
    """
    pages = service.stored_pages(api_responses(spark, tables_dir), endpoint, start, end)
    return service.page_records(pages, fail_on_unreadable).select(
        "window_start", "skip", "position", "recall_number", "report_date", "classification",
        "termination_date")


def unreadable_windows(spark: SparkSession, tables_dir: str, endpoint: str = "food/enforcement",
                       start: str | None = None, end: str | None = None) -> DataFrame:
    """Windows of a report-date range whose latest crawl has a page that cannot be read."""
    return service.unreadable_windows(
        service.stored_pages(api_responses(spark, tables_dir), endpoint, start, end))


def reconcile_service_with_landed(spark: SparkSession, tables_dir: str,
                                  endpoint: str = "food/enforcement") -> DataFrame:
    """Recall numbers per month found only in the service's answers or only in landed files.

    Both sides are tagged and grouped once on (month, recall number): one
    shuffle, no join between the two sides.
    """
    served = service.service_records(api_responses(spark, tables_dir), endpoint).select(
        "month", "recall_number", F.lit(1).alias("s"), F.lit(0).alias("l"))
    landed = recall_records(spark, tables_dir).select(
        batch_month("batch_name").alias("month"), "recall_number", F.lit(0).alias("s"),
        F.lit(1).alias("l"))
    both = served.unionByName(landed).where(
        F.col("month").isNotNull() & F.col("recall_number").isNotNull())
    sides = both.groupBy("month", "recall_number").agg(F.max("s").alias("s"), F.max("l").alias("l"))
    return sides.where(F.col("s") != F.col("l")).select(
        "month", "recall_number",
        F.when(F.col("s") == 1, "service_only").otherwise("landed_only").alias("side"))


def publish_staged_files(spark: SparkSession, tables_dir: str, staged_root: str | None = None,
                         published_root: str | None = None) -> DataFrame:
    """Publish decision for each staged monthly file of the object listing.

    With ``staged_root`` and ``published_root``, staged files decided
    ``new`` or ``grown`` are also copied from ``<staged_root>/<folder>/<path>``
    to ``<published_root>/<folder>/<path>``; skipped months are left alone.
    """
    decisions = publishing.staged_file_decisions(file_listing(spark, tables_dir))
    if staged_root is None or published_root is None:
        return decisions
    decisions = checkpointed(decisions)
    publish_months(spark, decisions.withColumn("_file", F.concat_ws("/", "folder", "path")),
                   staged_root, published_root, path_column="_file")
    return decisions
