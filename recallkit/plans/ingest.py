"""Months from the paged service: fetch, stage, and publish what grew or what can be read in full."""

from __future__ import annotations

import datetime
import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recallkit.operators.periods import previous_month_bounds
from recallkit.operators.service import is_json, is_json_object, page_is_readable, parse_envelope, record_lines
from recallkit.session import checkpointed
from recallkit.sinks.publish import store_file, store_files
from recallkit.sources.json_files import scan_json_pages

INGEST_SCHEMA = "month date, pages int, fetched bigint, stored bigint, decision string"


def batch_file_name(month_first: datetime.date, prefix: str = "recalls") -> str:
    return f"{prefix}_{month_first:%Y_%m}.json"


def ingest_decision(fetched: int, stored: int) -> str:
    """'empty' with nothing fetched, else 'new', 'grown' or 'skip' by record counts."""
    if fetched == 0:
        return "empty"
    if stored == 0:
        return "new"
    return "grown" if fetched > stored else "skip"


def stored_month_rows(spark: SparkSession, landed: DataFrame | None, published_root: str,
                      file_name: str) -> int:
    """Records of the month as stored: the published copy if present, else the landed
    records of the batch's latest version."""
    try:
        return scan_json_pages(spark, os.path.join(published_root, file_name)).count()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
    if landed is None:
        return 0
    batch = landed.where(F.col("batch_name") == file_name)
    latest = batch.agg(F.max("landed_at").alias("at"))
    return batch.join(latest, batch["landed_at"] == latest["at"], "left_semi").count()


class UnreadablePages(RuntimeError):
    """The service gave an answer that does not allow a complete month."""


def _judged(pages: DataFrame, valid_body: Column) -> DataFrame:
    """``pages`` with ``fine`` and the ``results`` of those that hold some, as JSON texts; bodies are dropped."""
    return parse_envelope(pages).withColumns({
        "fine": page_is_readable(valid_body),
        "results": F.when(F.col("http_status") == 200, F.col("envelope.results"))}).drop("envelope", "body")


def _write_lines(pages: DataFrame, path: str, *partitions: str) -> None:
    """Write the records of ``pages`` in page order, as lines of one JSON array each."""
    order = [*partitions, "skip"]
    lines = pages.select(*order, F.posexplode(record_lines(F.col("results"))).alias("_at", "value"))
    lines.repartitionByRange(*order).sortWithinPartitions(*order, "_at").select(
        *partitions, "value").write.partitionBy(*partitions).text(path)


def ingest_month(spark: SparkSession, as_of, read_pages: Callable[[datetime.date, datetime.date], DataFrame],
                 published_root: str, staging_root: str, landed: DataFrame | None = None,
                 prefix: str = "recalls") -> DataFrame:
    """Ingest the calendar month before ``as_of``; returns one row describing the run.

    ``read_pages(first, last)`` gives the service's answers for the month, one
    row per page (skip, http_status, body).  They are stored once, so the
    service is asked once however many steps follow.  A page with a status
    other than 200 or 404, or a 200 body that is not JSON, fails the job before
    anything is staged or published.  The month is staged in ``staging_root``,
    a new folder, and becomes the file below ``published_root`` only when it is
    new or has more records than the stored month.  An empty month changes
    nothing, and a rerun with the same data publishes nothing.
    """
    first, last = previous_month_bounds(as_of)
    file_name = batch_file_name(first, prefix)
    pages = _judged(checkpointed(read_pages(first, last)), is_json("body"))
    summary = pages.agg(
        F.countDistinct("skip").alias("pages"), F.min(F.when(~F.col("fine"), F.col("skip"))).alias("failed_at"),
        F.coalesce(F.sum(F.greatest(F.size("results"), F.lit(0))), F.lit(0)).alias("fetched")).first()
    if summary["failed_at"] is not None:
        raise UnreadablePages(f"the page of {first:%Y-%m} at skip {summary['failed_at']} cannot be read")
    stored = stored_month_rows(spark, landed, published_root, file_name)
    decision = ingest_decision(summary["fetched"], stored)
    if decision != "empty":
        _write_lines(pages, staging_root)
    if decision in ("new", "grown"):
        store_file(spark, staging_root, os.path.join(published_root, file_name))
    return spark.createDataFrame(
        [(first, summary["pages"], summary["fetched"], stored, decision)], INGEST_SCHEMA)


def land_months(spark: SparkSession, pages: DataFrame, store_root: str, staging_root: str,
                prefix: str = "recalls") -> DataFrame:
    """Land every month of ``pages`` (endpoint, month, skip, http_status, body) that can be read in full.

    Returns endpoint, month, pages, outcome (``landed``, ``empty`` or
    ``failed``) and records.  A month fails if one of its pages has a status
    other than 200 or 404, or a 200 body that is not a JSON object; it then
    keeps its earlier file and stops no other month.  A landed month is the file
    ``<store_root>/<endpoint>/<prefix>_YYYY_MM.json``, replaced in one step.  The
    same pages give the same files again.  ``staging_root`` is a new folder.
    """
    judged = _judged(checkpointed(pages), is_json_object("body"))
    # Number of records, of pages and of failures: all months fit one small table.
    months = judged.groupBy("endpoint", "month").agg(
        F.countDistinct("skip").cast("int").alias("pages"), F.min("fine").alias("fine"),
        F.sum(F.greatest(F.size("results"), F.lit(0))).alias("found"))
    outcome = F.when(~F.col("fine"), "failed").when(F.coalesce("found", F.lit(0)) == 0, "empty").otherwise("landed")
    months = checkpointed(months.withColumn("outcome", outcome).select(
        "endpoint", "month", "pages", "outcome",
        F.when(F.col("outcome") == "landed", F.col("found")).otherwise(0).cast("long").alias("records")))
    landed = months.where("outcome = 'landed'").select(
        "endpoint", "month", F.xxhash64("endpoint", "month").alias("unit"))
    files = landed.collect()
    if files:
        _write_lines(judged.join(landed, ["endpoint", "month"]), staging_root, "unit")
        store_files(spark, [(os.path.join(staging_root, f"unit={r['unit']}"),
                             os.path.join(store_root, r["endpoint"], batch_file_name(r["month"], prefix))) for r in files])
    return months
