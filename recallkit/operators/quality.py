"""Record validation, quarantine and per-file quality profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallkit.functions import compact_date, int32_text
from recallkit.operators.periods import batch_month
from recallkit.schema import STANDARD_CLASSES

# Problem codes in the order they are reported.
PROBLEM_CODES = (
    "bad_event_id", "bad_initiation_date", "bad_report_date", "end_before_start",
    "bad_classification",
)


def problem_checks() -> list[tuple[str, Column]]:
    """(code, condition) pairs over raw landed records, in reporting order."""
    started = compact_date("recall_initiation_date")
    ended = compact_date("termination_date")
    return [
        ("bad_event_id", int32_text("event_id").isNull()),
        ("bad_initiation_date", started.isNull()),
        ("bad_report_date", compact_date("report_date").isNull()),
        ("end_before_start", started.isNotNull() & ended.isNotNull() & (ended < started)),
        ("bad_classification",
         ~F.coalesce(F.col("classification").isin(*STANDARD_CLASSES), F.lit(False))),
    ]


def validate_records(df: DataFrame) -> DataFrame:
    """Add ``problems`` (codes that apply, in order) and ``valid`` (no problems)."""
    codes = F.array(*[F.when(cond, F.lit(code)) for code, cond in problem_checks()])
    return df.withColumn("problems", F.filter(codes, lambda c: c.isNotNull())).withColumn(
        "valid", F.size("problems") == 0)


def split_valid(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with their problems) of validated records."""
    checked = validate_records(df)
    return (checked.where(F.col("valid")).drop("problems", "valid"),
            checked.where(~F.col("valid")).drop("valid"))


def data_quality_by_batch(df: DataFrame) -> DataFrame:
    """Per landed file version: rows and counts of missing or malformed values."""
    def n(cond: Column) -> Column:
        return F.count(F.when(cond, 1))

    desc = F.col("product_description")
    return df.groupBy("batch_name", "landed_at").agg(
        F.count(F.lit(1)).alias("rows"),
        n(desc.isNull()).alias("null_description"),
        n(desc == "").alias("empty_description"),
        n(compact_date("recall_initiation_date").isNull()).alias("invalid_initiation"),
        n(int32_text("event_id").isNull()).alias("bad_event_id"),
        n(~F.coalesce(F.col("classification").isin(*STANDARD_CLASSES), F.lit(False))).alias(
            "nonstandard_class"),
        n(F.col("distribution_pattern").isNull()).alias("null_pattern"),
    )


def late_reported(df: DataFrame) -> DataFrame:
    """Rows whose report month differs from the month their batch file names."""
    report = compact_date("report_date")
    landed_month = batch_month("batch_name")
    months = (
        (F.year(landed_month) * 12 + F.month(landed_month))
        - (F.year(report) * 12 + F.month(report))
    )
    return df.select(
        "recall_number", "batch_name", report.alias("report_date"), "landed_at",
        months.alias("months_late"),
    ).where(F.col("report_date").isNotNull() & F.col("months_late").isNotNull()
            & (F.col("months_late") != 0))
