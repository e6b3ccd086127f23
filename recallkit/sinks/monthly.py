"""Curated records laid out by report year and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_report_partition(df: DataFrame, column: str = "report_date") -> DataFrame:
    """Add ``report_year`` and ``report_month`` of a DATE column (NULL stays NULL)."""
    return df.withColumns({"report_year": F.year(column), "report_month": F.month(column)})


def write_monthly(df: DataFrame, root: str, format: str = "parquet", column: str = "report_date") -> None:
    """Store rows partitioned by report year and month, replacing only the months written.

    Rows without a report date land in the NULL partition.  Other months
    already stored under ``root`` are left as they are.
    """
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        # Neighbouring dates share a task, so a month is a few files and a large one still splits.
        (with_report_partition(df, column)
         .repartitionByRange("report_year", "report_month", column)
         .write.mode("overwrite").partitionBy("report_year", "report_month")
         .format(format).save(root))
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def read_monthly(spark, root: str, format: str = "parquet") -> DataFrame:
    """Read a store written by :func:`write_monthly`; month filters prune folders."""
    return spark.read.format(format).load(root)
