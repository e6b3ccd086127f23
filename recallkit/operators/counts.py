"""Ingest summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallkit.functions import month_start


def ingest_counts(df: DataFrame, column: str = "report_date") -> DataFrame:
    """Records per report month plus one total row.

    ``report_month`` is the month's first day (NULL for rows without a valid
    date); ``is_total`` tells the total row from that NULL-month group.  No
    input rows give no output rows.  One partial aggregation; only the month
    groups are shuffled.
    """
    return (
        df.select(month_start(column).alias("report_month"))
        .rollup("report_month")
        .agg(F.count(F.lit(1)).alias("records"), F.grouping_id().alias("_gid"))
        .select("report_month", (F.col("_gid") == 1).alias("is_total"), "records")
    )
