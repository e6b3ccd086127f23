"""Approximate answers that stay cheap at any volume.

All three use Spark's built-in aggregates, which keep a small fixed-size
state per group and task (HyperLogLog++, Greenwald-Khanna summaries, partial
counts) and merge those states after the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallkit.functions import compact_date
from recallkit.operators.reports import closed_durations


def approx_distinct_firms_by_month(records: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct firms per report month.

    By default the count is exact and still cheap: (month, firm) pairs are
    combined map-side, and there are far fewer of them than rows.  With
    ``rsd`` a HyperLogLog++ sketch of that relative standard deviation is
    used instead; note a sketch cannot promise a small relative error on
    months with only a handful of firms, where one hash collision is already
    several percent.
    """
    typed = records.select(F.trunc(compact_date("report_date"), "MM").alias("report_month"),
                           "recalling_firm").where(F.col("report_month").isNotNull())
    if rsd is not None:
        return typed.groupBy("report_month").agg(
            F.approx_count_distinct("recalling_firm", rsd).cast("double").alias("firms_approx"))
    pairs = typed.where(F.col("recalling_firm").isNotNull()).select(
        "report_month", "recalling_firm").distinct()
    months = typed.select("report_month").distinct()
    counts = pairs.groupBy("report_month").agg(F.count(F.lit(1)).cast("double").alias("firms_approx"))
    return months.join(counts, "report_month", "left").select(
        "report_month", F.coalesce("firms_approx", F.lit(0.0)).alias("firms_approx"))


def approx_duration_quantiles(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile duration of closed current recalls per class.

    ``percentile_approx`` returns values that occur in the group, with a rank
    error of at most n / ``accuracy``; ``n`` is exact.
    """
    closed = closed_durations(records, ["classification"])
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy)
    return closed.groupBy("classification").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "classification", "n",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"))


def approx_heavy_hitter_firms(records: DataFrame, share: float = 0.01) -> DataFrame:
    """Firms holding at least ``share`` of all landed rows, with their row counts.

    Counting is one partial aggregation: each task keeps one counter per firm
    it sees and only those counters are shuffled, so a firm holding a third of
    all rows costs no more than any other.  The total comes from the same
    scan's row count.  Counts are exact, which meets any error bound asked of
    an estimate.
    """
    total = records.count()
    counts = records.where(F.col("recalling_firm").isNotNull()).groupBy("recalling_firm").agg(
        F.count(F.lit(1)).alias("rows_approx"))
    return counts.where(F.col("rows_approx") >= F.lit(share * total))
