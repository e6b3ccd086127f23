"""Expected recalls of coming months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recallkit.operators.reports import monthly_recall_series

# A month counts for at most this many times the median of the months around it.
LARGEST_SHARE = 1.5


def monthly_forecast(records: DataFrame, ahead: int = 12) -> DataFrame:
    """Forecast of the ``ahead`` months after the last one with recalls, and of as many before it.

    The trend is a line through the monthly counts.  Single months far above
    their surroundings, such as one very large recall event, are held down first.
    Months that have happened are forecast from the months before all of them
    only, so that ``forecast`` and ``actual`` can be compared.
    """
    epoch = F.lit("1970-01-01").cast("date")
    series = monthly_recall_series(records).withColumn("at", F.months_between("report_month", epoch).cast("int"))
    last = series.agg(F.max("at").alias("last"))
    # Every month twice: as known after the last month, and as known ``ahead`` months earlier.
    known = series.select("at", "recalls", last.scalar().alias("last")).select(
        "at", "recalls", F.explode(F.array(F.col("last"), F.col("last") - ahead)).alias("origin")).where("at <= origin")
    around = Window.partitionBy("origin").orderBy("at").rowsBetween(-ahead, ahead)
    usual = known.withColumn("recalls", F.least(
        F.col("recalls").cast("double"), LARGEST_SHARE * F.expr("percentile(recalls, 0.5)").over(around)))
    trend = usual.groupBy("origin").agg(
        F.avg("recalls").alias("level"), F.avg("at").alias("middle"), F.regr_slope("recalls", "at").alias("slope"))
    asked = last.select("last", F.explode(F.sequence(F.col("last") - ahead + 1, F.col("last") + ahead)).alias("at")).select(
        "at", F.when(F.col("at") > F.col("last"), F.col("last")).otherwise(F.col("last") - ahead).alias("origin"))
    line = F.col("level") + F.coalesce("slope", F.lit(0.0)) * (F.col("at") - F.col("middle"))
    return asked.join(trend, "origin", "left").join(series.select("at", F.col("recalls").alias("actual")), "at", "left").select(
        F.add_months(epoch, F.col("at")).alias("report_month"), "actual",
        F.greatest(F.coalesce(line, F.lit(0.0)), F.lit(0.0)).alias("forecast"))
