"""Running counts over landed records as files stream in."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallkit.functions import compact_date
from recallkit.streaming.common import landed_stream, run_available
from recallkit.session import checkpointed


def _overwrite_partitions(df: DataFrame, out: str, partition: str) -> None:
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        (df.repartitionByRange(partition, *[c for c in df.columns if c != partition][:1])
         .write.mode("overwrite").partitionBy(partition).parquet(out))
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def stream_batch_counts(spark: SparkSession, landing: str, out: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Keep per-(batch file, recall) counts up to date in ``out``, then stop.

    A streaming aggregation keeps, in the checkpointed state store, one row
    per batch file and recall number (rows and latest landing).  Each
    micro-batch emits the keys it changed with their new totals; those
    replace the stored rows of the touched batch files.  No watermark is set,
    so no row is dropped as late.
    """
    stream = landed_stream(spark, landing, max_files_per_trigger=max_files_per_trigger)
    per_recall = stream.groupBy("batch_name", "recall_number").agg(
        F.count(F.lit(1)).alias("rows"), F.max("landed_at").alias("last_landed_at"))

    def apply(updates: DataFrame, epoch_id: int) -> None:
        # The batch files a micro-batch touched are bounded by the calendar;
        # as a partition filter they limit the re-read to those folders.
        touched = [r[0] for r in updates.select("batch_name").distinct().collect()]
        try:
            stored = spark.read.parquet(out).where(F.col("batch_name").isin(touched))
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
                raise
            stored = None
        merged = updates if stored is None else stored.join(
            updates.select("batch_name", "recall_number"), ["batch_name", "recall_number"],
            "left_anti").unionByName(updates)
        # The merged rows are read from ``out`` itself, so they are written to the
        # shared checkpoint folder first; the overwrite then reads that copy.
        _overwrite_partitions(checkpointed(merged), out, "batch_name")

    run_available(per_recall.writeStream.outputMode("update").foreachBatch(apply)
                  .option("checkpointLocation", checkpoint))


def batch_counts(spark: SparkSession, out: str) -> DataFrame:
    """Per batch file: rows over all versions, distinct recalls and latest landing."""
    return spark.read.parquet(out).groupBy("batch_name").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("recalls"),
        F.max("last_landed_at").alias("last_landed_at"))


def weekly_initiation_counts(spark: SparkSession, landing: str, out: str, checkpoint: str,
                             max_files_per_trigger: int | None = None) -> None:
    """Distinct recalls per Monday-started initiation week and classification, then stop.

    Weeks are tumbling 7-day event-time windows aligned to Mondays.  A
    streaming de-duplication keeps each (week, class, recall) once, and a
    streaming count per (week, class) follows; both states live in the
    checkpoint.  No watermark is set, so late rows still count.  The full,
    small result table is rewritten each micro-batch.
    """
    stream = landed_stream(spark, landing, max_files_per_trigger=max_files_per_trigger)
    started = compact_date("recall_initiation_date")
    # Windows run on the instant of the day's UTC midnight, so week starts do
    # not depend on the session time zone (1970-01-05 was a Monday).
    midnight = F.timestamp_seconds(F.unix_date(started).cast("long") * 86400)
    weeks = stream.where(started.isNotNull()).select(
        F.window(midnight, "7 days", startTime="4 days").start.alias("week"),
        "classification", "recall_number")
    counts = (weeks.dropDuplicates(["week", "classification", "recall_number"])
              .groupBy("week", "classification").agg(F.count(F.lit(1)).alias("recalls")))

    def apply(result: DataFrame, epoch_id: int) -> None:
        week_start = F.date_from_unix_date((F.unix_seconds("week") / 86400).cast("int"))
        result.select(week_start.alias("week_start"), "classification", "recalls").write.mode(
            "overwrite").parquet(out)

    run_available(counts.writeStream.outputMode("complete").foreachBatch(apply)
                  .option("checkpointLocation", checkpoint))


def read_weekly(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out)
