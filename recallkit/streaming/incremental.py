"""Incremental curation: each monthly file stored once, in its latest version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallkit.plans.curation import curated_frames
from recallkit.schema import LANDED_SCHEMA
from recallkit.streaming.common import landed_stream, run_available


def curate_latest_versions(landed: DataFrame) -> DataFrame:
    """Enriched rows of each batch's current version (greatest landed_at), repeats kept."""
    latest = landed.groupBy("batch_name").agg(F.max("landed_at").alias("_latest"))
    current = landed.join(latest, (landed["batch_name"] == latest["batch_name"])
                          & (landed["landed_at"] == latest["_latest"]), "left_semi")
    return curated_frames(current)["enriched"]


def ingest_incremental(spark: SparkSession, landing: str, out: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Curate newly landed or republished monthly files, then stop.

    Each micro-batch only names the batch files it touched.  Those months
    are re-read whole from the landing folder, reduced to
    their current version, enriched and written over exactly their
    partitions of ``out``; months not touched keep their rows.  Replaying a
    micro-batch after a failure rewrites the same partitions with the same
    rows, so restarts never duplicate anything.

    Land files partitioned by ``batch_name`` (``landing/batch_name=.../``) so
    the re-read of the touched months prunes to their folders; a flat landing
    folder also works but every micro-batch then scans all landed files.
    """
    def apply(batch: DataFrame, epoch_id: int) -> None:
        # The month names a micro-batch touched are bounded by the calendar, so
        # they are brought to the driver and used as a partition filter.
        touched = [r[0] for r in batch.select("batch_name").distinct().collect()]
        landed = spark.read.schema(LANDED_SCHEMA).parquet(landing).where(
            F.col("batch_name").isin(touched))
        previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            # Range-partitioning on (batch, recall) gives each month a few
            # contiguous files while a large month still spreads over tasks.
            (curate_latest_versions(landed).repartitionByRange("batch_name", "recall_number")
             .write.mode("overwrite").partitionBy("batch_name").parquet(out))
        finally:
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)

    stream = landed_stream(spark, landing, max_files_per_trigger=max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint))


def stored_versions(spark: SparkSession, out: str) -> DataFrame:
    """Per stored batch: the landed time of its stored version and its row count."""
    return spark.read.parquet(out).groupBy("batch_name").agg(
        F.max("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("row_count"))
