"""A feed of every change to a recall, for systems that keep their own copy."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recallkit.operators.history import export_versions
from recallkit.schema import UPDATES_SCHEMA
from recallkit.session import checkpointed
from recallkit.sinks.keyed_table import KeyedTable
from recallkit.streaming.common import file_stream, run_available

WATCHED = ("classification", "status", "recalling_firm", "reason_for_recall", "recall_initiation_date",
           "termination_date", "report_date")
FEED_SCHEMA = "version_id long, recall_number string, landed_at timestamp, changed array<string>, " + ", ".join(
    f"{name} string" for name in WATCHED)


def compared_versions(updates: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Each version in ``updates`` with ``_before``, the version of its recall before it (null for a first one).

    ``known`` (recall_number, version) holds what is known of recalls from
    earlier updates.  Versions that are not newer than that are left out.
    """
    versions = export_versions(updates, WATCHED).withColumn("version", F.struct("landed_at", *WATCHED))
    by_time = Window.partitionBy("recall_number").orderBy("landed_at")
    before = F.lag("version").over(by_time)
    if known is not None:
        known = known.select(F.col("recall_number").alias("_recall"), F.col("version").alias("_known"))
        versions = versions.join(known, F.col("recall_number").eqNullSafe(F.col("_recall")), "left").where(
            "_known is null or landed_at > _known.landed_at")
        before = F.coalesce(before, F.col("_known"))
    return versions.withColumn("_before", before).select(
        "version_id", "recall_number", "landed_at", *WATCHED, "version", "_before")


def changes(compared: DataFrame) -> DataFrame:
    """First versions, and those that differ from the one before, with the names of the columns that differ."""
    differs = [F.when(~F.col(name).eqNullSafe(F.col("_before")[name]), F.lit(name)) for name in WATCHED]
    changed = F.when(F.col("_before").isNull(), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    return compared.withColumn("changed", changed).where("_before is null or size(changed) > 0").select(
        "version_id", "recall_number", "landed_at", "changed", *WATCHED)


def stream_recall_changes(spark: SparkSession, landing: str, out: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> None:
    """Append the changes in newly landed exports to the feed below ``out``, then stop.

    Exports arrive in landing order.  The latest version of each recall is
    stored beside the feed, together with the one before the micro-batch that
    brought it.  A micro-batch that runs again after a failure therefore finds
    the same changes and writes them over its own part of the feed.  ``out``
    belongs to one ``checkpoint``, whose micro-batches it counts.
    """
    def apply(batch: DataFrame, epoch: int) -> None:
        state = KeyedTable(spark, os.path.join(out, "latest"), "recall_number")
        stored = state.read()
        known = None if stored is None else stored.select("recall_number", F.when(
            F.col("epoch") == epoch, F.col("previous")).otherwise(F.col("version")).alias("version"))
        compared = checkpointed(compared_versions(batch, known))
        changes(compared).withColumn("epoch", F.lit(epoch)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(os.path.join(out, "feed"))
        ends = compared.groupBy("recall_number").agg(
            F.max_by("version", "landed_at").alias("version"), F.min_by("_before", "landed_at").alias("previous"))

        def replace(old: DataFrame | None, new: DataFrame) -> DataFrame:
            if old is None:
                return new
            return old.join(new, old["recall_number"].eqNullSafe(new["recall_number"]), "left_anti").unionByName(new)

        state.update(ends.withColumn("epoch", F.lit(epoch)), replace)

    stream = file_stream(spark, landing, UPDATES_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint))


def read_changes(spark: SparkSession, out: str) -> DataFrame:
    """The feed so far (empty before the first change)."""
    try:
        return spark.read.schema(FEED_SCHEMA).parquet(os.path.join(out, "feed")).drop("epoch")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], FEED_SCHEMA)
        raise
