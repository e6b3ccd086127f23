"""What was known about a recall at any time, from the versions that exports bring.

A recall has at most one version for each export, so windows over the versions
of one recall stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recallkit.functions import compact_date

STATE = ("status", "classification", "termination_date")


def export_versions(updates: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """One row for each recall and landing time: the version with the greatest id, copies counted once."""
    best = F.max(F.struct("version_id", *columns)).alias("_version")
    return updates.groupBy("recall_number", "landed_at").agg(best).select("recall_number", "landed_at", "_version.*")


def merge_periods(stored: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Validity periods of every recall in ``stored`` or ``updates``.

    A period is a longest run of versions with the same status, classification
    and termination date; ``valid_to`` is null for a recall's last.  ``last_seen``
    is when the period's latest version landed.  Exports are to be applied in
    the order in which they landed: a version that is not newer than what is
    stored for its recall has been applied before and changes nothing.
    """
    new = export_versions(updates, STATE).select(
        "recall_number", F.col("landed_at").alias("valid_from"), F.col("landed_at").alias("last_seen"),
        "status", "classification", compact_date("termination_date").alias("termination_date"),
        F.lit(1).alias("versions"), F.lit(False).alias("_stored"))
    spans = new if stored is None else new.unionByName(stored.drop("valid_to").withColumn("_stored", F.lit(True)))
    recall = Window.partitionBy("recall_number")
    by_time = recall.orderBy("valid_from")
    known = F.max(F.when(F.col("_stored"), F.col("last_seen"))).over(recall)
    spans = spans.withColumn("_known", known).where(
        F.col("_stored") | F.col("_known").isNull() | (F.col("valid_from") > F.col("_known")))
    state = F.struct(*STATE)
    begins = F.lag(F.lit(1)).over(by_time).isNull() | ~state.eqNullSafe(F.lag(state).over(by_time))
    runs = spans.withColumn("_begins", begins.cast("int")).withColumn("_run", F.sum("_begins").over(by_time))
    periods = runs.groupBy("recall_number", "_run").agg(
        F.min("valid_from").alias("valid_from"), F.max("last_seen").alias("last_seen"),
        *(F.first(name).alias(name) for name in STATE), F.sum("versions").cast("int").alias("versions"))
    return periods.withColumn("valid_to", F.lead("valid_from").over(by_time)).select(
        "recall_number", "valid_from", "valid_to", *STATE, "versions", "last_seen")


def as_of(periods: DataFrame, moment) -> DataFrame:
    """The state of every recall that was known at ``moment``."""
    at = F.lit(moment)
    return periods.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def reopenings(updates: DataFrame) -> DataFrame:
    """Versions that set a terminated recall back to Ongoing, with the version that had terminated it.

    Versions with any other status in between are passed over, and an Ongoing
    version that follows an Ongoing one is no reopening.
    """
    before = Window.partitionBy("recall_number").orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
    relevant = F.when(F.col("status").isin("Ongoing", "Terminated"), F.struct("status", "version_id", "landed_at"))
    versions = export_versions(updates, ("status",)).withColumn("_last", F.last(relevant, ignorenulls=True).over(before))
    return versions.where("status = 'Ongoing' and _last.status = 'Terminated'").select(
        "recall_number", F.col("_last.version_id").alias("terminated_version"),
        F.col("_last.landed_at").alias("terminated_at"), F.col("version_id").alias("reopened_version"),
        F.col("landed_at").alias("reopened_at"))
