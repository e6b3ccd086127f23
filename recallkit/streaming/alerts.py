"""One alert per recall the first time it lands classified as high risk."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallkit.schema import HIGH_RISK_CLASS
from recallkit.streaming.common import landed_stream, run_available
from recallkit.session import checkpointed

ALERT_SCHEMA = "recall_number string, first_landed_at timestamp, recalling_firm string, batch_name string"


def first_high_risk_rows(rows: DataFrame) -> DataFrame:
    """Per recall, its earliest high-risk row (ties: least firm, then batch; NULL first)."""
    first = F.min(F.struct("landed_at", "recalling_firm", "batch_name"))
    return rows.where(F.col("classification") == HIGH_RISK_CLASS).groupBy("recall_number").agg(
        first.alias("f")).select(
        "recall_number", F.col("f.landed_at").alias("first_landed_at"),
        F.col("f.recalling_firm").alias("recalling_firm"), F.col("f.batch_name").alias("batch_name"))


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The alerts written so far (empty before the first alert)."""
    try:
        return spark.read.schema(ALERT_SCHEMA).parquet(out)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], ALERT_SCHEMA)
        raise


def stream_high_risk_alerts(spark: SparkSession, landing: str, out: str, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> None:
    """Append first-time high-risk alerts to ``out``, then stop.

    The alert table itself is the state of recalls already alerted.  Each
    micro-batch is reduced (map-side) to one candidate per recall, and only
    candidates absent from the alert table are appended.  Rows arrive in
    landing order, so a recall's first candidate is its earliest high-risk
    row; repeats, later versions and a replayed micro-batch after a failure
    all find the recall already alerted and add nothing.
    """
    stream = landed_stream(spark, landing, max_files_per_trigger=max_files_per_trigger).select(
        "recall_number", "classification", "landed_at", "recalling_firm", "batch_name")

    def apply(batch: DataFrame, epoch_id: int) -> None:
        candidates = first_high_risk_rows(batch)
        seen = read_alerts(spark, out).select("recall_number")
        # Written to the checkpoint folder first: the anti-join reads ``out``,
        # which the append below adds to.
        fresh = checkpointed(candidates.join(seen, "recall_number", "left_anti"))
        fresh.write.mode("append").parquet(out)

    run_available(stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint))
