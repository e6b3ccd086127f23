"""Unwrap stored service answers into record rows as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recallkit.operators.service import unwrap_results
from recallkit.streaming.common import responses_stream, run_available

UNWRAPPED_COLUMNS = ("request_id", "position", "recall_number", "report_date", "classification")


def stream_unwrap_responses(spark: SparkSession, source: str, out: str, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> None:
    """Append each newly stored answer's records to ``out`` exactly once, then stop.

    Unwrapping is stateless; the file sink and the checkpoint together commit
    each micro-batch once, so restarts add nothing twice.  Unreadable bodies
    yield no rows and never fail the stream.
    """
    stream = responses_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    rows = unwrap_results(stream).select(*UNWRAPPED_COLUMNS)
    run_available(rows.writeStream.format("parquet").option("path", out)
                  .option("checkpointLocation", checkpoint).outputMode("append"))


def read_unwrapped(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out)
