"""Stream sources shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from recallkit.schema import LANDED_SCHEMA, RESPONSES_SCHEMA


def file_stream(spark: SparkSession, path: str, schema: T.StructType, format: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of ``path`` with a declared schema (no inference at start-up)."""
    reader = spark.readStream.format(format).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def landed_stream(spark: SparkSession, landing: str, **kwargs) -> DataFrame:
    """Landed recall records arriving as files below ``landing``."""
    return file_stream(spark, landing, LANDED_SCHEMA, **kwargs)


def responses_stream(spark: SparkSession, source: str, **kwargs) -> DataFrame:
    """Stored service answers arriving as files below ``source``."""
    return file_stream(spark, source, RESPONSES_SCHEMA, **kwargs)


# Keeps state on the executors' disks, so that it may outgrow their memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_available(writer) -> None:
    """Start a configured stream writer, process all available input, and stop.

    A checkpoint keeps the state store that it was started with.
    """
    conf, name = SparkSession.active().conf, "spark.sql.streaming.stateStore.providerClass"
    previous = conf.get(name, None)
    conf.set(name, STATE_STORE)
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        conf.unset(name) if previous is None else conf.set(name, previous)
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
