"""A stored table of rows by key that batches update in place."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallkit.session import checkpointed


class KeyedTable:
    """Rows of a key stand in one of ``buckets`` folders, by a hash of the key.

    An update reads and writes only the buckets that hold keys of its batch.
    Choose ``buckets`` so that each fits one task; a table that exists keeps its
    own number.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, buckets: int = 16):
        self._spark, self._path, self._key = spark, path, key
        first = self._stored()
        first = first.select("_buckets").first() if first is not None else None
        self.buckets = first["_buckets"] if first else buckets

    def _stored(self) -> DataFrame | None:
        try:
            return self._spark.read.parquet(self._path)
        except AnalysisException as err:
            if not any(sign in str(err) for sign in ("PATH_NOT_FOUND", "Path does not exist", "UNABLE_TO_INFER_SCHEMA")):
                raise
            return None

    def read(self) -> DataFrame | None:
        """The table's rows, or None before the first update."""
        stored = self._stored()
        return None if stored is None else stored.drop("_buckets", "_bucket")

    def update(self, batch: DataFrame, merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> None:
        """Replace the rows of the buckets that ``batch`` touches by ``merge(stored rows, batch)``."""
        bucket = F.pmod(F.xxhash64(self._key), F.lit(self.buckets)).cast("int")
        touched = [row[0] for row in batch.select(bucket).distinct().collect()]
        stored = self._stored()
        if stored is not None:
            stored = stored.where(F.col("_bucket").isin(touched)).drop("_buckets", "_bucket")
        # The result reads the folders that it replaces, so it is stored elsewhere first.
        merged = checkpointed(merge(stored, batch).withColumns({"_buckets": F.lit(self.buckets), "_bucket": bucket}))
        merged.repartition("_bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "_buckets", "_bucket").parquet(self._path)


def in_order(rows: DataFrame, column: str, parts: int) -> list[DataFrame]:
    """``rows`` cut into at most ``parts`` consecutive ranges of a timestamp; equal values stay together."""
    at = F.unix_micros(column)
    shares = [n / parts for n in range(1, parts)]
    bounds = sorted(set(rows.agg(F.percentile_approx(at, shares)).first()[0] or [])) if shares else []
    ranges = zip([None, *bounds], [*bounds, None])
    return [rows.where((F.lit(True) if low is None else at > low) & (F.lit(True) if high is None else at <= high))
            for low, high in ranges]
