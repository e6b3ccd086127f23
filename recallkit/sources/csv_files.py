"""Reload CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recallkit.sinks.csv_files import like_marker


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             null_value: str = "") -> DataFrame:
    """Read a headered CSV export; values may span lines inside quotes.

    With a schema the columns are typed as declared; without one, types are
    inferred (an extra pass over the data).
    """
    reader = (spark.read.option("header", "true").option("multiLine", "true")
              .option("escape", '"').option("nullValue", null_value)
              .option("ignoreLeadingWhiteSpace", "false")
              .option("ignoreTrailingWhiteSpace", "false"))
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    else:
        reader = reader.option("inferSchema", "true")
    read = reader.csv(path)
    if null_value:
        text = [f.name for f in read.schema.fields if isinstance(f.dataType, T.StringType)]
        read = read.withColumns({c: F.when(like_marker(F.col(c), null_value), F.substring(c, 2, 2**31 - 1)).otherwise(
            F.col(c)) for c in text})
    return read
