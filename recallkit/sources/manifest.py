"""List stored files with their sizes."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MANIFEST_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("length", T.LongType(), False),
])


def scan_file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root`` at any depth with its size in bytes.

    Names starting with ``_`` or ``.`` are left out.  Only file metadata is
    read: the content column is pruned from the scan.  A missing root is an
    empty manifest.
    """
    try:
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                 .load(root))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], MANIFEST_SCHEMA)
        raise
    return files.select("path", "length")
