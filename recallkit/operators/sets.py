"""Bag union of record batches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def merge_batches(*dfs: DataFrame) -> DataFrame:
    """Concatenate batches by column name; repeats stay and missing columns are NULL."""
    if not dfs:
        raise ValueError("merge_batches needs at least one DataFrame")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
