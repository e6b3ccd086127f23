"""A key of its own for every document, whatever its id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallkit.session import checkpointed


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``, a number that orders documents by doc_id and is never null.

    Ids that are all there and differ are the keys themselves.  Otherwise rows
    with an id are numbered by id and text, so only rows that repeat both share
    a key.  Each row without an id has its own key, after all others.
    """
    number = F.col("doc_id").cast("long")
    ids = docs.select(number.alias("id"))
    if ids.groupBy("id").count().where("id is null or count > 1").isEmpty():
        return docs.withColumn("_row", number)
    # The numbers of rows without an id depend on how the rows are read, so they are stored.
    stored = checkpointed(docs.withColumns({
        "_id": number, "_text": F.xxhash64("text"), "_place": F.monotonically_increasing_id()}))
    keys = checkpointed(stored.where("_id is not null").select("_id", "_text").distinct().orderBy(
        "_id", "_text").withColumn("_key", F.monotonically_increasing_id()))
    return stored.join(keys, ["_id", "_text"], "left").withColumn(
        "_row", F.coalesce("_key", F.col("_place") + F.lit(1 << 62))).drop("_id", "_text", "_place", "_key")
