"""A stored full-text index of recalls, ranked by BM25.

Postings stand in folders by a hash of their term, so a search reads only the
folders of its own terms.  New versions of a recall are appended; the table of
texts says which version is current, and a search passes over the others.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recallkit.operators.versions import latest_rows
from recallkit.session import checkpointed
from recallkit.sinks.keyed_table import KeyedTable

TEXT_FIELDS = ("product_description", "reason_for_recall", "recalling_firm")
# How soon more occurrences of a term stop to count, and how much long texts are held back.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def search_terms(text: Column) -> Column:
    """Runs of letters and digits of ``text``, lower-cased, in order."""
    return F.transform(F.regexp_extract_all(text, F.lit("[\\p{L}\\p{Nd}]+"), F.lit(0)), lambda term: F.lower(term))


class SearchIndex:
    """The index stored below ``root``; an index that exists keeps its own number of ``buckets``."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self._spark = spark
        self._texts = KeyedTable(spark, os.path.join(root, "texts"), "recall_number", buckets)
        self._postings = os.path.join(root, "postings")

    def _bucket(self, term: str) -> Column:
        return F.pmod(F.xxhash64(term), F.lit(self._texts.buckets)).cast("int")

    def add(self, records: DataFrame) -> None:
        """Index the latest version of each recall in ``records``, unless one as new is indexed.

        Adding the same records again changes nothing.  Postings are stored
        before the texts that make them count, so an addition that failed is
        repeated without harm.
        """
        text = F.concat_ws(" ", *(F.coalesce(name, F.lit("")) for name in TEXT_FIELDS))
        latest = latest_rows(records.select("recall_number", "landed_at", *TEXT_FIELDS))
        new = latest.select("recall_number", "landed_at", search_terms(text).alias("terms"))
        stored = self._texts.read()
        if stored is not None:
            known = stored.select(F.col("recall_number").alias("_recall"), F.col("landed_at").alias("_landed"))
            new = new.join(known, F.col("recall_number").eqNullSafe(F.col("_recall"))
                           & (F.col("_landed") >= F.col("landed_at")), "left_anti")
        new = checkpointed(new)
        new.select("recall_number", "landed_at", F.explode("terms").alias("term")).groupBy(
            "recall_number", "landed_at", "term").agg(F.count(F.lit(1)).alias("occurrences")).withColumn(
            "_bucket", self._bucket("term")).repartition("_bucket", F.pmod(F.xxhash64("recall_number"), F.lit(8))).write.mode(
            "append").partitionBy("_bucket").parquet(self._postings)
        self._texts.update(new.select("recall_number", "landed_at", F.size("terms").alias("length")),
                           lambda old, rows: latest_rows(rows if old is None else old.unionByName(rows)))

    def search(self, queries: Sequence[str], k: int = 10) -> DataFrame:
        """The ``k`` best recalls for each query: query, rank, recall_number, score.

        A recall needs one of the query's terms; ties go to the smaller recall
        number.  A query without terms, or an empty index, finds nothing.
        """
        asked = self._spark.createDataFrame([(query,) for query in dict.fromkeys(queries)], "query string").select(
            "query", F.explode(F.array_distinct(search_terms(F.col("query")))).alias("term"))
        texts = self._texts.read()
        if texts is None:
            return self._spark.createDataFrame([], "query string, rank int, recall_number string, score double")
        folders = [row[0] for row in asked.select(self._bucket("term")).distinct().collect()]
        found = self._spark.read.parquet(self._postings).where(F.col("_bucket").isin(folders)).join(
            F.broadcast(asked.select("term").distinct()), "term").select(
            F.col("recall_number").alias("_recall"), F.col("landed_at").alias("_landed"), "term", "occurrences").distinct()
        live = found.join(texts, F.col("recall_number").eqNullSafe(F.col("_recall")) & (F.col("landed_at") == F.col("_landed")))
        holders = live.groupBy("term").agg(F.count(F.lit(1)).alias("holders"))
        size = texts.agg(F.count(F.lit(1)).alias("texts"), F.avg("length").alias("mean_length"))
        rarity = F.log(1 + (F.col("texts") - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
        # As many rows as the queries have terms.
        weights = asked.join(holders, "term").join(F.broadcast(size)).select("query", "term", "mean_length", rarity.alias("rarity"))
        held_back = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.col("mean_length"))
        part = F.col("rarity") * (SATURATION + 1) * F.col("occurrences") / (F.col("occurrences") + held_back)
        scored = live.join(F.broadcast(weights), "term").groupBy("query", "recall_number").agg(
            F.round(F.sum(part), 6).alias("score"))
        best = Window.partitionBy("query").orderBy(F.desc("score"), "recall_number")
        return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
            "query", "rank", "recall_number", "score")
