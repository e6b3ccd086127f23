"""Related tables of firms, places and recalls that repeated loads keep up to date.

``firms`` and ``places`` have an identifier made from the name itself, so a
name keeps it in every load and loads need no common counter.  ``recalls``
holds each recall's latest version and refers to its firm; ``recall_places``
holds one row for each place that a recall names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallkit.functions import compact_date, location_pieces
from recallkit.operators.reports import firm_key
from recallkit.operators.versions import latest_rows
from recallkit.sinks.keyed_table import KeyedTable

TABLES = {  # name: key and columns
    "firms": ("firm_id", "firm_id string, firm_key string"),
    "places": ("place_id", "place_id string, place string"),
    "recalls": ("recall_number", "recall_number string, firm_id string, classification string, recall_initiation_date date, "
                                 "termination_date date, places array<string>, landed_at timestamp"),
    "recall_places": ("recall_number", "recall_number string, place_id string"),
}

SOURCE_FIELDS = ("distribution_pattern", "recalling_firm", "classification", "recall_initiation_date", "termination_date")


def warehouse_rows(records: DataFrame) -> DataFrame:
    """Landed records as rows of ``recalls``, with the keys of their firms.

    Places are the comma-separated pieces of the distribution pattern, trimmed
    and upper-cased, each once; empty pieces name none.
    """
    pieces = F.transform(location_pieces("distribution_pattern"), lambda piece: F.upper(piece))
    places = F.sort_array(F.array_distinct(F.filter(pieces, lambda piece: piece != "")))
    return records.select(
        "recall_number", firm_key().alias("firm_key"), "classification",
        compact_date("recall_initiation_date").alias("recall_initiation_date"),
        compact_date("termination_date").alias("termination_date"),
        F.coalesce(places, F.array().cast("array<string>")).alias("places"), "landed_at",
    ).withColumn("firm_id", F.md5("firm_key"))


class Warehouse:
    """The four stored tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16):
        self._spark = spark
        self._tables = {name: KeyedTable(spark, os.path.join(root, name), key, buckets) for name, (key, _) in TABLES.items()}

    def load(self, records: DataFrame) -> None:
        """Add the firms, places and recalls of landed ``records``; a recall changes if its version is not older.

        Names are stored before the recalls that refer to them.  Loading the
        same records again changes nothing, so a load that failed is repeated.
        """
        rows = warehouse_rows(records)
        latest = warehouse_rows(latest_rows(records, columns=SOURCE_FIELDS)).drop("firm_key")
        both = lambda stored, new: new if stored is None else stored.unionByName(new)
        add_names = lambda stored, new: both(stored, new).distinct()
        place = rows.select(F.explode("places").alias("place")).distinct()
        self._tables["firms"].update(rows.where("firm_id is not null").select("firm_id", "firm_key").distinct(), add_names)
        self._tables["places"].update(place.select(F.md5("place").alias("place_id"), "place"), add_names)
        self._tables["recalls"].update(latest, lambda stored, new: latest_rows(both(stored, new)))

        def replace_places(stored: DataFrame | None, new: DataFrame) -> DataFrame:
            # A recall without places keeps a row without one, so that the row replaces its earlier places.
            named = new.select("recall_number", F.explode_outer("places").alias("place")).select(
                "recall_number", F.md5("place").alias("place_id"))
            if stored is None:
                return named
            same = stored["recall_number"].eqNullSafe(new["recall_number"])
            return stored.join(new, same, "left_anti").unionByName(named)

        recalls, keys = self.table("recalls").alias("r"), latest.select("recall_number").alias("k")
        loaded = recalls.join(keys, F.expr("r.recall_number <=> k.recall_number"), "left_semi")
        self._tables["recall_places"].update(loaded.select("recall_number", "places"), replace_places)

    def table(self, name: str) -> DataFrame:
        """A stored table; without rows before the first load."""
        columns = TABLES[name][1]
        stored = self._tables[name].read()
        if stored is None:
            stored = self._spark.createDataFrame([], columns)
        return stored.where("place_id is not null") if name == "recall_places" else stored

    def recalls_by_place(self) -> DataFrame:
        """All tables joined: one row for each recall and place, and one without a place for a recall that names none."""
        named = self.table("recall_places").join(self.table("places"), "place_id").select(
            F.col("recall_number").alias("_recall"), "place")
        recalls = self.table("recalls").join(self.table("firms"), "firm_id", "left")
        return recalls.join(named, F.col("recall_number").eqNullSafe(F.col("_recall")), "left").select(
            "recall_number", "firm_key", "place", "classification", "recall_initiation_date", "termination_date")
