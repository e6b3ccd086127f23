"""Jobs that keep tables for other systems to query: the warehouse and the search index.

Each takes ``out``, the folder to store under; without it a fresh folder below
the session's checkpoint root is used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from recallkit.plans.search_index import SearchIndex
from recallkit.plans.warehouse import Warehouse
from recallkit.session import work_dir
from recallkit.sinks.keyed_table import in_order
from recallkit.sources.tables import recall_records

DEFAULT_SEARCHES = ("undeclared peanuts", "listeria ice cream", "hard plastic")


def load_warehouse(spark: SparkSession, tables_dir: str, out: str | None = None, loads: int = 2) -> DataFrame:
    """Load landed records, in landing order, into related tables of firms, places and recalls; the tables joined again."""
    warehouse = Warehouse(spark, out or work_dir(spark, "warehouse"))
    for batch in in_order(recall_records(spark, tables_dir), "landed_at", loads):
        warehouse.load(batch)
    return warehouse.recalls_by_place()


def search_recalls(spark: SparkSession, tables_dir: str, out: str | None = None,
                   queries: Sequence[str] = DEFAULT_SEARCHES, k: int = 10, additions: int = 2) -> DataFrame:
    """Index landed records, in landing order, and find the best recalls for each query in the stored index."""
    index = SearchIndex(spark, out or work_dir(spark, "search"))
    for batch in in_order(recall_records(spark, tables_dir), "landed_at", additions):
        index.add(batch)
    return index.search(queries, k)
