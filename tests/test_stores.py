"""The warehouse and the search index over few rows made up here, loaded in several steps."""

from __future__ import annotations

import datetime
import math

from pyspark.sql import functions as F

from recallkit.plans.search_index import SearchIndex
from recallkit.plans.warehouse import Warehouse

SCHEMA = ("recall_number string, landed_at timestamp, recalling_firm string, distribution_pattern string, "
          "classification string, recall_initiation_date string, termination_date string, "
          "product_description string, reason_for_recall string")


def landed(spark, rows):
    """Records from (recall, day landed, firm, distribution, product, reason)."""
    at = lambda day: datetime.datetime(2024, 1, day, tzinfo=datetime.timezone.utc)
    return spark.createDataFrame([(r, at(day), firm, where, "Class I", "20240101", "20240230", product, reason)
                                  for r, day, firm, where, product, reason in rows], SCHEMA)


FIRST = [("A", 1, " Acme  Foods ", "CA, ny,,ca", "Milk milk", None), ("B", 1, "ACME FOODS", "TX", "Crème 2% brûlée", "Milk"),
         ("C", 1, None, None, None, None)]
LATER = [("B", 2, "Other", " , ", "Cheese", "plastic"), ("D", 2, "acme foods", "NY", "cheese milk-milk", ""),
         ("A", 1, " Acme  Foods ", "CA, ny,,ca", "Milk milk", None)]


def contents(table):
    return sorted((tuple(row) for row in table.collect()), key=repr)


def test_warehouse_follows_later_loads(spark, scratch):
    warehouse = Warehouse(spark, scratch, buckets=3)
    assert warehouse.recalls_by_place().count() == 0
    joined = lambda: {(r.recall_number, r.firm_key, r.place) for r in warehouse.recalls_by_place().collect()}
    warehouse.load(landed(spark, FIRST))
    assert joined() == {("A", "acme foods", "CA"), ("A", "acme foods", "NY"), ("B", "acme foods", "TX"), ("C", None, None)}
    known = {name: set(contents(warehouse.table(name))) for name in ("firms", "places")}
    warehouse.load(landed(spark, LATER))
    expected = {("A", "acme foods", "CA"), ("A", "acme foods", "NY"), ("B", "other", None), ("C", None, None),
                ("D", "acme foods", "NY")}
    assert joined() == expected
    stored = {name: contents(warehouse.table(name)) for name in ("firms", "places", "recalls", "recall_places")}
    assert all(rows <= set(stored[name]) for name, rows in known.items())
    assert [len(stored[name]) for name in stored] == [2, 3, 4, 3]
    for again in (LATER, FIRST):
        warehouse.load(landed(spark, again))
        assert {name: contents(warehouse.table(name)) for name in stored} == stored
    row = warehouse.recalls_by_place().where("recall_number = 'D'").first()
    assert (row.recall_initiation_date, row.termination_date) == (datetime.date(2024, 1, 1), None)


def plain_score(query, texts):
    mean = sum(map(len, texts.values())) / len(texts)
    held = {t: sum(t in words for words in texts.values()) for t in set(query)}
    weight = lambda t: math.log(1 + (len(texts) - held[t] + 0.5) / (held[t] + 0.5))
    score = lambda words: sum(weight(t) * 2.2 * words.count(t) / (words.count(t) + 1.2 * (0.25 + 0.75 * len(words) / mean))
                              for t in set(query))
    return sorted(((-round(score(words), 6), r) for r, words in texts.items() if set(query) & set(words)))


def test_search_follows_later_additions(spark, scratch):
    index = SearchIndex(spark, scratch, buckets=4)
    assert index.search(["milk"]).count() == 0
    found = lambda query, **k: [(-r.score, r.recall_number) for r in index.search([query], **k).orderBy("rank").collect()]
    texts = {"A": "milk milk acme foods".split(), "B": "crème 2 brûlée milk acme foods".split(), "C": []}
    index.add(landed(spark, FIRST))
    assert found("MILK, crème!") == plain_score(["milk", "crème"], texts)
    texts |= {"B": "cheese plastic other".split(), "D": "cheese milk milk acme foods".split()}
    for rows in (LATER, LATER, FIRST):  # the last two are indexed already
        index.add(landed(spark, rows))
        assert found("milk cheese milk") == plain_score(["milk", "cheese"], texts)
    assert found("milk cheese", k=1) == plain_score(["milk", "cheese"], texts)[:1]
    assert found("crème") == found("--") == []
    files = spark.read.parquet(f"{scratch}/postings")
    assert files.groupBy("recall_number", "landed_at", "term").count().where(F.col("count") > 1).count() == 0
