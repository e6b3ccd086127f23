"""Monthly ingest, backfill and the publishing of files, with service answers made up here."""

from __future__ import annotations

import datetime
import json
import os

import pytest
from pyspark.sql import functions as F

from recallkit.jobs import service
from recallkit.plans.ingest import ingest_month, land_months

AS_OF = datetime.date(2024, 2, 10)
FILE = "recalls_2024_01.json"
PAGES = "skip int, http_status int, body string"


def page(first, n):
    return json.dumps({"results": [{"recall_number": f"F-{i:07d}-2024", "city": "A\n\"é\""} for i in range(first, first + n)]})


def answers(n):
    """Answers for a month of ``n`` records."""
    pages = [(at, 200, page(at, min(100, n - at))) for at in range(0, n, 100)]
    return pages if n % 100 else [*pages, (n, 404, '{"error": {}}')]


def run(spark, scratch, pages):
    row = ingest_month(spark, AS_OF, lambda first, last: spark.createDataFrame(pages, PAGES),
                       f"{scratch}/published", f"{scratch}/staging-{len(os.listdir(scratch))}").first()
    return row["pages"], row["fetched"], row["stored"], row["decision"]


def test_empty_month_publishes_nothing(spark, scratch):
    assert run(spark, scratch, answers(0)) == (1, 0, 0, "empty")
    assert not os.path.exists(f"{scratch}/published")


def test_every_page_counts_whatever_comes_before_it(spark, scratch):
    assert run(spark, scratch, [(0, 200, page(0, 3)), (100, 200, page(100, 2)), (200, 404, None)]) == (3, 5, 0, "new")


def month_pages(spark, months):
    rows = [(endpoint, datetime.date(2024, month, 1), *p) for (endpoint, month), pages in months.items() for p in pages]
    return spark.createDataFrame(rows, f"endpoint string, month date, {PAGES}")


def stored(root):
    found = {}
    for folder, _, names in os.walk(root):
        for name in names:
            if not name.startswith("."):
                with open(os.path.join(folder, name), "rb") as file:
                    found[os.path.relpath(os.path.join(folder, name), root)] = file.read()
    return found


def test_failed_months_keep_their_file_and_stop_no_other(spark, scratch):
    food, drug = ("food/enforcement", 1), ("drug/enforcement", 1)
    months = {food: answers(120), drug: answers(30), ("food/enforcement", 2): answers(0),
              ("food/enforcement", 3): [(0, 200, page(0, 100)), (100, 500, None)],
              ("food/enforcement", 4): [(0, 200, "[]")]}
    land = lambda months, n: {(r.endpoint, r.month.month): (r.pages, r.outcome, r.records) for r in land_months(
        spark, month_pages(spark, months), f"{scratch}/store", f"{scratch}/staging-{n}").collect()}
    assert land(months, 1) == {
        food: (2, "landed", 120), drug: (1, "landed", 30), ("food/enforcement", 2): (1, "empty", 0),
        ("food/enforcement", 3): (2, "failed", 0), ("food/enforcement", 4): (1, "failed", 0)}
    first = stored(f"{scratch}/store")
    assert set(first) == {"food/enforcement/" + FILE, "drug/enforcement/" + FILE}
    assert [len(json.loads(line)) for line in first["food/enforcement/" + FILE].splitlines()] == [100, 20]
    land(months, 2)
    assert stored(f"{scratch}/store") == first
    assert land({food: [(0, 429, None)], drug: answers(31)}, 3)[food] == (1, "failed", 0)
    again = stored(f"{scratch}/store")
    assert again["food/enforcement/" + FILE] == first["food/enforcement/" + FILE]
    assert len(json.loads(again["drug/enforcement/" + FILE])) == 31
