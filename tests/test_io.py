"""Readers and writers: lossless round trips, failures on bad input, partial rewrites."""

from __future__ import annotations

import datetime
import json
import os

import pytest
from pyspark.sql import functions as F

from recallkit.operators.paging import page_progress, rank_within_groups
from recallkit.operators.publishing import compare_manifests, staged_file_decisions
from recallkit.operators.sets import merge_batches
from recallkit.sinks.monthly import read_monthly, write_monthly
from recallkit.sources.manifest import scan_file_manifest

D = datetime.date


def _records(spark, n, batch="recalls_2024_01.json"):
    rows = [(batch, datetime.datetime(2024, 2, 1), f"F-{i:07d}-2024", None if i % 7 == 0 else f"d{i},\"x\"")
            for i in range(n)]
    return spark.createDataFrame(
        rows, "batch_name string, landed_at timestamp, recall_number string, product_description string")


def test_monthly_rewrite_leaves_other_months(spark, scratch):
    df = spark.createDataFrame(
        [(D(2024, 1, 5), "Ongoing"), (D(2024, 2, 5), "Ongoing"), (D(2024, 3, 5), "Ongoing"), (None, "x")],
        "report_date date, status string")
    write_monthly(df, scratch)
    write_monthly(spark.createDataFrame([(D(2024, 2, 9), "Terminated")], "report_date date, status string"),
                  scratch)
    rows = sorted((r.report_year, r.report_month, r.status)
                  for r in read_monthly(spark, scratch).collect() if r.report_year is not None)
    assert rows == [(2024, 1, "Ongoing"), (2024, 2, "Terminated"), (2024, 3, "Ongoing")]
    assert read_monthly(spark, scratch).where(F.col("report_year").isNull()).count() == 1


def test_publish_decisions(spark):
    staged = spark.createDataFrame([("m1", 100), ("m2", 100), ("m3", 100), ("m4", 100), ("m5", 0)],
                                   "month string, length long")
    published = spark.createDataFrame([("m2", 99), ("m3", 100), ("m4", 101)], "month string, length long")
    got = {r.month: r.decision for r in compare_manifests(staged, published, ["month"]).collect()}
    assert got == {"m1": "new", "m2": "grown", "m3": "skip", "m4": "skip", "m5": "skip"}


def test_listing_matches_exact_published_name(spark):
    t = datetime.datetime(2024, 1, 1)
    listing = spark.createDataFrame([
        (1, "staged", "f", "recalls_2024_01.json", 10, t),
        (2, "published", "f", "f/archive/recalls_2024_01.json", 5, t),
        (3, "published", "f", "f/recalls_2024_01.json.tmp", 5, t),
        (4, "staged", "f", "recalls_2024_02.json", 10, t),
        (5, "published", "f", "f/recalls_2024_02.json", 10, t),
        (5, "published", "f", "f/recalls_2024_02.json", 10, t),
    ], "file_id long, store string, folder string, path string, length long, modified_at timestamp")
    got = {r.path: (r.published_length, r.decision) for r in staged_file_decisions(listing).collect()}
    assert got == {"recalls_2024_01.json": (None, "new"), "recalls_2024_02.json": (10, "skip")}


def test_manifest_of_missing_root_is_empty(spark, scratch):
    assert scan_file_manifest(spark, os.path.join(scratch, "nothing")).count() == 0


def test_merge_fills_missing_columns(spark):
    a = spark.createDataFrame([("x", "1")], "recall_number string, code_info string")
    b = spark.createDataFrame([("x", "q"), ("y", "r")], "recall_number string, product_quantity string")
    rows = merge_batches(a, b).collect()
    assert len(rows) == 3
    got = sorted(((r.recall_number, r.code_info, r.product_quantity) for r in rows), key=repr)
    assert got == sorted([("x", None, "q"), ("x", "1", None), ("y", None, "r")], key=repr)


def test_page_progress_for_250_records(spark):
    rows = page_progress(_records(spark, 250)).orderBy("page").collect()
    assert [(r.records, r.start_offset, r.running_total, r.short_page) for r in rows] == [
        (100, 0, 100, False), (100, 100, 200, False), (50, 200, 250, True)]


def test_rank_within_groups_matches_row_number(spark):
    rows = [(f"g{i % 3}", f"k{(i * 7919) % 1000:04d}") for i in range(600)]
    df = spark.createDataFrame(rows, "g string, k string")
    ranked = rank_within_groups(df, ["g"], ["k"], num_partitions=5).collect()
    by_group = {}
    for r in ranked:
        by_group.setdefault(r.g, []).append((r.rank, r.k))
    for items in by_group.values():
        items.sort()
        assert [rank for rank, _ in items] == list(range(len(items)))
        assert [k for _, k in items] == sorted(k for _, k in items)


def test_publish_copies_only_new_and_grown_months(spark, scratch):
    from recallkit.plans.publishing import publish_if_larger

    staged, published = os.path.join(scratch, "staged"), os.path.join(scratch, "published")
    for root, sizes in ((staged, {"m1.json": 3, "m2.json": 5, "m3.json": 2}),
                        (published, {"m2.json": 4, "m3.json": 2})):
        os.makedirs(root)
        for name, lines in sizes.items():
            with open(os.path.join(root, name), "w") as f:
                f.write("".join(f'[{{"n": {i}}}]\n' for i in range(lines)))
    got = {r.path: r.decision for r in publish_if_larger(spark, staged, published).collect()}
    assert got == {"m1.json": "new", "m2.json": "grown", "m3.json": "skip"}
    assert spark.read.text(os.path.join(published, "m1.json")).count() == 3
    assert spark.read.text(os.path.join(published, "m2.json")).count() == 5
    again = {r.path: r.decision for r in publish_if_larger(spark, staged, published).collect()}
    assert again["m3.json"] == "skip"


def test_publish_into_missing_store(spark, scratch):
    from recallkit.plans.publishing import publish_if_larger

    staged = os.path.join(scratch, "staged")
    os.makedirs(staged)
    with open(os.path.join(staged, "m1.json"), "w") as f:
        f.write("[]\n")
    got = {r.path: r.decision for r in publish_if_larger(spark, staged, os.path.join(scratch, "none")).collect()}
    assert got == {"m1.json": "new"}


def test_publish_by_record_count(spark, scratch):
    from recallkit.plans.publishing import publish_if_larger

    staged, published = os.path.join(scratch, "staged"), os.path.join(scratch, "published")
    os.makedirs(staged)
    os.makedirs(published)
    with open(os.path.join(staged, "m1.json"), "w") as f:
        f.write('[{"n": 1}, {"n": 2}]\n[{"n": 3}]\n')
    with open(os.path.join(published, "m1.json"), "w") as f:
        f.write('[{"n": 1, "padding": "a much longer published line"}, {"n": 2}]\n')
    got = {r.path: r.decision for r in publish_if_larger(spark, staged, published, measure="rows").collect()}
    assert got == {"m1.json": "grown"}
    assert spark.read.text(os.path.join(published, "m1.json")).count() == 2


def test_pages_follow_the_whole_order(spark):
    from recallkit.operators.paging import page_slice

    df = spark.createDataFrame([(f"k{(i * 37) % 500:03d}", i % 3) for i in range(500)], "k string, v int")
    page = page_slice(df, ["k", "v"], skip=120, limit=50).collect()

    def by_position(rows):
        return [(r.position, r.k, r.v) for r in sorted(rows, key=lambda r: r.position)]

    expected = sorted((r.k, r.v) for r in df.collect())[120:170]
    assert by_position(page) == [(i, *row) for i, row in enumerate(expected, 121)]
    assert page_slice(df, ["k"], skip=490, limit=50).count() == 10


def test_ranks_hold_on_many_rows_with_other_columns(spark, scratch):
    """Columns outside the sort key must not change how rows are dealt."""
    path = os.path.join(scratch, "rows")
    spark.range(500_000).selectExpr(
        "id % 3 AS g", "(id * 7919) % 500000 AS k", "repeat(string(id), 3) AS other").repartition(6).write.parquet(path)
    ranked = rank_within_groups(spark.read.parquet(path), ["g"], ["k"], num_partitions=7)
    ranked.createOrReplaceTempView("ranked_rows")
    wrong = spark.sql("""SELECT count(*) FROM (SELECT rank, other, row_number() OVER (PARTITION BY g ORDER BY k) - 1
                         AS r FROM ranked_rows) WHERE rank <> r""").first()[0]
    assert wrong == 0


def test_bodies_with_junk_yield_none_and_bad_elements_stay_rows(spark):
    from recallkit.operators.service import unwrap_results

    # Bodies made up for the test.
    bodies = ['{"results":[{"city":"a"},5]}', '{"results":[{"city":"b"}]} junk', '{"results":[{"city":"c"}]}]']
    df = spark.createDataFrame(list(enumerate(bodies)), "request_id int, body string")
    rows = unwrap_results(df).orderBy("position").collect()
    assert [(r.request_id, r.position, r.city) for r in rows] == [(0, 0, "a"), (0, 1, None)]


def test_integer_text_with_a_line_end_is_none(spark):
    from recallkit.functions import int32_text

    df = spark.createDataFrame([("42\n",), (" 42 ",)], "t string")
    assert [r[0] for r in df.select(int32_text("t")).collect()] == [None, 42]


def test_listing_decisions_copy_new_and_grown_files(spark, scratch):
    from recallkit.jobs.service import publish_staged_files

    t = datetime.datetime(2024, 1, 1)
    tables, staged, published = (os.path.join(scratch, p) for p in ("tables", "staged", "published"))
    spark.createDataFrame([
        (1, "staged", "f", "recalls_2024_01.json", 10, t),
        (2, "staged", "f", "recalls_2024_02.json", 10, t),
        (3, "published", "f", "f/recalls_2024_02.json", 10, t),
        (4, "staged", "f", "recalls_2024_03.json", 12, t),
        (5, "published", "f", "f/recalls_2024_03.json", 11, t),
    ], "file_id long, store string, folder string, path string, length long, modified_at timestamp"
    ).write.parquet(os.path.join(tables, "file_listing.parquet"))
    os.makedirs(os.path.join(staged, "f"))
    for name in ("recalls_2024_01.json", "recalls_2024_02.json", "recalls_2024_03.json"):
        with open(os.path.join(staged, "f", name), "w") as f:
            f.write('[{"recall_number": "x"}]\n')
    got = {r.path: r.decision for r in publish_staged_files(spark, tables, staged, published).collect()}
    assert got == {"recalls_2024_01.json": "new", "recalls_2024_02.json": "skip",
                   "recalls_2024_03.json": "grown"}
    files = {n: open(os.path.join(published, "f", n), "rb").read() for n in os.listdir(os.path.join(published, "f")) if n[0] != "."}
    assert files == {f"recalls_2024_0{n}.json": b'[{"recall_number": "x"}]\n' for n in (1, 3)}


def test_pages_equal_those_of_a_full_sort(spark):
    """Also with null keys and a value that a third of the rows share."""
    from recallkit.operators.paging import page_slice

    rows = [(None if i % 17 == 0 else "hot" if i % 3 == 0 else f"k{i * 7919 % 900:03d}", i * 31 % 1500, "x") for i in range(1500)]
    df = spark.createDataFrame(rows, "k string, v int, extra string").repartition(6)
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1]))
    for skip, limit in ((0, 10), (60, 50), (85, 10), (88, 1), (300, 700), (1495, 100), (0, 2000), (1500, 5)):
        got = sorted((r.position, r.k, r.v) for r in page_slice(df, ["k", "v"], skip, limit).collect())
        assert got == [(skip + 1 + n, k, v) for n, (k, v, _) in enumerate(order[skip:skip + limit])], skip
    assert page_slice(df.limit(0), ["k"], 0, 5).count() == 0
