"""Histories, look-ups and estimates over few rows made up here, with the expected rows written out."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F
from recallkit.operators import coverage, forecast, history, reports
from recallkit.sinks.keyed_table import KeyedTable, in_order


def day(n):
    return datetime.datetime(2024, 1, n, tzinfo=datetime.timezone.utc)


VERSIONS = [  # version_id, recall, day landed, status, classification, termination_date
    (1, "A", 1, "Ongoing", "Class I", None), (2, "A", 2, "Ongoing", "Class I", None), (2, "A", 2, "Ongoing", "Class I", None),
    (3, "A", 3, "Terminated", "Class I", "20240102"), (4, "A", 4, "Pending", "Class I", "20240102"),
    (5, "A", 5, None, "Class I", "20240102"), (6, "A", 6, "Ongoing", "Class I", "20240102"),
    (7, "A", 7, "Ongoing", "Class I", "20240102"), (8, "A", 8, "terminated", "Class I", "2024012"),
    (9, "A", 9, "Ongoing", "Class I", None), (11, "B", 3, "Terminated", None, None), (10, "B", 3, "Ongoing", None, None),
    (12, "B", 9, "Ongoing", None, "20240230"), (13, "b", 9, "Ongoing", None, None)]
SCHEMA = "version_id long, recall_number string, landed_at timestamp, status string, classification string, termination_date string"
D = datetime.date(2024, 1, 2)
PERIODS = {  # recall, from, to, status, termination date, versions
    ("A", 1, 3, "Ongoing", None, 2), ("A", 3, 4, "Terminated", D, 1), ("A", 4, 5, "Pending", D, 1), ("A", 5, 6, None, D, 1),
    ("A", 6, 8, "Ongoing", D, 2), ("A", 8, 9, "terminated", None, 1), ("A", 9, None, "Ongoing", None, 1),
    ("B", 3, 9, "Terminated", None, 1), ("B", 9, None, "Ongoing", None, 1), ("b", 9, None, "Ongoing", None, 1)}


def updates(spark):
    return spark.createDataFrame([(v, r, day(d), *rest) for v, r, d, *rest in VERSIONS], SCHEMA)


def periods(df):
    return {(r.recall_number, r.valid_from.day, r.valid_to and r.valid_to.day, r.status, r.termination_date, r.versions)
            for r in df.collect()}


def test_periods_are_the_same_in_one_step_or_export_by_export(spark, scratch):
    assert periods(history.merge_periods(None, updates(spark))) == PERIODS
    table = KeyedTable(spark, f"{scratch}/periods", "recall_number", buckets=3)
    for n in (*range(1, 10), 9, 4):  # the last two have been applied before
        table.update(updates(spark).where(F.col("landed_at") == F.lit(day(n))), history.merge_periods)
    assert periods(table.read()) == PERIODS
    known = history.as_of(table.read(), day(6)).select("recall_number", "status").collect()
    assert {tuple(r) for r in known} == {("A", "Ongoing"), ("B", "Terminated")}


def test_reopenings_pass_over_other_statuses(spark):
    got = history.reopenings(updates(spark)).collect()
    assert {(r.recall_number, r.terminated_version, r.reopened_version) for r in got} == {("A", 3, 6), ("B", 11, 12)}
    assert {(r.terminated_at.day, r.reopened_at.day) for r in got} == {(3, 6), (3, 9)}


def test_update_leaves_other_buckets_alone(spark, scratch):
    rows = spark.range(400).select(F.col("id").alias("key"), F.lit(0).alias("n"))
    merge = lambda stored, new: new if stored is None else stored.join(new, "key", "left_anti").unionByName(new)
    table = KeyedTable(spark, f"{scratch}/t", "key", buckets=8)
    table.update(rows, merge)
    files = lambda: {r[0] for r in spark.read.parquet(f"{scratch}/t").select("_metadata.file_path").distinct().collect()}
    before = files()
    again = KeyedTable(spark, f"{scratch}/t", "key", buckets=5)
    again.update(rows.where("key = 7").withColumn("n", F.lit(1)), merge)
    assert again.buckets == 8 and len(before - files()) == 1
    assert sorted(tuple(r) for r in again.read().collect()) == [(i, int(i == 7)) for i in range(400)]


def test_ranges_in_order_cover_every_row_once(spark):
    rows = spark.createDataFrame([(day(1 + i % 5), i) for i in range(50)], "at timestamp, i int")
    parts = [p.collect() for p in in_order(rows, "at", 4)]
    assert sorted(r.i for part in parts for r in part) == list(range(50))
    days = [{r["at"] for r in part} for part in parts if part]
    assert all(max(a) < min(b) for a, b in zip(days, days[1:]))
    assert [p.count() for p in in_order(rows.limit(0), "at", 4)] == [0]


def records(spark, rows, columns):
    return spark.createDataFrame([(f"R{i}", day(1), *row) for i, row in enumerate(rows)],
                                 f"recall_number string, landed_at timestamp, {columns}")


@pytest.mark.parametrize("pattern, states", [
    ("NV;OR", {"NV", "OR"}), ("in TX, and FL.", {"TX", "FL"}), (" ca , NV", {"CA", "NV"}), ("sold in or near Ohio", set()),
    ("or; IN2, XTX, TXÉ, É PR", {"OR", "PR"}), ("ca\t, wa", {"WA"}), ("", set()), (None, set()), ("DC DC,dc", {"DC"}),
    ("U.S. (NY/NJ)", {"NY", "NJ"})])
def test_states_named_by_a_pattern(spark, pattern, states):
    got = coverage.state_coverage(records(spark, [(pattern,)], "distribution_pattern string")).collect()
    assert {r.state for r in got} == states and len(got) == len(states) and not any(r.nationwide for r in got)


def test_nationwide_reaches_all_states(spark):
    got = coverage.state_coverage(records(spark, [("NatioNWide, CA",)], "distribution_pattern string")).collect()
    assert len({r.state for r in got}) == 52 and all(r.nationwide for r in got)


def test_lots_keep_their_text(spark):
    many = "Lot #: " + ", ".join(f"0{i}" for i in range(2000))
    rows = [("Lot #: 007, a1,A1 , ,007; best by 1, 2Lot #:X y Lot #:;Lot #:9", "20240101"), ("lot #: 5", None), (None, None),
            ("UPC 1 Lot #:007", "20240231"), (many, "")]
    got = coverage.recalled_lots(records(spark, rows, "code_info string, termination_date string")).collect()
    few = {tuple(r) for r in got if r.recall_number != "R4"}
    assert few == {*((lot, "R0", False) for lot in ("007", "a1", "A1", "X y", "9")), ("007", "R3", True)}
    assert len(got) == len(few) + 2000


def test_forecast_beats_the_mean_of_earlier_months(spark, tables_small):
    rows = sorted(forecast.monthly_forecast(spark.read.parquet(f"{tables_small}/recall_records.parquet")).collect())
    assert len(rows) == 24 and [r.actual is None for r in rows] == [False] * 12 + [True] * 12
    assert all(r.forecast >= 0 for r in rows)
    series = [r.recalls for r in sorted(reports.monthly_recall_series(
        spark.read.parquet(f"{tables_small}/recall_records.parquet")).collect())]
    assert [r.actual for r in rows[:12]] == series[-12:]
    mean = sum(series[:-12]) / len(series[:-12])
    assert sum(abs(r.forecast - r.actual) for r in rows[:12]) < 0.5 * sum(abs(mean - r.actual) for r in rows[:12])


def test_forecast_of_a_short_history_uses_only_earlier_months(spark):
    month = lambda n: (datetime.date(2022 + n // 12, n % 12 + 1, 5).strftime("%Y%m%d"),)
    straight = records(spark, [month(n) for n in range(20) for _ in range(10 + n)], "report_date string")
    rows = sorted(forecast.monthly_forecast(straight).collect())
    assert [round(r.forecast, 6) for r in rows] == [10 + n for n in range(8, 32)]
    one = forecast.monthly_forecast(records(spark, [month(3)], "report_date string")).collect()
    assert len(one) == 24 and all(r.forecast is not None for r in one)
    assert forecast.monthly_forecast(straight.limit(0)).count() == 0


def test_curve_counts_open_recalls_until_they_were_last_seen(spark):
    rows = [("20231222", "20231227"), ("20231222", "20231227"), ("20231222", "20231231"), ("20231225", None), ("20231222", None),
            ("20240105", None), ("bad", "20240101"), ("20240101", "20231231")]
    df = records(spark, [("Class I", *r) for r in rows],
                 "classification string, recall_initiation_date string, termination_date string")
    got = sorted(reports.termination_curve(df).collect())
    # Of five recalls two end after 5 days; one open one was last seen after 7.
    assert [(r.days, r.at_risk, r.ended, round(r.still_open, 9)) for r in got] == [(5, 5, 2, 0.6), (9, 2, 1, 0.3)]
