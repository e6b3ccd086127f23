"""Streaming jobs over small landed files built here: restarts, republished months, state."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from recallkit.operators.versions import merge_versions
from recallkit.schema import LANDED_SCHEMA, UPDATES_SCHEMA
from recallkit.sinks.keyed_table import KeyedTable
from recallkit.streaming import alerts, changes, counts, incremental

T = datetime.datetime


def landed(spark, rows):
    """Landed rows: (recall_number, classification, status, batch_name, landed_at)."""
    full = []
    for number, cls, status, batch, at in rows:
        values = {f.name: None for f in LANDED_SCHEMA.fields}
        values.update(recall_number=number, classification=cls, status=status, batch_name=batch,
                      landed_at=at, report_date="20240105", recall_initiation_date="20240102",
                      distribution_pattern="CA, NV")
        full.append(tuple(values[f.name] for f in LANDED_SCHEMA.fields))
    return spark.createDataFrame(full, LANDED_SCHEMA)


def test_incremental_curation_keeps_latest_version_once(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))
    jan, feb = "recalls_2024_01.json", "recalls_2024_02.json"
    landed(spark, [("a", "Class I", "Ongoing", jan, T(2024, 2, 1)),
                   ("b", "Class II", "Ongoing", jan, T(2024, 2, 1)),
                   ("b", "Class II", "Ongoing", jan, T(2024, 2, 1))]).write.parquet(landing, mode="append")
    incremental.ingest_incremental(spark, landing, out, ckpt)
    incremental.ingest_incremental(spark, landing, out, ckpt)
    first = {r.batch_name: (r.landed_at, r.row_count) for r in incremental.stored_versions(spark, out).collect()}
    assert first == {jan: (T(2024, 2, 1), 3)}
    landed(spark, [("c", "Class I", "Ongoing", feb, T(2024, 3, 1))]).write.parquet(landing, mode="append")
    incremental.ingest_incremental(spark, landing, out, ckpt)
    landed(spark, [("a", "Class I", "Terminated", jan, T(2024, 3, 5)),
                   ("b", "Class II", "Terminated", jan, T(2024, 3, 5))]).write.parquet(landing, mode="append")
    incremental.ingest_incremental(spark, landing, out, ckpt)
    final = {r.batch_name: (r.landed_at, r.row_count) for r in incremental.stored_versions(spark, out).collect()}
    assert final == {jan: (T(2024, 3, 5), 2), feb: (T(2024, 3, 1), 1)}
    stored = spark.read.parquet(out)
    assert stored.where(F.col("status") == "Ongoing").select("recall_number").collect() == [("c",)]
    assert "recall_duration" in stored.columns and "is_high_risk" in stored.columns


def test_alerts_fire_once_per_recall(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))
    jan = "recalls_2024_01.json"
    landed(spark, [("a", "Class II", "Ongoing", jan, T(2024, 2, 1)),
                   ("b", "Class I", "Ongoing", jan, T(2024, 2, 1)),
                   ("b", "Class I", "Ongoing", jan, T(2024, 2, 1))]).write.parquet(landing, mode="append")
    alerts.stream_high_risk_alerts(spark, landing, out, ckpt)
    landed(spark, [("a", "Class I", "Ongoing", jan, T(2024, 3, 1)),
                   ("b", "Class I", "Terminated", jan, T(2024, 3, 1))]).write.parquet(landing, mode="append")
    alerts.stream_high_risk_alerts(spark, landing, out, ckpt)
    alerts.stream_high_risk_alerts(spark, landing, out, ckpt)
    got = sorted((r.recall_number, r.first_landed_at) for r in alerts.read_alerts(spark, out).collect())
    assert got == [("a", T(2024, 3, 1)), ("b", T(2024, 2, 1))]


def test_batch_counts_survive_restarts(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))
    jan = "recalls_2024_01.json"
    landed(spark, [("a", "Class I", "x", jan, T(2024, 2, 1)),
                   ("a", "Class I", "x", jan, T(2024, 2, 1))]).write.parquet(landing, mode="append")
    counts.stream_batch_counts(spark, landing, out, ckpt)
    landed(spark, [("a", "Class I", "x", jan, T(2024, 3, 1)),
                   ("b", "Class I", "x", jan, T(2024, 3, 1))]).write.parquet(landing, mode="append")
    counts.stream_batch_counts(spark, landing, out, ckpt)
    counts.stream_batch_counts(spark, landing, out, ckpt)
    row = counts.batch_counts(spark, out).collect()[0]
    assert (row.rows, row.recalls, row.last_landed_at) == (4, 2, T(2024, 3, 1))


def test_merging_the_same_rows_twice_changes_nothing(spark):
    rows = spark.createDataFrame(
        [("a", "Ongoing", T(2024, 1, 1)), ("a", "Terminated", T(2024, 2, 1)), ("b", "Ongoing", T(2024, 1, 1))],
        "recall_number string, status string, landed_at timestamp")
    once = merge_versions(None, rows)
    twice = merge_versions(once, rows)
    assert sorted(once.collect()) == sorted(twice.collect())
    got = {r.recall_number: (r.status, r.versions) for r in twice.collect()}
    assert got == {"a": ("Terminated", 2), "b": ("Ongoing", 1)}


def test_weeks_start_on_monday_in_any_time_zone(spark, scratch):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))
        rows = landed(spark, [("a", "Class I", "x", "recalls_2024_01.json", T(2024, 2, 1))])
        rows.withColumn("recall_initiation_date", F.lit("20240107")).write.parquet(landing)
        counts.weekly_initiation_counts(spark, landing, out, ckpt)
        got = [(r.week_start, r.recalls) for r in counts.read_weekly(spark, out).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [(datetime.date(2024, 1, 1), 1)]


def test_change_feed_survives_restarts_and_a_repeated_batch(spark, scratch, monkeypatch):
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))

    def land(*rows):
        full = [{"version_id": v, "recall_number": r, "landed_at": T(2024, 1, day), "status": status, "recalling_firm": firm}
                for v, r, day, status, firm in rows]
        spark.createDataFrame([tuple(row.get(n) for n in UPDATES_SCHEMA.names) for row in full], UPDATES_SCHEMA).write.parquet(
            landing, mode="append")

    def feed():
        return sorted((r.version_id, r.recall_number, tuple(r.changed), r.status) for r in changes.read_changes(spark, out).collect())

    land((1, "a", 1, "Ongoing", "x"), (2, "a", 2, "Ongoing", "x"), (3, "a", 3, "ongoing", None), (3, "a", 3, "ongoing", None),
         (4, "b", 1, "Ongoing", "y"), (5, "b", 1, None, "y"))
    first = [(1, "a", (), "Ongoing"), (3, "a", ("status", "recalling_firm"), "ongoing"), (5, "b", (), None)]
    for _ in range(2):  # the second run finds nothing new
        changes.stream_recall_changes(spark, landing, out, ckpt)
        assert feed() == first
    land((6, "a", 4, "ongoing", None), (7, "b", 4, "Ongoing", "y"), (8, "b", 5, "Ongoing", "y"), (9, "c", 5, "Ongoing", "z"))
    update = KeyedTable.update

    def fail_after(table, *args):
        update(table, *args)
        raise OSError("lost after the state was stored")

    with monkeypatch.context() as patched:
        patched.setattr(KeyedTable, "update", fail_after)
        with pytest.raises(Exception):
            changes.stream_recall_changes(spark, landing, out, ckpt)
    changes.stream_recall_changes(spark, landing, out, ckpt)
    assert feed() == first + [(7, "b", ("status",), "Ongoing"), (9, "c", (), "Ongoing")]
    land((10, "b", 6, "Terminated", "y"))
    changes.stream_recall_changes(spark, landing, out, ckpt)
    assert feed()[-1] == (10, "b", ("status",), "Terminated") and len(feed()) == 6
