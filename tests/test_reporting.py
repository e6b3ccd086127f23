"""The report suite gives the same answers as each report run on its own."""

from __future__ import annotations

import os

from recallkit.plans.reporting import SUITE, run_reports


def test_suite_matches_single_reports(spark, tables_small, scratch):
    records = spark.read.parquet(os.path.join(tables_small, "recall_records.parquet"))
    stored = run_reports(records, scratch)
    assert set(stored) == set(SUITE)
    for name, df in stored.items():
        direct = SUITE[name](records)
        assert df.columns == direct.columns, name
        assert sorted(df.collect(), key=repr) == sorted(direct.collect(), key=repr), name


def test_suite_reports_skip_the_dedup_shuffle(spark, tables_small, scratch):
    from recallkit.plans.reporting import store_current

    records = spark.read.parquet(os.path.join(tables_small, "recall_records.parquet"))
    current = store_current(records, os.path.join(scratch, "current"))
    plan = SUITE["recalls_by_month_class"](current)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_reports_are_written_at_the_same_time(spark, tables_tiny, scratch, monkeypatch):
    import threading

    # Each of the two reports waits for the other to begin.
    both = threading.Barrier(2, timeout=60)
    for name in ("nationwide_recalls", "country_recall_counts"):
        monkeypatch.setitem(SUITE, name, lambda current, report=SUITE[name]: both.wait() is not None and report(current))
    records = spark.read.parquet(os.path.join(tables_tiny, "recall_records.parquet"))
    stored = run_reports(records, scratch, ["nationwide_recalls", "country_recall_counts"])
    assert all(df.count() for df in stored.values())
