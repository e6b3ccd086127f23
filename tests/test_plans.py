"""Plan shape: curation and marts stay shuffle-free and JVM-only; scans are pruned."""

from __future__ import annotations

import os

from recallkit.jobs import curation


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_pushes_filter_and_prunes_columns(spark, tables_small):
    df = curation.high_risk_distribution(spark, tables_small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [EqualNullSafe(classification,Class I)]" in plan
    read = plan[plan.index("ReadSchema:"):].split("\n")[0]
    for unused in ("code_info", "product_quantity", "address_1", "batch_name", "landed_at"):
        assert unused not in read
    assert "Exchange" not in plan


def test_hot_group_is_ranked_across_tasks(spark):
    from pyspark.sql import functions as F

    from recallkit.operators.paging import rank_within_groups

    # One group holds most rows, as one firm or month may in real data.
    rows = [("hot", f"{i:05d}") for i in range(3000)] + [(f"g{i % 5}", f"{i:05d}") for i in range(200)]
    df = spark.createDataFrame(rows, "g string, k string")
    ranked = rank_within_groups(df, ["g"], ["k"], num_partitions=6)
    spread = ranked.where(F.col("g") == "hot").select(F.spark_partition_id().alias("p")).distinct()
    assert spread.count() > 1
    hot = sorted((r["rank"], r.k) for r in ranked.where(F.col("g") == "hot").collect())
    assert [r for r, _ in hot] == list(range(3000))
    assert [k for _, k in hot] == sorted(k for _, k in hot)


def test_firm_reports_combine_map_side(spark, tables_small):
    from recallkit.jobs import reports

    plan = plan_text(reports.firm_recall_counts(spark, tables_small))
    assert "partial_count" in plan and "partial_max" in plan


def test_date_range_prunes_monthly_partitions(spark, scratch):
    import datetime

    from recallkit.operators.periods import filter_date_range
    from recallkit.sinks.monthly import read_monthly, write_monthly

    d = datetime.date
    df = spark.createDataFrame([(d(2024, m, 5), m) for m in range(1, 13)], "report_date date, n int")
    write_monthly(df, scratch)
    picked = filter_date_range(read_monthly(spark, scratch), "2024-02-01", "2024-03-31")
    plan = plan_text(picked)
    pruned = plan[plan.index("PartitionFilters:"):].split("]")[0]
    assert "report_year" in pruned and "report_month" in pruned
    assert sorted(r.n for r in picked.collect()) == [2, 3]
