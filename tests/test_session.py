"""Session helpers: shared checkpoint folder and per-run work folders."""

from __future__ import annotations

from recallkit.session import checkpoint_root, checkpointed, work_dir


def test_checkpoint_root_uses_the_session_setting(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()


def test_work_dirs_are_fresh_and_below_the_root(spark):
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b
    assert a.startswith(checkpoint_root(spark)) and b.startswith(checkpoint_root(spark))


def test_checkpointed_keeps_rows_and_cuts_lineage(spark):
    df = spark.range(100).selectExpr("id", "id % 7 AS k").groupBy("k").count()
    stored = checkpointed(df)
    assert sorted(stored.collect()) == sorted(df.collect())
    assert "Exchange" not in stored._jdf.queryExecution().executedPlan().toString()
