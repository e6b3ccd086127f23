"""The command-line runner writes a job's result."""

from __future__ import annotations

import os

from recallkit.__main__ import main


def test_runner_writes_result(spark, tables_tiny, scratch):
    out = os.path.join(scratch, "top")
    main(["top_firms_by_recalls", tables_tiny, "--out", out])
    rows = spark.read.parquet(out).collect()
    assert 0 < len(rows) <= 20
    assert sorted(r["rank"] for r in rows) == list(range(1, len(rows) + 1))
