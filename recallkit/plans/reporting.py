"""Run many reports from one stored table of current recall versions.

Every report over current recalls starts by reducing landed rows to each
recall number's latest version.  Run one by one, each report repeats that
shuffle over all landed rows.  The suite does it once and stores the result
bucketed (and sorted) by recall number, so the reports' own "latest version"
step reads co-located buckets and needs no shuffle; each report then pays
only for its own grouping.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallkit.operators import reports, sketches
from recallkit.operators.versions import current_recalls

SUITE: dict[str, Callable[[DataFrame], DataFrame]] = {
    "recalls_by_month_class": reports.recalls_by_month_class,
    "product_type_summary": reports.product_type_summary,
    "high_risk_share_by_month": reports.high_risk_share_by_month,
    "duration_stats_by_class": reports.duration_stats_by_class,
    "voluntary_mandated_by_year": reports.voluntary_mandated_by_year,
    "firm_activity_by_year": reports.firm_activity_by_year,
    "firm_recall_counts": reports.firm_recall_counts,
    "top_firms_by_recalls": reports.top_firms_by_recalls,
    "repeat_firms_rolling_year": reports.repeat_firms_rolling_year,
    "location_recall_counts": reports.location_recall_counts,
    "top_distribution_locations": reports.top_distribution_locations,
    "nationwide_recalls": reports.nationwide_recalls,
    "country_recall_counts": reports.country_recall_counts,
    "home_state_class_pivot": reports.home_state_class_pivot,
    "distribution_breadth": reports.distribution_breadth,
    "event_summary": reports.event_summary,
    "classification_lag": reports.classification_lag,
    "month_over_month_change": reports.month_over_month_change,
    "month_count_anomalies": reports.month_count_anomalies,
    "reason_term_counts": reports.reason_term_counts,
    "open_recall_backlog_by_month": reports.open_recall_backlog_by_month,
    "approx_duration_quantiles": sketches.approx_duration_quantiles,
}


# Reports written at the same time.
REPORTS_AT_ONCE = 6


def store_current(records: DataFrame, path: str, buckets: int | None = None) -> DataFrame:
    """Write each recall's latest landed row as a table bucketed by recall number."""
    spark = records.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"recallkit_current_{uuid.uuid4().hex[:12]}"
    (current_recalls(records).write.bucketBy(n, "recall_number").sortBy("recall_number")
     .mode("overwrite").option("path", path).saveAsTable(name))
    return spark.table(name)


def run_reports(records: DataFrame, out: str, names: list[str] | None = None,
                buckets: int | None = None) -> dict[str, DataFrame]:
    """Write the chosen reports (default: all of :data:`SUITE`) under ``out``; return them as stored.

    The reports are independent, so several run at once and the last tasks of
    one leave no cores idle.
    """
    spark = records.sparkSession
    current = store_current(records, os.path.join(out, "current"), buckets)
    paths = {name: os.path.join(out, name) for name in names or list(SUITE)}
    with ThreadPoolExecutor(max_workers=REPORTS_AT_ONCE) as pool:
        pending = [pool.submit(lambda n, p: SUITE[n](current).write.mode("overwrite").parquet(p), name, path)
                   for name, path in paths.items()]
        for done in pending:
            done.result()
    return {name: spark.read.parquet(path) for name, path in paths.items()}


def report_counts(stored: dict[str, DataFrame]) -> DataFrame:
    """One row per stored report with its row count."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows")
             for name, df in stored.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
