"""Reports over landed recall records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recallkit.jobs import DEFAULT_AS_OF
from recallkit.operators import coverage, forecast, history, quality, reports, versions
from recallkit.sources.tables import recall_records, recall_updates


def recalls_by_month_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current recalls per report month and classification."""
    return reports.recalls_by_month_class(recall_records(spark, tables_dir))


def product_type_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recalls, open recalls and mean closed duration per product type and class."""
    return reports.product_type_summary(recall_records(spark, tables_dir))


def high_risk_share_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of high-risk recalls per report month."""
    return reports.high_risk_share_by_month(recall_records(spark, tables_dir))


def duration_stats_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duration statistics of closed recalls per classification."""
    return reports.duration_stats_by_class(recall_records(spark, tables_dir))


def open_recalls_as_of(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Recalls open on ``as_of`` and how long each has been open."""
    return reports.open_recalls_as_of(recall_records(spark, tables_dir), as_of)


def voluntary_mandated_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Voluntary and mandated recalls per initiation year."""
    return reports.voluntary_mandated_by_year(recall_records(spark, tables_dir))


def firm_activity_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active and new recalling firms per initiation year."""
    return reports.firm_activity_by_year(recall_records(spark, tables_dir))


def firm_recall_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of each recalling firm."""
    return reports.firm_recall_counts(recall_records(spark, tables_dir))


def top_firms_by_recalls(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The firms with the most recalls."""
    return reports.top_firms_by_recalls(recall_records(spark, tables_dir), k)


def repeat_firms_rolling_year(spark: SparkSession, tables_dir: str, threshold: int = 3) -> DataFrame:
    """Firms with many recalls initiated inside one 365-day span."""
    return reports.repeat_firms_rolling_year(recall_records(spark, tables_dir), threshold)


def firm_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Firm name spellings that differ only in case and spacing."""
    return reports.firm_name_variants(recall_records(spark, tables_dir))


def location_recall_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recalls and mentions per distribution location."""
    return reports.location_recall_counts(recall_records(spark, tables_dir))


def top_distribution_locations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The locations reached by the most recalls."""
    return reports.top_distribution_locations(recall_records(spark, tables_dir), k)


def nationwide_recalls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nationwide recalls per report year."""
    return reports.nationwide_recalls(recall_records(spark, tables_dir))


def country_recall_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recalls and firms per normalised firm country."""
    return reports.country_recall_counts(recall_records(spark, tables_dir))


def home_state_class_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Firm home state against classification."""
    return reports.home_state_class_pivot(recall_records(spark, tables_dir))


def distribution_breadth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of distinct distribution locations per recall."""
    return reports.distribution_breadth(recall_records(spark, tables_dir))


def event_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recalls rolled up to their recall events."""
    return reports.event_summary(recall_records(spark, tables_dir))


def classification_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from initiation to classification per report year."""
    return reports.classification_lag(recall_records(spark, tables_dir))


def month_over_month_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly recall counts next to the previous month's."""
    return reports.month_over_month_change(recall_records(spark, tables_dir))


def month_count_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months far above their trailing year."""
    return reports.month_count_anomalies(recall_records(spark, tables_dir))


def reason_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words used in recall reasons."""
    return reports.reason_term_counts(recall_records(spark, tables_dir))


def late_reported_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records landed in another month's file than their report date's."""
    return quality.late_reported(recall_records(spark, tables_dir))


def data_quality_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and malformed values per landed file version."""
    return quality.data_quality_by_batch(recall_records(spark, tables_dir))


def republished_month_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each republished monthly file differs from its first version."""
    return versions.republished_changes(recall_records(spark, tables_dir))


def status_changes_between_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recalls whose status changed between first and latest landed version."""
    return versions.status_changes(recall_records(spark, tables_dir))


def open_recall_backlog_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recalls opened, closed and still open at each month end."""
    return reports.open_recall_backlog_by_month(recall_records(spark, tables_dir))


def recall_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status changes between consecutive landed versions of recalls."""
    return reports.recall_status_transitions(recall_records(spark, tables_dir))


def firm_reason_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each firm's recalls that name a reason term."""
    return reports.firm_reason_profile(recall_records(spark, tables_dir))


def termination_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of recalls still open after any number of days, per classification."""
    return reports.termination_curve(recall_records(spark, tables_dir))


def recall_state_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """States that each current recall reached."""
    return coverage.state_coverage(recall_records(spark, tables_dir))


def recalled_lots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recalled lot numbers with their recalls, and whether those are open."""
    return coverage.recalled_lots(recall_records(spark, tables_dir))


def recall_reopenings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recalls that went from Terminated back to Ongoing, with the versions involved."""
    return history.reopenings(recall_updates(spark, tables_dir))


def monthly_recall_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recalls expected in the next twelve months, and how the last twelve were forecast."""
    return forecast.monthly_forecast(recall_records(spark, tables_dir))
