"""Grouped reports over the current version of each recall.

Every report starts from :func:`current_view`, one row per recall number
taken from its latest landed version, with only the columns the report
needs.  Grouping keys that can be hot (one firm may hold a large share of all
rows) are only ever aggregated with partial, map-side aggregation; no report
gathers a group's rows into one task.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recallkit.functions import compact_date, int32_text, location_pieces, title_case_words
from recallkit.operators.versions import current_recalls
from recallkit.schema import HIGH_RISK_CLASS, STANDARD_CLASSES


def current_view(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Current recalls with the listed columns; report text dates are parsed to DATE."""
    cur = current_recalls(records, list(columns))
    dates = [c for c in ("recall_initiation_date", "center_classification_date",
                         "termination_date", "report_date") if c in columns]
    return cur.withColumns({c: compact_date(c) for c in dates}) if dates else cur


def _count() -> Column:
    return F.count(F.lit(1))


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, 1))


def _high_risk() -> Column:
    return F.col("classification").eqNullSafe(F.lit(HIGH_RISK_CLASS))


def recalls_by_month_class(records: DataFrame) -> DataFrame:
    """Current recalls per report month and classification (as given, NULL a group)."""
    cur = current_view(records, ["report_date", "classification"])
    return (
        cur.where(F.col("report_date").isNotNull())
        .groupBy(F.trunc("report_date", "MM").alias("report_month"), "classification")
        .agg(_count().alias("recalls"))
    )


def product_type_summary(records: DataFrame) -> DataFrame:
    """Per product type and classification: recalls, open recalls, mean closed duration."""
    cur = current_view(records, ["product_type", "classification",
                                 "recall_initiation_date", "termination_date"])
    days = F.datediff("termination_date", "recall_initiation_date")
    return cur.groupBy("product_type", "classification").agg(
        _count().alias("recalls"),
        _count_if(F.col("termination_date").isNull()).alias("open_recalls"),
        F.avg(days).cast("double").alias("avg_closed_days"),
    )


def high_risk_share_by_month(records: DataFrame) -> DataFrame:
    """Per report month: recalls, high-risk recalls and their share."""
    cur = current_view(records, ["report_date", "classification"])
    agg = (
        cur.where(F.col("report_date").isNotNull())
        .groupBy(F.trunc("report_date", "MM").alias("report_month"))
        .agg(_count().alias("recalls"), _count_if(_high_risk()).alias("high_risk"))
    )
    return agg.withColumn("share", F.col("high_risk") / F.col("recalls"))


def closed_durations(records: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Current recalls with both dates valid and their duration in days."""
    cur = current_view(records, ["recall_initiation_date", "termination_date", *extra])
    return cur.where(
        F.col("recall_initiation_date").isNotNull() & F.col("termination_date").isNotNull()
    ).withColumn("duration", F.datediff("termination_date", "recall_initiation_date"))


def duration_stats_by_class(records: DataFrame) -> DataFrame:
    """Per classification: closed recalls, min, max and mean duration, negative durations."""
    closed = closed_durations(records, ["classification"])
    return closed.groupBy("classification").agg(
        _count().alias("closed"),
        F.min("duration").alias("min_days"),
        F.max("duration").alias("max_days"),
        F.avg("duration").alias("avg_days"),
        _count_if(F.col("duration") < 0).alias("negative"),
    )


def open_recalls_as_of(records: DataFrame, as_of: datetime.date) -> DataFrame:
    """Recalls open on ``as_of`` (started by then, not terminated by then) and days open."""
    cur = current_view(records, ["recalling_firm", "classification",
                                 "recall_initiation_date", "termination_date"])
    day = F.lit(as_of)
    started = F.col("recall_initiation_date")
    ended = F.col("termination_date")
    return cur.where(
        started.isNotNull() & (started <= day) & (ended.isNull() | (ended > day))
    ).select("recall_number", "recalling_firm", "classification", "recall_initiation_date",
             F.datediff(day, started).alias("days_open"))


def voluntary_mandated_by_year(records: DataFrame) -> DataFrame:
    """Current recalls per initiation year and voluntary/mandated value."""
    cur = current_view(records, ["recall_initiation_date", "voluntary_mandated"])
    return (
        cur.where(F.col("recall_initiation_date").isNotNull())
        .groupBy(F.year("recall_initiation_date").alias("initiation_year"), "voluntary_mandated")
        .agg(_count().alias("recalls"))
    )


def firm_activity_by_year(records: DataFrame) -> DataFrame:
    """Per initiation year: recalls, distinct active firms and firms active for the first time."""
    cur = current_view(records, ["recall_initiation_date", "recalling_firm"]).where(
        F.col("recall_initiation_date").isNotNull()
    ).withColumn("initiation_year", F.year("recall_initiation_date"))
    per_year = cur.groupBy("initiation_year").agg(
        _count().alias("recalls"), F.countDistinct("recalling_firm").alias("firms"))
    first_year = (
        cur.where(F.col("recalling_firm").isNotNull())
        .groupBy("recalling_firm").agg(F.min("initiation_year").alias("initiation_year"))
        .groupBy("initiation_year").agg(_count().alias("new_firms"))
    )
    return per_year.join(first_year, "initiation_year", "left").select(
        "initiation_year", "recalls", "firms",
        F.coalesce("new_firms", F.lit(0)).alias("new_firms"))


def firm_recall_counts(records: DataFrame) -> DataFrame:
    """Per firm: recalls, high-risk recalls, distinct events, initiation span."""
    cur = current_view(records, ["recalling_firm", "classification", "event_id",
                                 "recall_initiation_date"])
    return cur.groupBy("recalling_firm").agg(
        _count().alias("recalls"),
        _count_if(_high_risk()).alias("high_risk"),
        F.countDistinct(int32_text("event_id")).alias("events"),
        F.min("recall_initiation_date").alias("first_initiation"),
        F.max("recall_initiation_date").alias("last_initiation"),
    )


def top_firms_by_recalls(records: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` firms with the most current recalls; ties by name."""
    counts = (
        current_view(records, ["recalling_firm"])
        .where(F.col("recalling_firm").isNotNull())
        .groupBy("recalling_firm").agg(_count().alias("recalls"))
    )
    order = [F.col("recalls").desc(), F.col("recalling_firm").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "recalling_firm", "recalls")


def repeat_firms_rolling_year(records: DataFrame, threshold: int = 3) -> DataFrame:
    """Firms with at least ``threshold`` recalls initiated within some 365-day span.

    Recalls are first counted per firm and initiation day, so the rolling
    window runs over distinct days (bounded by the calendar), not over rows:
    a firm holding a large share of all recalls stays cheap.
    """
    cur = current_view(records, ["recalling_firm", "recall_initiation_date"]).where(
        F.col("recall_initiation_date").isNotNull())
    per_day = cur.groupBy("recalling_firm", "recall_initiation_date").agg(_count().alias("n"))
    day_no = F.datediff("recall_initiation_date", F.lit(datetime.date(1970, 1, 1)))
    w = Window.partitionBy("recalling_firm").orderBy(day_no).rangeBetween(-364, 0)
    rolling = per_day.withColumn("in_window", F.sum("n").over(w))
    best = rolling.groupBy("recalling_firm").agg(
        F.max(F.struct(F.col("in_window"), F.negative(day_no).alias("neg_day"),
                       F.col("recall_initiation_date"))).alias("b"))
    return best.select(
        "recalling_firm",
        F.col("b.in_window").cast("long").alias("max_recalls_365d"),
        F.col("b.recall_initiation_date").alias("window_end"),
    ).where(F.col("max_recalls_365d") >= threshold)


def firm_key(column: str = "recalling_firm") -> Column:
    """Firm name trimmed, inner space runs collapsed and lower-cased."""
    return F.lower(F.regexp_replace(F.trim(F.col(column)), " +", " "))


def firm_name_variants(records: DataFrame) -> DataFrame:
    """Spellings of one firm name that differ only in case and spacing, over all rows."""
    rows = records.where(F.col("recalling_firm").isNotNull()).select(
        firm_key().alias("firm_key"), "recalling_firm")
    per_name = rows.groupBy("firm_key", "recalling_firm").agg(_count().alias("n"))
    return per_name.groupBy("firm_key").agg(
        _count().cast("int").alias("variants"),
        F.sort_array(F.collect_list("recalling_firm")).alias("variant_names"),
        F.sum("n").alias("records"),
    )


def _recall_locations(records: DataFrame, extra: Sequence[str] = (), upper: bool = False) -> DataFrame:
    cur = current_view(records, ["distribution_pattern", *extra])
    pieces = location_pieces("distribution_pattern")
    if upper:
        pieces = F.transform(pieces, lambda p: F.upper(p))
    return cur.select("recall_number", *extra, F.explode(pieces).alias("location")).where(
        F.col("location") != "")


def location_recall_counts(records: DataFrame) -> DataFrame:
    """Per location piece: recalls listing it, mentions, and high-risk recalls among them."""
    pieces = _recall_locations(records, ["classification"])
    per_recall = pieces.groupBy("location", "recall_number").agg(
        _count().alias("m"), F.max(_high_risk().cast("int")).alias("hr"))
    return per_recall.groupBy("location").agg(
        _count().alias("recalls"),
        F.sum("m").alias("mentions"),
        F.sum("hr").cast("long").alias("high_risk_recalls"),
    )


def top_distribution_locations(records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` upper-cased locations listed by the most current recalls."""
    pieces = _recall_locations(records, upper=True)
    counts = pieces.groupBy("location").agg(F.countDistinct("recall_number").alias("recalls"))
    order = [F.col("recalls").desc(), F.col("location").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "location", "recalls")


def nationwide_recalls(records: DataFrame) -> DataFrame:
    """Per report year: recalls, nationwide recalls and their share."""
    cur = current_view(records, ["report_date", "distribution_pattern"]).where(
        F.col("report_date").isNotNull())
    nationwide = F.lower(F.col("distribution_pattern")).contains("nationwide")
    agg = cur.groupBy(F.year("report_date").alias("report_year")).agg(
        _count().alias("recalls"), _count_if(nationwide).alias("nationwide"))
    return agg.withColumn("share", F.col("nationwide") / F.col("recalls"))


def country_recall_counts(records: DataFrame) -> DataFrame:
    """Per normalised firm country: recalls and distinct firms."""
    cur = current_view(records, ["country", "recalling_firm"])
    return cur.groupBy(title_case_words(F.trim("country")).alias("country")).agg(
        _count().alias("recalls"), F.countDistinct("recalling_firm").alias("firms"))


def home_state_class_pivot(records: DataFrame) -> DataFrame:
    """Firm home state against classification, one count column per class."""
    cur = current_view(records, ["state", "classification"])
    label = F.coalesce(
        F.when(F.col("classification") == STANDARD_CLASSES[0], "class_i")
        .when(F.col("classification") == STANDARD_CLASSES[1], "class_ii")
        .when(F.col("classification") == STANDARD_CLASSES[2], "class_iii"),
        F.lit("other"))
    labels = ["class_i", "class_ii", "class_iii", "other"]
    pivoted = (
        cur.select(F.upper(F.trim("state")).alias("state"), label.alias("label"))
        .groupBy("state").pivot("label", labels).agg(_count())
    )
    return pivoted.select("state", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in labels])


def distribution_breadth(records: DataFrame) -> DataFrame:
    """Histogram of distinct non-empty locations per recall (case-insensitive)."""
    cur = current_view(records, ["distribution_pattern"]).where(
        F.col("distribution_pattern").isNotNull())
    pieces = F.transform(location_pieces("distribution_pattern"), lambda p: F.lower(p))
    breadth = F.size(F.array_distinct(F.filter(pieces, lambda p: p != "")))
    return cur.groupBy(breadth.alias("breadth")).agg(_count().alias("recalls"))


def event_summary(records: DataFrame) -> DataFrame:
    """Per recall event: recalls, firms, first initiation, last termination, open recalls, worst class."""
    cur = current_view(records, ["event_id", "recalling_firm", "classification",
                                 "recall_initiation_date", "termination_date"])
    cur = cur.withColumn("event_id", int32_text("event_id")).where(F.col("event_id").isNotNull())
    rank = (F.when(F.col("classification") == STANDARD_CLASSES[0], 3)
            .when(F.col("classification") == STANDARD_CLASSES[1], 2)
            .when(F.col("classification") == STANDARD_CLASSES[2], 1))
    agg = cur.groupBy("event_id").agg(
        _count().alias("recalls"),
        F.countDistinct("recalling_firm").alias("firms"),
        F.min("recall_initiation_date").alias("first_initiation"),
        F.max("termination_date").alias("last_termination"),
        _count_if(F.col("termination_date").isNull()).alias("open_recalls"),
        F.max(rank).alias("_worst"),
    )
    worst = (F.when(F.col("_worst") == 3, STANDARD_CLASSES[0])
             .when(F.col("_worst") == 2, STANDARD_CLASSES[1])
             .when(F.col("_worst") == 1, STANDARD_CLASSES[2]))
    return agg.withColumn("worst_class", worst).drop("_worst")


def classification_lag(records: DataFrame) -> DataFrame:
    """Per report year: days from initiation to classification (mean, max, negatives)."""
    cur = current_view(records, ["report_date", "recall_initiation_date",
                                 "center_classification_date"])
    valid = cur.where(F.col("report_date").isNotNull()
                      & F.col("recall_initiation_date").isNotNull()
                      & F.col("center_classification_date").isNotNull())
    lag = F.datediff("center_classification_date", "recall_initiation_date")
    return valid.groupBy(F.year("report_date").alias("report_year")).agg(
        _count().alias("recalls"),
        F.avg(lag).alias("avg_lag_days"),
        F.max(lag).alias("max_lag_days"),
        _count_if(lag < 0).alias("negative_lags"),
    )


def monthly_recall_series(records: DataFrame) -> DataFrame:
    """Current recalls per report month, every calendar month from first to last included.

    The month calendar is generated from the two bounds, so its size follows
    the date range and not the data volume.
    """
    cur = current_view(records, ["report_date"]).where(F.col("report_date").isNotNull())
    counts = cur.groupBy(F.trunc("report_date", "MM").alias("report_month")).agg(
        _count().alias("recalls"))
    calendar = counts.agg(F.min("report_month").alias("lo"), F.max("report_month").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("report_month"))
    return calendar.join(counts, "report_month", "left").select(
        "report_month", F.coalesce("recalls", F.lit(0)).alias("recalls"))


def month_over_month_change(records: DataFrame) -> DataFrame:
    """Monthly recall counts with the previous month's count and the change."""
    series = monthly_recall_series(records)
    w = Window.orderBy("report_month")
    prev = F.lag("recalls").over(w)
    return series.select("report_month", "recalls", prev.alias("prev_recalls")).withColumn(
        "change", F.col("recalls") - F.col("prev_recalls"))


def month_count_anomalies(records: DataFrame, sigmas: float = 3.0, trailing: int = 12) -> DataFrame:
    """Months whose recall count exceeds the trailing mean plus ``sigmas`` sample deviations."""
    series = monthly_recall_series(records)
    order = Window.orderBy("report_month")
    w = order.rowsBetween(-trailing, -1)
    stats = series.select(
        "report_month", "recalls",
        F.row_number().over(order).alias("_i"),
        F.avg("recalls").over(w).alias("trailing_mean"),
        F.stddev_samp("recalls").over(w).alias("trailing_sd"),
    )
    return stats.where(
        (F.col("_i") > trailing)
        & (F.col("recalls") > F.col("trailing_mean") + sigmas * F.col("trailing_sd"))
    ).select("report_month", "recalls", "trailing_mean", "trailing_sd")


def reason_term_counts(records: DataFrame) -> DataFrame:
    """Per lower-cased letter run of the recall reason: recalls using it and occurrences."""
    cur = current_view(records, ["reason_for_recall"])
    terms = F.transform(F.regexp_extract_all("reason_for_recall", F.lit(r"\p{L}+"), 0),
                        lambda t: F.lower(t))
    per_recall = cur.select("recall_number", F.explode(terms).alias("term")).groupBy(
        "term", "recall_number").agg(_count().alias("n"))
    return per_recall.groupBy("term").agg(_count().alias("recalls"),
                                          F.sum("n").alias("occurrences"))


def open_recall_backlog_by_month(records: DataFrame) -> DataFrame:
    """Per calendar month: recalls opened, recalls closed, and recalls open at month end.

    Counted are current recalls with a valid initiation date whose
    termination (if valid) is not in an earlier month.  A recall is open at
    the end of month M when it was initiated in M or before and not
    terminated by the end of M.  Each recall adds one event in its initiation
    month and one in its termination month, and a running sum over the
    calendar gives the backlog: one aggregation per month, never a
    recall-by-month expansion.
    """
    cur = current_view(records, ["recall_initiation_date", "termination_date"]).where(
        F.col("recall_initiation_date").isNotNull())
    opened = F.trunc("recall_initiation_date", "MM")
    closed = F.trunc("termination_date", "MM")
    counted = cur.where(F.col("termination_date").isNull() | (closed >= opened))
    deltas = counted.select(opened.alias("month"), F.lit(1).alias("o"), F.lit(0).alias("c")).unionByName(
        counted.where(F.col("termination_date").isNotNull()).select(
            closed.alias("month"), F.lit(0).alias("o"), F.lit(1).alias("c")))
    per_month = deltas.groupBy("month").agg(F.sum("o").alias("opened"), F.sum("c").alias("closed"))
    calendar = per_month.agg(F.min("month").alias("lo"), F.max("month").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    series = calendar.join(per_month, "month", "left").select(
        "month", F.coalesce("opened", F.lit(0)).cast("long").alias("opened"),
        F.coalesce("closed", F.lit(0)).cast("long").alias("closed"))
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return series.withColumn("backlog", F.sum(F.col("opened") - F.col("closed")).over(running))


def recall_status_transitions(records: DataFrame) -> DataFrame:
    """Counts of status changes between consecutive landed versions of each recall.

    A version is a recall's rows at one landed time (its status the greatest
    status text among them).  Windows are partitioned by recall number, so
    each holds only that recall's few versions.
    """
    versions = records.groupBy("recall_number", "landed_at").agg(F.max("status").alias("status"))
    w = Window.partitionBy("recall_number").orderBy("landed_at")
    steps = versions.select("recall_number", F.lag("status").over(w).alias("from_status"),
                            F.col("status").alias("to_status"),
                            F.row_number().over(w).alias("_n"))
    changed = steps.where((F.col("_n") > 1) & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    return changed.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.countDistinct("recall_number").alias("recalls"))


def firm_reason_profile(records: DataFrame) -> DataFrame:
    """Per firm and term of its recall reasons: the share of the firm's recalls that name it."""
    cur = current_view(records, ["recalling_firm", "reason_for_recall"]).where(F.col("recalling_firm").isNotNull())
    terms = F.array_distinct(F.transform(
        F.regexp_extract_all("reason_for_recall", F.lit(r"\p{L}+"), 0), lambda t: F.lower(t)))
    firms = cur.groupBy(firm_key().alias("firm_key")).agg(_count().alias("firm_recalls"))
    named = cur.select(firm_key().alias("firm_key"), F.explode(terms).alias("term")).groupBy("firm_key", "term").agg(
        _count().alias("recalls"))
    return named.join(firms, "firm_key").select(
        "firm_key", "term", "recalls", "firm_recalls", (F.col("recalls") / F.col("firm_recalls")).alias("share"))


def termination_curve(records: DataFrame) -> DataFrame:
    """Per classification, the share of recalls still open after any number of days (product-limit estimate).

    A recall that has not ended counts as open until its latest version landed
    and then leaves the estimate, so recent recalls do not bias it.
    """
    cur = current_view(records, ["classification", "recall_initiation_date", "termination_date"])
    seen = F.date_from_unix_date(F.floor(F.unix_seconds("landed_at") / 86400).cast("int"))
    lasted = cur.select(
        "classification", F.col("termination_date").isNotNull().alias("ended"),
        F.datediff(F.coalesce("termination_date", seen), "recall_initiation_date").alias("days")).where("days >= 0")
    # One row for each day, however many recalls: the calendar bounds the windows.
    daily = lasted.groupBy("classification", "days").agg(_count().alias("left"), _count_if(F.col("ended")).alias("ended"))
    on = Window.partitionBy("classification").orderBy("days")
    at_risk = F.sum("left").over(on.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return daily.withColumn("at_risk", at_risk).where("ended > 0").select(
        "classification", "days", "at_risk", "ended",
        F.product(1 - F.col("ended") / F.col("at_risk")).over(
            on.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("still_open"))


FILTERS = ("report_year", "classification", "product_type", "state")


def dashboard_totals(records: DataFrame) -> DataFrame:
    """Recall totals for every combination of values of every subset of ``FILTERS``.

    ``grouped_by`` names the subset, so that a null value and a filter that is
    not used stay apart.
    """
    cur = current_view(records, ["report_date", "classification", "product_type", "state", "termination_date",
                                 "recalling_firm"])
    filters = cur.select(
        F.year("report_date").alias("report_year"), "classification", "product_type",
        F.upper(F.trim("state")).alias("state"), firm_key().alias("firm"),
        F.col("termination_date").isNull().alias("open"))
    # Summed per firm first, so that the sixteen groupings work on few rows.
    small = filters.groupBy(*FILTERS, "firm").agg(_count().alias("n"), _count_if(F.col("open")).alias("n_open"))
    used = [F.when(F.grouping(name) == 0, F.lit(name)) for name in FILTERS]
    # The risk class is read from a copy: inside the groupings the column itself may be blanked.
    risk = F.when(F.col("_class") == HIGH_RISK_CLASS, F.col("n")).otherwise(0)
    return small.withColumn("_class", F.col("classification")).cube(*FILTERS).agg(
        F.concat_ws(",", *used).alias("grouped_by"), F.sum("n").alias("recalls"), F.sum(risk).alias("high_risk"),
        F.sum("n_open").alias("open_recalls"), F.countDistinct("firm").alias("firms")).select(
        "grouped_by", *FILTERS, "recalls", "high_risk", "open_recalls", "firms")
