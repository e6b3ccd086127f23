"""Report-date ranges and the monthly file naming scheme."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _as_date(value) -> datetime.date:
    if isinstance(value, datetime.datetime):
        return value.date()
    if isinstance(value, datetime.date):
        return value
    text = str(value)
    fmt = "%Y%m%d" if len(text) == 8 and text.isdigit() else "%Y-%m-%d"
    return datetime.datetime.strptime(text, fmt).date()


def previous_month_bounds(as_of) -> tuple[datetime.date, datetime.date]:
    """First and last day of the calendar month before ``as_of``'s month.

    January rolls back to December of the previous year.
    """
    first_this = _as_date(as_of).replace(day=1)
    last_prev = first_this - datetime.timedelta(days=1)
    return last_prev.replace(day=1), last_prev


def filter_date_range(df: DataFrame, start, end, column: str = "report_date") -> DataFrame:
    """Keep rows whose DATE ``column`` lies in [start, end]; NULL never matches.

    When the frame carries ``report_year``/``report_month`` partition columns
    they are constrained too, so the scan prunes whole partitions.
    """
    lo, hi = _as_date(start), _as_date(end)
    cond = F.col(column).between(F.lit(lo), F.lit(hi))
    if "report_year" in df.columns and "report_month" in df.columns:
        cond = cond & F.col("report_year").between(lo.year, hi.year)
        if lo.year == hi.year:
            cond = cond & F.col("report_month").between(lo.month, hi.month)
    return df.where(cond)


def filter_previous_month(df: DataFrame, as_of, column: str = "report_date") -> DataFrame:
    """Keep rows reported in the calendar month before ``as_of`` (the ingest scope)."""
    lo, hi = previous_month_bounds(as_of)
    return filter_date_range(df, lo, hi, column=column)


def month_windows(df: DataFrame, prefix: str = "recalls", column: str = "report_date") -> DataFrame:
    """Add ``month_start``/``month_end`` (yyyyMMdd text) and the batch ``file_name``.

    ``column`` is a DATE; a NULL date gives NULL in all three.
    """
    d = F.col(column)
    return df.withColumns({
        "month_start": F.date_format(F.trunc(d, "MM"), "yyyyMMdd"),
        "month_end": F.date_format(F.last_day(d), "yyyyMMdd"),
        "file_name": F.concat(F.lit(prefix + "_"), F.date_format(d, "yyyy_MM"), F.lit(".json")),
    })


def batch_month(column: str = "batch_name"):
    """First day of the month a batch file name (``<prefix>_YYYY_MM.json``) names."""
    ym = F.regexp_extract(F.col(column), r"_([0-9]{4})_([0-9]{2})\.json$", 0)
    return F.when(
        ym != "",
        F.try_to_date(F.concat(F.substring(ym, 2, 4), F.substring(ym, 7, 2), F.lit("01")),
                      "yyyyMMdd"),
    )
