"""Derived columns: recall duration, high-risk flag and per-location rows."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallkit.functions import OPEN_END_DATE, location_pieces
from recallkit.schema import HIGH_RISK_CLASS


def add_duration(df: DataFrame, as_of: datetime.date | str | None = None,
                 start: str = "recall_initiation_date",
                 end: str = "termination_date",
                 column: str = "recall_duration") -> DataFrame:
    """Add the recall duration in days from initiation to termination.

    A missing termination counts as 9999-12-31.  With ``as_of``, an open
    recall (termination NULL or the sentinel) is measured up to ``as_of``
    instead.  NULL when the start is NULL; negative when the dates are reversed.
    """
    open_end = F.lit(OPEN_END_DATE)
    stop = F.coalesce(F.col(end), open_end)
    if as_of is not None:
        as_of_date = F.to_date(F.lit(str(as_of)))
        stop = F.when(F.col(end).isNull() | (F.col(end) == open_end), as_of_date).otherwise(F.col(end))
    return df.withColumn(column, F.datediff(stop, F.col(start)))


def duration_as_of(df: DataFrame, as_of: datetime.date | str,
                   start: str = "recall_initiation_date",
                   end: str = "termination_date") -> DataFrame:
    """Add ``is_open`` and ``recall_duration`` counting open recalls up to ``as_of``."""
    open_end = F.lit(OPEN_END_DATE)
    return df.withColumn(
        "is_open", F.col(end).isNull() | (F.col(end) == open_end)
    ).transform(add_duration, as_of=as_of, start=start, end=end)


def flag_high_risk(df: DataFrame, level: str = HIGH_RISK_CLASS,
                   column: str = "classification") -> DataFrame:
    """Add ``is_high_risk``: exact, case- and space-sensitive match; never NULL."""
    return df.withColumn("is_high_risk", F.col(column).eqNullSafe(F.lit(level)))


def explode_locations(df: DataFrame, column: str = "distribution_pattern",
                      output: str = "distribution_location") -> DataFrame:
    """One row per comma-separated piece of the distribution pattern.

    Pieces are trimmed of spaces; empty and repeated pieces stay, a NULL
    pattern gives no row and ``''`` gives one empty piece.  The fan-out is a
    narrow ``Generate``; it adds no shuffle.
    """
    return df.withColumn(output, F.explode(location_pieces(column)))


def enrich_recalls(df: DataFrame, as_of=None) -> tuple[DataFrame, DataFrame]:
    """Return (enriched, geo): duration and risk flag, then the per-location fan-out."""
    enriched = df.transform(add_duration, as_of=as_of).transform(flag_high_risk)
    geo = enriched.transform(explode_locations)
    return enriched, geo
