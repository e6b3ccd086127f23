"""Give landed text records their types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from recallkit.functions import compact_date, int32_text, iso_date
from recallkit.schema import DATE_FIELDS


def cast_event_id(df: DataFrame, strict: bool = False, column: str = "event_id") -> DataFrame:
    """Convert ``event_id`` text to INT; non-integers become NULL (or raise when strict)."""
    return df.withColumn(column, int32_text(column, strict=strict))


def parse_compact_dates(df: DataFrame, strict: bool = False,
                        columns: tuple[str, ...] = DATE_FIELDS) -> DataFrame:
    """Parse the report dates from ``yyyyMMdd`` text, in one projection."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: compact_date(c, strict=strict) for c in present})


def coerce_iso_dates(df: DataFrame, strict: bool = False,
                     columns: tuple[str, ...] = (
                         "center_classification_date", "recall_initiation_date",
                         "termination_date")) -> DataFrame:
    """Coerce date columns from ``yyyy-MM-dd`` text; DATE columns are left as they are."""
    types = dict(df.dtypes)
    todo = {
        c: iso_date(c, strict=strict)
        for c in columns
        if c in types and not isinstance(df.schema[c].dataType, T.DateType)
    }
    return df.withColumns(todo) if todo else df


def type_raw_records(df: DataFrame, strict: bool = False) -> DataFrame:
    """Type event id as INT and the four report dates as DATE; other columns pass through."""
    return df.transform(cast_event_id, strict=strict).transform(
        parse_compact_dates, strict=strict)
