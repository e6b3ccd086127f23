"""Date parsing for the service's text dates."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stand-in end date of a recall that has not terminated.
OPEN_END_DATE = datetime.date(9999, 12, 31)

_EIGHT_DIGITS = r"^[0-9]{8}$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def compact_date(c, strict: bool = False) -> Column:
    """Parse ``yyyyMMdd`` text to DATE.

    Only exactly eight ASCII digits that form a real calendar date parse;
    anything else (ISO text, ``20230229``, ``''``, short text) is NULL.  Years
    are not checked for plausibility.  With ``strict`` a non-NULL value that
    does not parse raises instead.
    """
    c = _col(c)
    parsed = F.when(
        (F.length(c) == 8) & c.rlike(_EIGHT_DIGITS),
        F.try_to_date(c, "yyyyMMdd"),
    )
    if strict:
        return compact_date_or_fail(c, parsed)
    return parsed


def compact_date_or_fail(raw: Column, parsed: Column) -> Column:
    """``parsed``, raising an error where ``raw`` is set but did not parse."""
    return F.when(
        raw.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("invalid date text: "), raw)),
    ).otherwise(parsed)


def iso_date(c, strict: bool = False) -> Column:
    """Coerce a value to DATE from ``yyyy-MM-dd`` text.

    A column that is already DATE should not be passed here; callers leave it
    as it is.  Text that is not a real ISO date becomes NULL, or raises with
    ``strict``.
    """
    c = _col(c)
    parsed = F.when(
        (F.length(c) == 10) & c.rlike(_ISO_DATE),
        F.try_to_date(c, "yyyy-MM-dd"),
    )
    if strict:
        return compact_date_or_fail(c, parsed)
    return parsed


def month_start(c) -> Column:
    """First day of the month of a DATE column."""
    return F.trunc(_col(c), "MM")
