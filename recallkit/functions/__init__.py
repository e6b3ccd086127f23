"""Column expressions shared by the operators.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation.
"""

from recallkit.functions.dates import (
    OPEN_END_DATE,
    compact_date,
    compact_date_or_fail,
    iso_date,
    month_start,
)
from recallkit.functions.text import (
    int32_text,
    location_pieces,
    title_case_words,
    trim_spaces,
)

__all__ = [
    "OPEN_END_DATE",
    "compact_date",
    "compact_date_or_fail",
    "iso_date",
    "month_start",
    "int32_text",
    "location_pieces",
    "title_case_words",
    "trim_spaces",
]
