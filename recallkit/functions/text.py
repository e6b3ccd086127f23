"""Text normalisation and integer parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_TEXT = r"^[+-]?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Remove leading and trailing U+0020 spaces (other blanks are kept)."""
    return F.trim(_col(c))


def title_case_words(c) -> Column:
    """Upper-case the first character of each space-separated word, lower-case the rest."""
    return F.initcap(_col(c))


def int32_text(c, strict: bool = False) -> Column:
    """Read text as a 32-bit integer.

    After trimming spaces the text must be an optional sign and digits within
    the INT range; anything else is NULL, or raises with ``strict``.
    """
    raw = _col(c)
    t = F.trim(raw)
    parsed = F.when(t.rlike(_INT_TEXT), t.try_cast("int"))
    if strict:
        return F.when(
            raw.isNotNull() & parsed.isNull(),
            F.raise_error(F.concat(F.lit("invalid integer text: "), raw)),
        ).otherwise(parsed)
    return parsed


def location_pieces(c) -> Column:
    """Split a distribution pattern on commas, trimming spaces from each piece.

    Empty and repeated pieces are kept; ``''`` gives one empty piece and NULL
    gives NULL.
    """
    return F.transform(F.split(_col(c), ","), lambda piece: F.trim(piece))
