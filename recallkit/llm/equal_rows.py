"""Join results for distinct values back to all rows that hold them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A value with at least this share of all rows is joined without a shuffle; there are at most that many.
HEAVY = 1_000


def join_to_copies(rows: DataFrame, distinct: DataFrame, on: list[str], copies: str = "copies") -> DataFrame:
    """``rows`` inner-joined with ``distinct``, which has one row for each value of ``on``.

    ``copies`` says how many rows hold the value.  Values that hold a
    thousandth of all rows or more, at most a thousand of them, go to every
    task; rows of the others are shuffled.  So no task gets the rows of a value
    that very many rows share.
    """
    total = distinct.agg(F.sum(copies)).first()[0] or 0
    heavy = F.col(copies) * HEAVY >= max(total, 2 * HEAVY)
    frequent, others = F.broadcast(distinct.where(heavy)), distinct.where(~heavy)
    return rows.join(frequent, on).unionByName(
        rows.join(frequent.select(*on), on, "left_anti").join(others, on))
