"""Look-ups into current recalls: by state reached and by lot number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallkit.functions import compact_date, trim_spaces
from recallkit.operators.versions import current_recalls

# Postal codes of the 50 states, the District of Columbia and Puerto Rico.
STATES = (
    "AL AK AZ AR CA CO CT DE FL GA HI ID IL IN IA KS KY LA ME MD MA MI MN MS MO MT NE NV NH NJ NM NY NC ND OH OK OR "
    "PA RI SC SD TN TX UT VT VA WA WV WI WY DC PR").split()
LOT_MARK = "Lot #:"


def state_coverage(records: DataFrame) -> DataFrame:
    """One row for each current recall and state that its distribution pattern names.

    "Nationwide" names all.  A code counts in capitals wherever no letter or
    digit touches it, and in any letters where it stands alone between commas or
    semicolons, so that the words "in" and "or" inside a sentence are no states.
    """
    pattern = F.col("distribution_pattern")
    nationwide = F.lower(pattern).contains("nationwide")
    words = F.split(pattern, r"[^\p{L}\p{N}]+")
    alone = F.filter(F.transform(F.split(pattern, "[,;]"), trim_spaces), lambda piece: piece.rlike(r"^[A-Za-z]{2}\z"))
    every = F.array(*map(F.lit, STATES))
    named = F.array_intersect(every, F.concat(words, F.transform(alone, F.upper)))
    return current_recalls(records, ["distribution_pattern"]).where(pattern.isNotNull()).select(
        "recall_number", F.explode(F.when(nationwide, every).otherwise(named)).alias("state"),
        nationwide.alias("nationwide"))


def recalled_lots(records: DataFrame) -> DataFrame:
    """One row for each lot number and current recall that names it, and whether that recall is still open.

    Lots follow a ``Lot #:`` up to the next one, a semicolon or the end of the
    text, separated by commas.  They are text: case and leading zeros stay.
    """
    lists = F.slice(F.split("code_info", LOT_MARK), 2, 1 << 30)
    lots = F.flatten(F.transform(lists, lambda text: F.split(F.substring_index(text, ";", 1), ",")))
    found = F.array_distinct(F.filter(F.transform(lots, trim_spaces), lambda lot: lot != ""))
    return current_recalls(records, ["code_info", "termination_date"]).select(
        F.explode(found).alias("lot"), "recall_number", compact_date("termination_date").isNull().alias("open"))
