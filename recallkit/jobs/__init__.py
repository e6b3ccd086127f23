"""Report and job entry points.

Every public function here takes ``(spark, tables_dir)``, reads the stored
tables below ``tables_dir`` (``recall_records``, ``api_responses``,
``file_listing``) and returns a DataFrame.  Jobs that write also take an
output folder; without one they write below the session's checkpoint root.

Where a report's result can be stated in plain SQL, ``sql/<name>.sql`` holds
that statement; the test suite runs it in DuckDB over the same tables and
compares the answers.
"""

from __future__ import annotations

import datetime
from importlib import resources

# Defaults for the date parameters of the reports.
DEFAULT_AS_OF = datetime.date(2024, 1, 10)
DEFAULT_RANGE = (datetime.date(2023, 2, 1), datetime.date(2023, 3, 31))


def report_sql(name: str) -> str:
    """The SQL statement stating what report ``name`` returns."""
    return resources.files("recallkit.jobs").joinpath("sql", f"{name}.sql").read_text()


def available_sql() -> list[str]:
    """Names of the reports that have a SQL statement."""
    folder = resources.files("recallkit.jobs").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
