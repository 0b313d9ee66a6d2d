"""DuckDB statements of what some jobs return, written independently of the Spark plans.

They read the landed tables, registered as views hand_log, log_files and
recorders; the tests compare them with the jobs.
"""

from __future__ import annotations
from handlog.sources.sql_reference import REFERENCE as LANDING


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL, for every query that has one."""
    return {**LANDING}
