"""Names for integer codes, as CASE expressions (unknown or NULL codes give NULL)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from handlog.schema import ACTION_NAMES, EVENT_TYPE_NAMES, PHASE_NAMES


def code_name(col: Column | str, names: Mapping[int, str]) -> Column:
    """Map an integer code column to its name; codes outside ``names`` give NULL."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for code, name in names.items():
        expr = (F.when if expr is None else expr.when)(c == code, F.lit(name))
    return expr.otherwise(F.lit(None).cast("string"))


def event_type_name(col: Column | str = "ApiTypeId") -> Column:
    return code_name(col, EVENT_TYPE_NAMES)


def action_name(col: Column | str = "ActionType") -> Column:
    return code_name(col, ACTION_NAMES)


def phase_name(col: Column | str = "phase") -> Column:
    return code_name(col, PHASE_NAMES)
