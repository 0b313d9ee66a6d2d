"""Event-time conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def event_time(col: str = "timestamp") -> Column:
    """Epoch milliseconds to a zoneless timestamp (UTC wall clock), independent
    of the session time zone."""
    return F.expr(f"timestampadd(MILLISECOND, `{col}`, {_EPOCH})")


def whole_seconds(col: Column | str) -> Column:
    """floor(ms / 1000) as an exact integer: the second an epoch-ms value falls in."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(c / F.lit(1000)).cast("long")
