"""Date expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a TIMESTAMP (an instant), whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def wall_date(ts: Column | str) -> Column:
    """Calendar date of a TIMESTAMP_NTZ wall-clock value, as written; no zone applies."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(ts)


def utc_instant(text: str) -> Column:
    """A TIMESTAMP literal for a UTC wall-clock text such as '2025-09-12 00:00:00'.

    The text is read as UTC whatever the session time zone; an explicit offset is honoured.
    """
    from datetime import datetime, timezone

    dt = datetime.fromisoformat(str(text).replace("Z", "+00:00"))
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    micros = int(round(dt.timestamp() * 1_000_000))
    return F.timestamp_micros(F.lit(micros))
