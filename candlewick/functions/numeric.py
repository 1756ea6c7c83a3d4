"""Numeric cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def finite(c: Column | str) -> Column:
    """The value if it is a finite number, else NULL (NaN and +/-infinity become NULL)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(INF)), F.lit(None)).otherwise(c)


def coerce_double(c: Column | str) -> Column:
    """Text or number to DOUBLE; unparsable, empty and non-finite values become NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return finite(F.trim(c.cast("string")).try_cast("double"))


def coerce_long(c: Column | str) -> Column:
    """Text or number to BIGINT, exact for whole numbers; '1200.0' gives 1200."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.trim(c.cast("string")).try_cast("bigint"), coerce_double(c).try_cast("bigint"))


def coerce_boolean(c: Column | str) -> Column:
    """'true' or 'false' in any case to BOOLEAN; anything else is NULL."""
    c = F.col(c) if isinstance(c, str) else c
    t = F.lower(F.trim(c.cast("string")))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))
