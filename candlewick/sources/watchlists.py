"""Users' ticker lists, resolved into the symbols a run processes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.dates import utc_instant

# Leading or trailing white space, Unicode-aware (covers no-break spaces as well as blanks).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_space(c: Column | str) -> Column:
    """Remove surrounding white space of any kind."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, _EDGE_SPACE, "")


def normalize_ticker(c: Column | str) -> Column:
    """Trimmed and upper-cased; other spellings (``-B`` for ``.B``) are left as typed."""
    return F.upper(strip_space(c))


def active_entries(watchlists: DataFrame, name: str, as_of: str) -> DataFrame:
    """Entries of list ``name`` (trimmed, any case) active at instant ``as_of``."""
    at = utc_instant(as_of)
    return watchlists.where(
        (F.lower(strip_space("list_name")) == F.lit(name.strip().lower()))
        & (F.col("added_at") <= at)
        & (F.col("removed_at").isNull() | (F.col("removed_at") > at))
    ).withColumn("ticker", normalize_ticker("ticker"))


def resolve_watchlist(
    watchlists: DataFrame, listings: DataFrame, name: str = "core", as_of: str = "2025-09-12 00:00:00"
) -> DataFrame:
    """One row per distinct normalised ticker of the list: ``entries`` and ``listed``.

    ``listed`` is true when the listings master has exactly that symbol. The lookup is a left
    join on the aggregated list, which adaptive execution broadcasts when the side is small.
    """
    entries = active_entries(watchlists, name, as_of).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("entries")
    )
    known = listings.select("ticker").distinct().withColumn("listed", F.lit(True))
    return entries.join(known, "ticker", "left").select(
        "ticker", "entries", F.coalesce("listed", F.lit(False)).alias("listed")
    )
