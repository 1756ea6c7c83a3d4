"""Watchlist resolution and provider downloads, on rows the tests build (all made up)."""

import datetime as dt
from candlewick.sources.watchlists import resolve_watchlist

UTC = dt.timezone.utc


def test_watchlist_ignores_case_and_surrounding_space(spark):
    at = dt.datetime(2025, 1, 1, tzinfo=UTC)
    later = dt.datetime(2025, 12, 1, tzinfo=UTC)
    rows = [
        (1, " Core ", "u1", " aapl ", at, None),
        (2, "core", "u2", "AAPL", at, None),
        (3, "CORE", "u3", "brk-b", at, None),
        (4, "core", "u4", "MSFT", at, dt.datetime(2025, 6, 1, tzinfo=UTC)),
        (5, "core", "u5", "NFLX", later, None),
        (6, "growth", "u6", "TSLA", at, None),
    ]
    wl = spark.createDataFrame(
        rows, "entry_id bigint, list_name string, owner string, ticker string, "
              "added_at timestamp, removed_at timestamp"
    )
    listings = spark.createDataFrame([("AAPL",), ("BRK.B",)], "ticker string")
    got = {r["ticker"]: (r["entries"], r["listed"]) for r in
           resolve_watchlist(wl, listings, "  CORE", "2025-09-12 00:00:00").collect()}
    assert got == {"AAPL": (2, True), "BRK-B": (1, False)}
