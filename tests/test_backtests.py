"""Trades on crosses and gaps in the bars, on small series with a known answer."""

import datetime as dt

import pytest

from candlewick.plans.backfill import missing_ranges
from candlewick.plans.backtests import trades_of
from candlewick.schema import LANDED_BARS

FIRST = dt.date(2025, 1, 1)


def day(i):
    return FIRST + dt.timedelta(days=i)


@pytest.mark.parametrize(
    "crosses, trades",
    [
        ("..g..d..", [(3, 6)]),
        (".gd.....", [(2, 3)]),  # sold right after the row it was bought on
        ("d.g.g.d.d.g", [(3, 7)]),  # other crosses do nothing, nor does one on the last row
        (".g.d.g..", [(2, 4), (6, None)]),
        (".g.....d", [(2, None)]),
        ("........", []),
    ],
)
def test_trades_alternate(spark, crosses, trades):
    rows = [("A", day(i), float(i), i + 0.5, c == "g", c == "d") for i, c in enumerate(crosses)]
    features = spark.createDataFrame(rows, "ticker string, date date, open double, close double, golden_cross boolean, death_cross boolean")
    last = len(crosses) - 1
    expected = []
    for entry, sale in trades:
        price = float(sale) if sale else last + 0.5
        expected.append(("A", day(entry), float(entry), day(sale) if sale else None, price, price / entry - 1, (sale or last) - entry))
    assert sorted(map(tuple, trades_of(features).collect())) == expected


def test_gaps_are_counted_in_trading_dates(spark):
    def bars(ticker, days, bad=()):
        for i in days:
            at = dt.datetime.combine(day(i), dt.time())
            yield ticker, at, 1.0, 1.0, None if i in bad else 1.0, 1.0, 1.0, 5, at

    # Nobody trades on days 3 and 4.
    rows = [*bars("ALL", [0, 1, 2, 5, 6, 7, 8]), *bars("GAP", [0, 2, 5, 8], bad=[2, 5]), *bars("GONE", [1, 2]), *bars("UNLISTED", [0]), *bars("BAD", [1, 5], bad=[1, 5])]
    listings = [("ALL", 0, None), ("GAP", -9, None), ("GONE", 1, 6), ("NEW", 4, None), ("BAD", 3, 7), ("LATE", 9, None), ("NEVER", 5, 5)]
    listings = [(t, day(a), None if b is None else day(b)) for t, a, b in listings]
    got = missing_ranges(spark.createDataFrame([*rows, rows[0]], LANDED_BARS), spark.createDataFrame(listings, "ticker string, listed_on date, delisted_on date"))
    assert sorted(map(tuple, got.collect())) == [
        ("BAD", day(5), day(6), 2, 1),
        ("GAP", day(1), day(7), 5, 2),
        ("GONE", day(5), day(5), 1, 0),
        ("NEW", day(5), day(8), 4, 0),
    ]
