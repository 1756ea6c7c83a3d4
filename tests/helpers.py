"""Small inputs built by the tests themselves."""

from __future__ import annotations

import datetime as dt

from candlewick.schema import BARS

START = dt.date(2024, 1, 1)


def bars_from_closes(spark, closes, ticker="A", volumes=None, start=START):
    rows = []
    for i, c in enumerate(closes):
        v = volumes[i] if volumes is not None else 1000 + i
        rows.append((ticker, start + dt.timedelta(days=i), float(c), float(c), float(c), float(c), v))
    return spark.createDataFrame(rows, BARS)


def column(df, name):
    return [r[name] for r in df.orderBy("ticker", "date").select(name).collect()]
