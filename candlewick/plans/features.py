"""The feature transform: clean daily bars to the 21 feature columns.

It chains the single indicators of ``candlewick.operators.indicators``, so each is defined once. All
are window functions over one series per ticker: after the exchange on ``ticker`` the whole
transform needs no further shuffle, and indicators that nobody selects are pruned.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from candlewick.operators import indicators as I
from candlewick.operators.series import averages, latest_features
from candlewick.operators.smoothing import BLOCK, block_length, with_blocks
from candlewick.schema import BAR_COLUMNS, FEATURE_COLUMNS, FEATURES
from candlewick.sources.tables import input_bytes

#: Rows of MACD's fast and slow averages and of its signal line.
MACD_SPANS = (12, 26, 9)

#: Bytes of landed files whose bars one task takes: some 400,000 bars, with which it needs about 300 MB.
TASK_BYTES = 8 << 20

_ARROW = to_arrow_schema(FEATURES)


def in_range(bars: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Bars dated from ``start`` through ``end``, both inclusive and optional."""
    if start is not None:
        bars = bars.where(F.col("date") >= F.to_date(F.lit(str(start))))
    if end is not None:
        bars = bars.where(F.col("date") <= F.to_date(F.lit(str(end))))
    return bars


def dealt(rows: DataFrame, task_bytes: int, *keys: str) -> DataFrame:
    """Deal rows out by key to more tasks than Spark would, if each of those had too many to sort in memory."""
    tasks = input_bytes(rows) // task_bytes
    return rows.repartition(tasks, *keys) if tasks > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) else rows


def stock_features(
    bars: DataFrame,
    start: str | None = None,
    end: str | None = None,
    key: str = "ticker",
    after: dt.date | None = None,
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Features of clean bars, optionally limited to dates ``start`` through ``end``.

    Windows and both EMAs start at each ticker's first bar in the range. The range filter is
    applied before the windows, so a later date cut (``new_rows``) must come after this call.
    With ``after`` only rows dated later are worked out and returned; they have the same values.
    The more the bars' files hold, the more tasks share them: one for each ``task_bytes``, or Spark's own
    number if that is larger.
    """
    df = in_range(bars, start, end).select(*BAR_COLUMNS)
    if after is not None:
        return df.groupBy(key).applyInArrow(_rows_after(after), FEATURES)
    df = dealt(df, task_bytes, key)
    # A task's sorts hold its rows in memory, so there are two, both while rows are narrow: by date to number
    # the blocks of the exponential averages, then by block and date, which is the same order, for all the rest.
    length = block_length(MACD_SPANS)
    df = with_blocks(df, length, key)
    df = I.with_macd(df, *MACD_SPANS, key=key, length=length)
    order = [BLOCK, "date"]
    df = I.with_sma(df, key=key, order=order)
    df = I.with_volatility(df, key=key, order=order)
    df = I.with_rsi(df, key=key, order=order)
    df = I.with_bollinger(df, key=key, order=order)
    df = I.with_volume_ma(df, key=key, order=order)
    df = I.with_buy_sell(df)
    df = I.with_crosses(df, key=key, order=order)
    return df.select(*FEATURE_COLUMNS)


def _rows_after(day: dt.date):
    """The feature rows of one ticker's bars that are dated after ``day``."""

    def rows(bars: pa.Table) -> pa.Table:
        dates = bars["date"].cast(pa.int32()).to_numpy()
        order = np.argsort(dates, kind="stable")
        new = int((dates > (day - dt.date(1970, 1, 1)).days).sum())
        if not new:
            return _ARROW.empty_table()
        closes, volumes = (bars[c].to_numpy()[order] for c in ("close", "volume"))
        macd, signal, _ = averages(closes)
        found = latest_features(closes, volumes, new) | {"macd": macd[-new:], "signal_line": signal[-new:]}
        bars = bars.take(order[-new:])
        columns = [pa.array(found[f.name], f.type, from_pandas=True) if f.name in found else bars[f.name] for f in _ARROW]
        return pa.table(columns, schema=_ARROW)

    return rows
