"""Technical indicators over daily bars, one series per ticker in date order.

Each function adds columns to a DataFrame of bars and leaves the rows alone. Frames count rows,
so a gap in the calendar closes up, and a frame that is not yet full gives NULL. Windows that
share the partition and order are evaluated by one window operator after one exchange on the key.
Keys must be unique per (key, order); clean bars guarantee that.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions import signals as S
from candlewick.functions.windows import (
    full,
    lead,
    pct_change,
    rolling_mean,
    rolling_std,
    series,
    shift,
    trailing,
)
from candlewick.operators.smoothing import with_ema


def with_sma(
    df: DataFrame,
    periods: Sequence[int] = (20, 50, 200),
    value: str = "close",
    prefix: str = "sma_",
    key: str = "ticker",
    order: str | list[str] = "date",
) -> DataFrame:
    """Simple moving averages ``{prefix}{n}`` of ``value`` over the last n rows.

    Spark adds up a trailing frame anew for every row. So long sums are put together from short ones:
    20 and 50 rows from sums of 10, 200 rows from sums of 50. Unlike running totals these never hold more
    than their own rows, so neither old values nor rounding carry over.
    """
    w = series(key, order)
    name = lambda n: f"__sum_{n}"
    short = min(periods) if any(n % 10 for n in periods) else 10
    sums = df.withColumn(name(short), F.when(full(value, short, w), F.sum(value).over(trailing(w, short))))
    done, left = [short], sorted(set(periods) - {short})
    while left:
        parts = {n: max((m for m in done if n % m == 0), default=None) for n in left}
        now = {}
        for n, m in parts.items():
            better = any(n % k == 0 and k > (m or 0) for k in left if k < n)
            if m and not better:
                now[name(n)] = reduce(add, [shift(name(m), w, k) if k else F.col(name(m)) for k in range(0, n, m)])
            elif not m and not better:
                now[name(n)] = F.when(full(value, n, w), F.sum(value).over(trailing(w, n)))
        sums = sums.withColumns(now)
        done += [n for n in left if name(n) in now]
        left = [n for n in left if n not in done]
    means = {f"{prefix}{n}": F.col(name(n)) / n for n in periods}
    return sums.withColumns(means).drop(*map(name, done))


def with_rolling_std(
    df: DataFrame,
    n: int = 20,
    value: str = "close",
    out: str = "close_std_20",
    key: str = "ticker",
    order: str = "date",
) -> DataFrame:
    """Sample standard deviation of ``value`` over the last n rows."""
    return df.withColumn(out, rolling_std(value, n, series(key, order)))


def with_prev(
    df: DataFrame,
    value: str = "close",
    out: str = "prev_close",
    key: str = "ticker",
    order: str = "date",
) -> DataFrame:
    """The previous row's value; NULL on the first row of each series."""
    return df.withColumn(out, shift(value, series(key, order)))


def with_daily_return(
    df: DataFrame,
    value: str = "close",
    out: str = "daily_return",
    key: str = "ticker",
    order: str = "date",
) -> DataFrame:
    """Simple return ``x / previous x - 1`` as a fraction; NULL on the first row."""
    return df.withColumn(out, pct_change(value, series(key, order)))


def with_volatility(
    df: DataFrame,
    n: int = 20,
    value: str = "close",
    out: str = "volatility_20",
    key: str = "ticker",
    order: str | list[str] = "date",
) -> DataFrame:
    """Sample standard deviation of the last n simple returns, not annualised.

    The first row has no return, so the first value is on row n + 1.
    """
    w = series(key, order)
    ret = "__ret"
    return (
        df.withColumn(ret, pct_change(value, w))
        .withColumn(out, rolling_std(ret, n, w))
        .drop(ret)
    )


def with_gain_loss(
    df: DataFrame,
    value: str = "close",
    key: str = "ticker",
    order: str | list[str] = "date",
) -> DataFrame:
    """Split the first difference into non-negative ``gain`` and ``loss``; row 1 gives 0 and 0."""
    d = F.coalesce(F.col(value) - shift(value, series(key, order)), F.lit(0.0))
    return df.withColumn("__d", d).withColumns(
        {
            "gain": F.when(F.col("__d") > 0, F.col("__d")).otherwise(F.lit(0.0)),
            "loss": F.when(F.col("__d") < 0, -F.col("__d")).otherwise(F.lit(0.0)),
        }
    ).drop("__d")


def with_rsi(
    df: DataFrame,
    n: int = 14,
    value: str = "close",
    out: str = "rsi",
    key: str = "ticker",
    order: str | list[str] = "date",
) -> DataFrame:
    """Relative strength index with simple n-row means of gains and losses.

    ``100 - 100 / (1 + G / L)`` when L > 0, 100 when only gains occurred, NULL when the price did
    not move. The first value is on row n and uses n - 1 real changes.
    """
    w = series(key, order)
    has_gain = "gain" in df.columns and "loss" in df.columns
    base = df if has_gain else with_gain_loss(df, value, key, order)
    g, l_ = rolling_mean("gain", n, w), rolling_mean("loss", n, w)
    out_df = base.withColumns({"__g": g, "__l": l_}).withColumn(
        out,
        F.when(F.col("__l") > 0, 100.0 - 100.0 / (1.0 + F.col("__g") / F.col("__l"))).when(
            F.col("__g") > 0, F.lit(100.0)
        ),
    )
    out_df = out_df.drop("__g", "__l")
    return out_df if has_gain else out_df.drop("gain", "loss")


def with_macd(
    df: DataFrame,
    fast: int = 12,
    slow: int = 26,
    signal: int = 9,
    value: str = "close",
    key: str = "ticker",
    order: str = "date",
    keep_emas: bool = False,
    length: int | None = None,
) -> DataFrame:
    """MACD line ``EMA(fast) - EMA(slow)`` and its signal line ``EMA(signal)`` of MACD.

    Both EMAs start at the series' first row, so MACD and the signal line are 0 there. ``length`` is
    that of blocks which ``with_blocks`` has numbered, if any.
    """
    e_fast, e_slow = f"ema_{fast}", f"ema_{slow}"
    out = with_ema(df, [(e_fast, value, fast), (e_slow, value, slow)], key, order, length)
    out = out.withColumn("macd", F.col(e_fast) - F.col(e_slow))
    out = with_ema(out, [("signal_line", "macd", signal)], key, order, length)
    return out if keep_emas else out.drop(e_fast, e_slow)


def with_bollinger(
    df: DataFrame,
    n: int = 20,
    k: float = 2.0,
    value: str = "close",
    key: str = "ticker",
    order: str | list[str] = "date",
) -> DataFrame:
    """Bands at the n-row mean plus and minus k sample standard deviations."""
    w = series(key, order)
    mid, sd = rolling_mean(value, n, w), rolling_std(value, n, w)
    return df.withColumns({"__mid": mid, "__sd": sd}).withColumns(
        {
            "bollinger_upper": F.col("__mid") + F.lit(k) * F.col("__sd"),
            "bollinger_lower": F.col("__mid") - F.lit(k) * F.col("__sd"),
        }
    ).drop("__mid", "__sd")


def with_volume_ma(
    df: DataFrame, n: int = 20, key: str = "ticker", order: str | list[str] = "date"
) -> DataFrame:
    """Mean traded volume over the last n rows, as a double."""
    return df.withColumn(
        f"vol_ma_{n}", rolling_mean(F.col("volume").cast("double"), n, series(key, order))
    )


def with_buy_sell(
    df: DataFrame,
    fast: str = "sma_20",
    slow: str = "sma_50",
    rsi: str = "rsi",
    oversold: float = 30.0,
    overbought: float = 70.0,
) -> DataFrame:
    """Buy when oversold in an uptrend, sell when overbought in a downtrend, on every such row."""
    f, s, r = F.col(fast), F.col(slow), F.col(rsi)
    return df.withColumns(
        {
            "buy_flag": S.buy_flag(f, s, r, oversold),
            "sell_flag": S.sell_flag(f, s, r, overbought),
        }
    )


def with_crosses(
    df: DataFrame,
    fast: str = "sma_50",
    slow: str = "sma_200",
    key: str = "ticker",
    order: str | list[str] = "date",
) -> DataFrame:
    """Golden and death crosses of ``fast`` over ``slow`` against the previous row."""
    w = series(key, order)
    pf, ps = shift(fast, w), shift(slow, w)
    f, s = F.col(fast), F.col(slow)
    return df.withColumns(
        {
            "golden_cross": S.cross_above(f, s, pf, ps),
            "death_cross": S.cross_below(f, s, pf, ps),
        }
    )


def with_forward_returns(
    df: DataFrame,
    horizons: Sequence[int] = (5, 20),
    value: str = "close",
    key: str = "ticker",
    order: str = "date",
) -> DataFrame:
    """``fwd_return_{h}``: the value h rows later over this value, minus 1."""
    w = series(key, order)
    return df.withColumns(
        {
            f"fwd_return_{h}": F.try_divide(lead(value, w, h), F.col(value)) - F.lit(1.0)
            for h in horizons
        }
    )
