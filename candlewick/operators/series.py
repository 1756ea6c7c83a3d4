"""Indicators of one series in memory, for the newest rows only.

A stream and a daily run want a few new rows of each ticker, not its whole history again. These functions
take closes and volumes in date order, those of one ticker or of several, and work out the features of the last
rows, by the same definitions as the window functions of ``candlewick.operators.indicators``.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from candlewick.operators.smoothing import alpha

#: Rows before the new ones that their frames can reach: the longest average, also of the row before.
HISTORY = 200
TIE_PLACES = 9

#: Rows whose frames are laid out in memory at once.
STRETCH = 1 << 14


def _sums(x: np.ndarray, n: int) -> np.ndarray:
    """Sums of each n neighbours, oldest first, as Spark adds up a frame."""
    size = max(0, len(x) - n + 1)
    return reduce(add, (x[k:k + size] for k in range(n)))


def _joined(sums: np.ndarray, n: int, part: int) -> np.ndarray:
    """Sums of n neighbours put together from those of ``part``, newest first, as ``with_sma`` does it."""
    size = max(0, len(sums) - n + part)
    return reduce(add, (sums[k:k + size] for k in range(n - part, -1, -part)))


def _deviations(x: np.ndarray, n: int) -> np.ndarray:
    """Sample standard deviations of each n neighbours; exactly 0 when the values are equal."""
    found = []
    for k in range(0, len(x) - n + 1, STRETCH):
        w = sliding_window_view(x[k:k + STRETCH + n - 1], n)
        w = w - w[:, :1]
        w = w - w.sum(axis=1, keepdims=True) / n
        found.append(np.sqrt((w * w).sum(axis=1) / (n - 1)))
    return np.concatenate(found) if found else np.empty(0)


def _sign(x: np.ndarray) -> np.ndarray:
    return np.sign(np.round(x, TIE_PLACES))


def averages(closes: np.ndarray, last: tuple[float, float, float] | None = None):
    """MACD and its signal line of each close, and the averages to go on from (fast, slow, signal).

    ``last`` holds those of the rows before; without it the series starts here.
    """
    a, b, c = alpha(12), alpha(26), alpha(9)
    values = closes.tolist()
    fast, slow, signal = last or (values[0], values[0], 0.0)
    macd, line = [], []
    for x in values:
        fast += a * (x - fast)
        slow += b * (x - slow)
        signal += c * (fast - slow - signal)
        macd.append(fast - slow)
        line.append(signal)
    return np.array(macd), np.array(line), (fast, slow, signal)


def nearby_features(closes: np.ndarray, volumes: np.ndarray, place: np.ndarray) -> dict[str, np.ndarray]:
    """Features of each row that depend on nearby rows only: all but MACD and its signal line.

    The rows may be those of several series, one after the other; ``place`` counts the rows before each in
    its own series. Missing numbers are NaN.
    """

    def known(values: np.ndarray, n: int) -> np.ndarray:
        """Values of the last rows, each worked out from n rows, where their series has so many."""
        full = np.full(len(place), np.nan)
        full[len(place) - len(values):] = values
        full[place < n - 1] = np.nan
        return full

    c, v = closes, volumes.astype(float)
    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        tens = _sums(c, 10)
        fifties = _joined(tens, 50, 10)
        sma_20, sma_50 = known(_joined(tens, 20, 10) / 20, 20), known(fifties / 50, 50)
        sma_200 = known(_joined(fifties, 200, 50) / 200, 200)
        now = _sign(sma_50 - sma_200)
        before = np.concatenate([[np.nan], now[:-1]])
        change = np.where(place > 0, np.diff(c, prepend=c[:1]), 0.0)
        gain, loss = (known(_sums(np.maximum(d, 0.0), 14) / 14, 14) for d in (change, -change))
        rsi = np.where(loss > 0, 100.0 - 100.0 / (1.0 + gain / loss), np.where(gain > 0, 100.0, np.nan))
        middle, band = known(_sums(c, 20) / 20, 20), 2.0 * known(_deviations(c, 20), 20)
        fast = _sign(sma_20 - sma_50)
        return {
            "sma_20": sma_20,
            "sma_50": sma_50,
            "sma_200": sma_200,
            "volatility_20": known(_deviations(c[1:] / c[:-1] - 1.0, 20), 21),
            "rsi": rsi,
            "bollinger_upper": middle + band,
            "bollinger_lower": middle - band,
            "vol_ma_20": known(_sums(v, 20) / 20, 20),
            "buy_flag": (fast > 0) & (_sign(rsi - 30.0) < 0),
            "sell_flag": (fast < 0) & (_sign(rsi - 70.0) > 0),
            "golden_cross": (now > 0) & (before <= 0),
            "death_cross": (now < 0) & (before >= 0),
        }


def latest_features(closes: np.ndarray, volumes: np.ndarray, rows: int) -> dict[str, np.ndarray]:
    """``nearby_features`` of the last ``rows`` rows of one series.

    Earlier rows may be cut off where at least ``HISTORY`` of them stay.
    """
    c, v = closes[-(rows + HISTORY):], volumes[-(rows + HISTORY):]
    return {name: values[-rows:] for name, values in nearby_features(c, v, np.arange(len(c))).items()}
