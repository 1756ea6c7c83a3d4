"""Declared schemas and column orders shared by every job.

Bars are one row per ticker and trading date; features are bars plus ten indicator columns and
four boolean signals, always in the order below.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Landed provider bars, as stored in the price_history table.
LANDED_BARS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("bar_ts", T.TimestampNTZType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

BAR_COLUMNS = ["ticker", "date", "open", "high", "low", "close", "volume"]

BARS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)

INDICATOR_COLUMNS = [
    "sma_20",
    "sma_50",
    "sma_200",
    "volatility_20",
    "rsi",
    "macd",
    "signal_line",
    "bollinger_upper",
    "bollinger_lower",
    "vol_ma_20",
]

FLAG_COLUMNS = ["buy_flag", "sell_flag", "golden_cross", "death_cross"]

FEATURE_COLUMNS = BAR_COLUMNS + INDICATOR_COLUMNS + FLAG_COLUMNS

FEATURES = T.StructType(
    list(BARS.fields)
    + [T.StructField(c, T.DoubleType()) for c in INDICATOR_COLUMNS]
    + [T.StructField(c, T.BooleanType()) for c in FLAG_COLUMNS]
)

# Numeric feature columns, coerced when a staged batch is read back.
NUMERIC_FEATURE_COLUMNS = ["open", "high", "low", "close", "volume"] + INDICATOR_COLUMNS

TRADES = T.StructType(
    [
        T.StructField("trade_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("trade_ts", T.TimestampType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("size", T.LongType()),
        T.StructField("venue", T.StringType()),
        T.StructField("conditions", T.ArrayType(T.StringType())),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# Provider download files: one CSV per ticker and landing day, with these header names.
DOWNLOAD_HEADER = ["Date", "Open", "High", "Low", "Close", "Adj Close", "Volume"]
