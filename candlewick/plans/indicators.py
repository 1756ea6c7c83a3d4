"""Indicator jobs over a data folder: clean bars in, one indicator table out.

Each job reads ``price_history`` from the folder, cleans it and adds one indicator family; the
reference SQL beside each job restates it for DuckDB over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import indicators as I
from candlewick.plans.features import stock_features as features_of
from candlewick.plans.features_sql import features_sql
from candlewick.sources.bars import clean_bars as clean
from candlewick.sources.tables import read_table


def load_clean_bars(spark: SparkSession, root: str) -> DataFrame:
    """Clean bars of the folder's ``price_history``."""
    return clean(read_table(spark, root, "price_history"))


def load_features(
    spark: SparkSession, root: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Features over the folder's clean bars, optionally limited to a date range."""
    return features_of(load_clean_bars(spark, root), start, end)


def stock_features(spark: SparkSession, root: str) -> DataFrame:
    """All 21 feature columns for every clean bar."""
    return load_features(spark, root)


def sma(spark: SparkSession, root: str) -> DataFrame:
    """20-, 50- and 200-row simple moving averages of close."""
    return I.with_sma(load_clean_bars(spark, root)).select(
        "ticker", "date", "sma_20", "sma_50", "sma_200"
    )


def rolling_std(spark: SparkSession, root: str) -> DataFrame:
    """Sample standard deviation of close over 20 rows."""
    return I.with_rolling_std(load_clean_bars(spark, root)).select(
        "ticker", "date", "close_std_20"
    )


def prev_close(spark: SparkSession, root: str) -> DataFrame:
    """The previous clean bar's close."""
    return I.with_prev(load_clean_bars(spark, root)).select("ticker", "date", "prev_close")


def daily_return(spark: SparkSession, root: str) -> DataFrame:
    """Simple return from the previous clean bar's close."""
    return I.with_daily_return(load_clean_bars(spark, root)).select(
        "ticker", "date", "daily_return"
    )


def volatility_20(spark: SparkSession, root: str) -> DataFrame:
    """Sample standard deviation of the last 20 simple returns."""
    return I.with_volatility(load_clean_bars(spark, root)).select(
        "ticker", "date", "volatility_20"
    )


def gain_loss(spark: SparkSession, root: str) -> DataFrame:
    """Each change in close split into a gain and a loss."""
    return I.with_gain_loss(load_clean_bars(spark, root)).select("ticker", "date", "gain", "loss")


def rsi_14(spark: SparkSession, root: str) -> DataFrame:
    """14-row relative strength index with simple means."""
    return I.with_rsi(load_clean_bars(spark, root)).select("ticker", "date", "rsi")


def ema(spark: SparkSession, root: str) -> DataFrame:
    """12- and 26-span exponential moving averages of close."""
    return I.with_macd(load_clean_bars(spark, root), keep_emas=True).select(
        "ticker", "date", "ema_12", "ema_26"
    )


def macd(spark: SparkSession, root: str) -> DataFrame:
    """MACD line and signal line."""
    return I.with_macd(load_clean_bars(spark, root)).select(
        "ticker", "date", "macd", "signal_line"
    )


def bollinger_bands(spark: SparkSession, root: str) -> DataFrame:
    """Upper and lower Bollinger bands."""
    return I.with_bollinger(load_clean_bars(spark, root)).select(
        "ticker", "date", "bollinger_upper", "bollinger_lower"
    )


def volume_ma_20(spark: SparkSession, root: str) -> DataFrame:
    """Mean volume over 20 rows."""
    return I.with_volume_ma(load_clean_bars(spark, root)).select("ticker", "date", "vol_ma_20")


def buy_sell_flags(spark: SparkSession, root: str) -> DataFrame:
    """Buy and sell flags from the 20/50 means and RSI."""
    df = I.with_rsi(I.with_sma(load_clean_bars(spark, root), (20, 50)))
    return I.with_buy_sell(df).select("ticker", "date", "buy_flag", "sell_flag")


def golden_death_cross(spark: SparkSession, root: str) -> DataFrame:
    """Golden and death crosses of the 50-row over the 200-row mean."""
    df = I.with_crosses(I.with_sma(load_clean_bars(spark, root), (50, 200)))
    return df.select("ticker", "date", "golden_cross", "death_cross")


_ALL = features_sql()

STOCK_FEATURES_SQL = _ALL + "\nSELECT * FROM features"
SMA_SQL = _ALL + "\nSELECT ticker, date, sma_20, sma_50, sma_200 FROM features"
ROLLING_STD_SQL = _ALL + "\nSELECT ticker, date, sd_20 AS close_std_20 FROM rolled"
PREV_CLOSE_SQL = _ALL + "\nSELECT ticker, date, prev_close FROM numbered"
DAILY_RETURN_SQL = _ALL + "\nSELECT ticker, date, ret AS daily_return FROM step"
VOLATILITY_20_SQL = _ALL + "\nSELECT ticker, date, volatility_20 FROM features"
GAIN_LOSS_SQL = _ALL + (
    "\nSELECT ticker, date, CASE WHEN d > 0 THEN d ELSE 0.0 END AS gain,"
    " CASE WHEN d < 0 THEN -d ELSE 0.0 END AS loss FROM step"
)
RSI_14_SQL = _ALL + "\nSELECT ticker, date, rsi FROM features"
EMA_SQL = _ALL + (
    "\nSELECT n.ticker, n.date, e.e12 AS ema_12, e.e26 AS ema_26"
    " FROM numbered n JOIN ema e ON e.ticker = n.ticker AND e.i = n.i"
)
MACD_SQL = _ALL + "\nSELECT ticker, date, macd, signal_line FROM features"
BOLLINGER_BANDS_SQL = _ALL + (
    "\nSELECT ticker, date, bollinger_upper, bollinger_lower FROM features"
)
VOLUME_MA_20_SQL = _ALL + "\nSELECT ticker, date, vol_ma_20 FROM features"
BUY_SELL_FLAGS_SQL = _ALL + "\nSELECT ticker, date, buy_flag, sell_flag FROM features"
GOLDEN_DEATH_CROSS_SQL = _ALL + (
    "\nSELECT ticker, date, golden_cross, death_cross FROM features"
)
