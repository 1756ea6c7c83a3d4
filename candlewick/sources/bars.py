"""From landed provider bars and tick prints to clean daily bars.

Landed bars carry repeats, restated versions, missing and non-finite values. ``clean_bars`` keeps
the latest version of each (ticker, date), drops incomplete rows and puts prices on the provider's
adjusted basis. After it, a ticker has at most one row per calendar date, which bounds every
per-ticker group downstream by the length of the calendar, not by the size of the feed.
"""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.dates import utc_date, wall_date
from candlewick.functions.numeric import finite
from candlewick.schema import BAR_COLUMNS

PRICE_FIELDS = ["open", "high", "low", "close", "adj_close", "volume"]


def with_bar_date(landed: DataFrame) -> DataFrame:
    """Add ``date``, the calendar date of ``bar_ts`` as written (no time zone applies)."""
    return landed.withColumn("date", wall_date("bar_ts"))


def latest_versions(landed: DataFrame) -> DataFrame:
    """One row per (ticker, date): the version with the latest ``ingested_at``.

    Exact repeats collapse; among differing rows that share the latest ``ingested_at`` the
    largest by value is taken, so the choice is deterministic on a retry. The aggregate is
    partial, so repeated keys are combined before the shuffle.
    """
    v = F.max(F.struct("ingested_at", *PRICE_FIELDS)).alias("v")
    return (
        with_bar_date(landed)
        .groupBy("ticker", "date")
        .agg(v)
        .select("ticker", "date", *[F.col(f"v.{c}").alias(c) for c in PRICE_FIELDS + ["ingested_at"]])
    )


def adjustment_factor(close: Column, adj_close: Column) -> Column:
    """``adj_close / close``; NULL when either is missing or non-finite, or close is 0."""
    c, a = finite(close), finite(adj_close)
    return F.when(c != 0, a / c)


def adjust_prices(landed: DataFrame) -> DataFrame:
    """Scale open, high, low and close by ``adj_close / close``, row by row; volume is unchanged.

    Every input row gives one output row; a price that is missing or non-finite stays NULL.
    """
    factor = adjustment_factor(F.col("close"), F.col("adj_close"))
    return landed.withColumn("factor", factor).select(
        "ticker",
        "bar_ts",
        "ingested_at",
        *[(finite(c) * F.col("factor")).alias(c) for c in ["open", "high", "low", "close"]],
        "volume",
        "factor",
    )


def clean_bars(landed: DataFrame) -> DataFrame:
    """One complete, price-adjusted bar per (ticker, date).

    The version is chosen first, so an incomplete latest version removes its key. NaN and
    infinity count as missing. A row goes when any of open, high, low, close, adj_close or volume
    is missing or close is 0; nothing else is dropped.
    """
    v = latest_versions(landed)
    o, h, l_, c, a = (finite(x) for x in ["open", "high", "low", "close", "adj_close"])
    complete = (
        o.isNotNull()
        & h.isNotNull()
        & l_.isNotNull()
        & c.isNotNull()
        & a.isNotNull()
        & F.col("volume").isNotNull()
        & (c != 0)
    )
    factor = a / c
    return v.where(complete).select(
        "ticker",
        "date",
        (o * factor).alias("open"),
        (h * factor).alias("high"),
        (l_ * factor).alias("low"),
        (c * factor).alias("close"),
        "volume",
    )


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with any NULL or NaN field; infinite values are kept."""
    return df.na.drop(how="any")


def scan_bars(
    landed: DataFrame,
    tickers: DataFrame | Iterable[str] | None = None,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Landed bars of the given tickers dated from ``start`` (and through ``end``), uncleaned.

    Date bounds are applied to ``bar_ts`` itself so that they reach the Parquet scan. A literal
    list becomes an ``IN`` filter that is pushed down too; a DataFrame of tickers (one column,
    ``ticker``) is applied as a semi join, which adaptive execution broadcasts when it is small.
    """
    df = landed
    if start is not None:
        df = df.where(F.col("bar_ts") >= F.to_timestamp_ntz(F.lit(str(start))))
    if end is not None:
        df = df.where(F.col("bar_ts") < F.to_timestamp_ntz(F.date_add(F.lit(str(end)), 1)))
    if isinstance(tickers, DataFrame):
        df = df.join(tickers.select("ticker").distinct(), "ticker", "left_semi")
    elif tickers is not None:
        df = df.where(F.col("ticker").isin(list(tickers)))
    return with_bar_date(df).select(
        "ticker", "bar_ts", "date", "open", "high", "low", "close", "adj_close", "volume",
        "ingested_at",
    )


def time_order(instant: str, tie: Column) -> Column:
    """One number that sorts by an instant and then by a whole number; a NULL comes first.

    Aggregates that order by it keep fixed-width state, so Spark hashes them; ordering by a struct
    makes it sort the input before and after the shuffle.
    """
    micros = F.coalesce(F.unix_micros(instant), F.lit(-(10**17))).cast("decimal(18,0)")
    tie = F.coalesce(tie, F.lit(-(2**63))).cast("decimal(19,0)")
    return (micros * F.lit(Decimal(2 * 10**19)) + tie).cast("decimal(38,0)")


def daily_bars_from_trades(trades: DataFrame) -> DataFrame:
    """One OHLCV bar per ticker and UTC trading date from tick prints.

    Copies of a print repeat its whole row and count once; prints without a price are ignored.
    Open is the earliest print (ties to the smallest id), close the latest (ties to the largest
    id). Copies are removed by a partial aggregate over the columns read and bars are built by a
    second one, so neither a copied print nor a hot ticker reaches one task whole.
    """
    prints = (
        trades.where(F.col("price").isNotNull())
        .select("trade_id", "ticker", "trade_ts", "price", "size")
        .distinct()
        .withColumn("date", utc_date("trade_ts"))
        .withColumn("__order", time_order("trade_ts", F.col("trade_id")))
    )
    return prints.groupBy("ticker", "date").agg(
        F.min_by("price", "__order").alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", "__order").alias("close"),
        F.sum("size").alias("volume"),
    ).select(*BAR_COLUMNS)


def union_series(frames: dict[str, DataFrame]) -> DataFrame:
    """Stack bar series from several feeds by column name, tagging each row with its source."""
    out = None
    for source, df in frames.items():
        tagged = df.select(*BAR_COLUMNS).withColumn("source", F.lit(source))
        out = tagged if out is None else out.unionByName(tagged)
    if out is None:
        raise ValueError("no series to stack")
    return out
