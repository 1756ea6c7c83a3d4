"""Bar jobs over a data folder: scanning, cleaning, adjusting and profiling the landed feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.plans.features_sql import CLEAN_BARS_CTE, CLEAN_BARS_SQL
from candlewick.sources import bars as B
from candlewick.sources.tables import read_table
from candlewick.sources.watchlists import resolve_watchlist

DEFAULT_LIST = "core"
DEFAULT_LIST_AS_OF = "2025-09-12 00:00:00"
DEFAULT_SCAN_START = "2024-09-12"


def clean_bars(spark: SparkSession, root: str) -> DataFrame:
    """One clean, price-adjusted bar per ticker and trading date."""
    return B.clean_bars(read_table(spark, root, "price_history"))


def adjust_prices(spark: SparkSession, root: str) -> DataFrame:
    """Every landed row on the provider's adjusted basis, with its factor."""
    return B.adjust_prices(read_table(spark, root, "price_history"))


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows without any NULL or NaN field."""
    return B.drop_incomplete(read_table(spark, root, "price_history"))


def watchlist_tickers(
    spark: SparkSession,
    root: str,
    name: str = DEFAULT_LIST,
    as_of: str = DEFAULT_LIST_AS_OF,
) -> DataFrame:
    """The symbols of a named list at an instant, with entry counts and listing status."""
    return resolve_watchlist(
        read_table(spark, root, "watchlists"), read_table(spark, root, "listings"), name, as_of
    )


def bars_scan(
    spark: SparkSession,
    root: str,
    tickers: list[str] | None = None,
    start: str = DEFAULT_SCAN_START,
    name: str = DEFAULT_LIST,
    as_of: str = DEFAULT_LIST_AS_OF,
) -> DataFrame:
    """Landed bars of a ticker list from a start date, uncleaned.

    Without an explicit list the tickers come from the named watchlist.
    """
    landed = read_table(spark, root, "price_history")
    chosen = tickers if tickers is not None else watchlist_tickers(spark, root, name, as_of)
    return B.scan_bars(landed, chosen, start=start)


def daily_bars_from_trades(spark: SparkSession, root: str) -> DataFrame:
    """Daily OHLCV bars built from tick prints."""
    return B.daily_bars_from_trades(read_table(spark, root, "trades"))


def union_series(spark: SparkSession, root: str) -> DataFrame:
    """Provider bars and trade-built bars stacked, tagged by source."""
    return B.union_series(
        {
            "provider": clean_bars(spark, root),
            "trades": daily_bars_from_trades(spark, root),
        }
    )


def restated_bars(spark: SparkSession, root: str) -> DataFrame:
    """(ticker, date) keys delivered in more than one version.

    A version is a distinct combination of the six values, NULL equal to NULL and NaN to NaN
    (Spark's grouping normalises both). Two partial aggregates: copies collapse before the
    first shuffle, versions before the second.
    """
    landed = B.with_bar_date(read_table(spark, root, "price_history"))
    per_version = landed.groupBy("ticker", "date", *B.PRICE_FIELDS).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("ingested_at").alias("first_at"),
        F.max("ingested_at").alias("last_at"),
    )
    return (
        per_version.groupBy("ticker", "date")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.sum("n").alias("rows"),
            F.min("first_at").alias("first_ingested_at"),
            F.max("last_at").alias("last_ingested_at"),
        )
        .where(F.col("versions") >= 2)
    )


def ticker_coverage(spark: SparkSession, root: str, longest: int = 200) -> DataFrame:
    """Per ticker: landed rows, clean bars, date range and whether the history is long enough.

    ``has_sma_200`` needs ``longest`` clean bars and ``can_cross`` one more, for the previous row.
    """
    landed = read_table(spark, root, "price_history")
    counts = landed.groupBy("ticker").agg(F.count(F.lit(1)).alias("landed_rows"))
    clean = (
        B.clean_bars(landed)
        .groupBy("ticker")
        .agg(
            F.count(F.lit(1)).alias("clean_bars"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    n = F.coalesce(F.col("clean_bars"), F.lit(0)).cast("bigint")
    return counts.join(clean, "ticker", "left").select(
        "ticker",
        "landed_rows",
        n.alias("clean_bars"),
        "first_date",
        "last_date",
        (n >= longest).alias("has_sma_200"),
        (n >= longest + 1).alias("can_cross"),
    )


_TRIM = r"regexp_replace({c}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"
_CORE = f"""
core AS (
  SELECT upper({_TRIM.format(c='ticker')}) AS ticker
  FROM watchlists
  WHERE lower({_TRIM.format(c='list_name')}) = 'core'
    AND added_at <= TIMESTAMPTZ '2025-09-12 00:00:00+00'
    AND (removed_at IS NULL OR removed_at > TIMESTAMPTZ '2025-09-12 00:00:00+00')
)"""

CLEAN_BARS_REFERENCE_SQL = CLEAN_BARS_SQL

ADJUST_PRICES_SQL = """
WITH f AS (
  SELECT *, CASE WHEN isfinite(close) AND isfinite(adj_close) AND close <> 0
                 THEN adj_close / close END AS factor
  FROM price_history
)
SELECT ticker, bar_ts, ingested_at,
       CASE WHEN isfinite(open) THEN open * factor END AS open,
       CASE WHEN isfinite(high) THEN high * factor END AS high,
       CASE WHEN isfinite(low) THEN low * factor END AS low,
       CASE WHEN isfinite(close) THEN close * factor END AS close,
       volume, factor
FROM f"""

DROP_INCOMPLETE_SQL = """
SELECT * FROM price_history
WHERE ticker IS NOT NULL AND bar_ts IS NOT NULL AND ingested_at IS NOT NULL
  AND volume IS NOT NULL AND NOT isnan(open) AND NOT isnan(high) AND NOT isnan(low)
  AND NOT isnan(close) AND NOT isnan(adj_close)"""

WATCHLIST_TICKERS_SQL = f"""
WITH {_CORE}
SELECT ticker, count(*) AS entries,
       ticker IN (SELECT ticker FROM listings) AS listed
FROM core GROUP BY ticker"""

BARS_SCAN_SQL = f"""
WITH {_CORE}
SELECT ticker, bar_ts, CAST(bar_ts AS DATE) AS date, open, high, low, close, adj_close,
       volume, ingested_at
FROM price_history
WHERE ticker IN (SELECT ticker FROM core) AND CAST(bar_ts AS DATE) >= DATE '2024-09-12'"""

_TRADE_BARS_CTE = """
prints AS (
  SELECT DISTINCT ON (trade_id) trade_id, ticker, trade_ts, price, size
  FROM trades WHERE price IS NOT NULL
), trade_bars AS (
  SELECT ticker, CAST(trade_ts AT TIME ZONE 'UTC' AS DATE) AS date,
         first(price ORDER BY trade_ts, trade_id) AS open,
         max(price) AS high, min(price) AS low,
         first(price ORDER BY trade_ts DESC, trade_id DESC) AS close,
         sum(size) AS volume
  FROM prints GROUP BY ALL
)"""

DAILY_BARS_FROM_TRADES_SQL = f"WITH {_TRADE_BARS_CTE}\nSELECT * FROM trade_bars"

UNION_SERIES_SQL = f"""
WITH {CLEAN_BARS_CTE}, {_TRADE_BARS_CTE}
SELECT *, 'provider' AS source FROM clean
UNION ALL
SELECT *, 'trades' AS source FROM trade_bars"""

RESTATED_BARS_SQL = """
WITH v AS (
  SELECT ticker, CAST(bar_ts AS DATE) AS date, open, high, low, close, adj_close, volume,
         count(*) AS n, min(ingested_at) AS f, max(ingested_at) AS l
  FROM price_history GROUP BY ALL
)
SELECT ticker, date, count(*) AS versions, sum(n) AS rows,
       min(f) AS first_ingested_at, max(l) AS last_ingested_at
FROM v GROUP BY ticker, date HAVING count(*) >= 2"""

TICKER_COVERAGE_SQL = f"""
WITH {CLEAN_BARS_CTE}, c AS (
  SELECT ticker, count(*) AS n, min(date) AS first_date, max(date) AS last_date
  FROM clean GROUP BY ticker
), l AS (SELECT ticker, count(*) AS landed_rows FROM price_history GROUP BY ticker)
SELECT l.ticker, l.landed_rows, coalesce(c.n, 0) AS clean_bars, c.first_date, c.last_date,
       coalesce(c.n, 0) >= 200 AS has_sma_200, coalesce(c.n, 0) >= 201 AS can_cross
FROM l LEFT JOIN c USING (ticker)"""
