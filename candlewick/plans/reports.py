"""Reports over the feature rows: signal events, snapshots, summaries and a back-test.

Every report reads features computed over all clean bars; filters on dates come after the
windows, filters on tickers are pushed below them by the optimizer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.operators.indicators import with_forward_returns
from candlewick.plans.features_sql import features_sql
from candlewick.plans.indicators import load_clean_bars, load_features
from candlewick.schema import FEATURE_COLUMNS

SLICE_COLUMNS = [
    "ticker",
    "date",
    "close",
    "sma_20",
    "sma_50",
    "rsi",
    "macd",
    "signal_line",
    "buy_flag",
    "sell_flag",
    "golden_cross",
    "death_cross",
]

SIGNALS = [
    ("buy", "buy_flag"),
    ("sell", "sell_flag"),
    ("golden", "golden_cross"),
    ("death", "death_cross"),
]


def crosses_of(features: DataFrame) -> DataFrame:
    """Feature rows with a golden or death cross, as events."""
    return features.where(F.col("golden_cross") | F.col("death_cross")).select(
        "ticker",
        "date",
        F.when(F.col("golden_cross"), F.lit("golden")).otherwise(F.lit("death")).alias("event"),
        "close",
        "sma_50",
        "sma_200",
    )


def cross_events(spark: SparkSession, root: str) -> DataFrame:
    """On which days did each ticker have a golden or death cross?"""
    return crosses_of(load_features(spark, root))


def latest_of(features: DataFrame) -> DataFrame:
    """Each ticker's feature row with the latest date (a partial aggregate, not a sort)."""
    row = F.max_by(F.struct(*FEATURE_COLUMNS), F.col("date")).alias("r")
    return features.groupBy("ticker").agg(row).select(
        *[F.col(f"r.{c}").alias(c) for c in FEATURE_COLUMNS]
    )


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's most recent feature row."""
    return latest_of(load_features(spark, root))


def signal_summary(spark: SparkSession, root: str) -> DataFrame:
    """Signal days per ticker and calendar year."""
    f = load_features(spark, root)
    return f.groupBy("ticker", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("bars"),
        F.count_if("buy_flag").alias("buy_days"),
        F.count_if("sell_flag").alias("sell_days"),
        F.count_if("golden_cross").alias("golden_crosses"),
        F.count_if("death_cross").alias("death_crosses"),
    )


def forward_return_summary(features: DataFrame, horizons: Sequence[int] = (5, 20)) -> DataFrame:
    """Per signal: count, mean forward returns and the share of positive first-horizon returns.

    One global aggregate (partial per partition) gives every figure; the result always has one
    row per signal.
    """
    h1, h2 = horizons
    f = with_forward_returns(features, horizons)
    r1, r2 = F.col(f"fwd_return_{h1}"), F.col(f"fwd_return_{h2}")
    aggs = []
    for name, flag in SIGNALS:
        on = F.col(flag)
        aggs += [
            F.count_if(on).alias(f"{name}_n"),
            F.avg(F.when(on, r1)).alias(f"{name}_m1"),
            F.avg(F.when(on, r2)).alias(f"{name}_m2"),
            F.count_if(on & (r1 > 0)).alias(f"{name}_up"),
            F.count(F.when(on, r1)).alias(f"{name}_k"),
        ]
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("signal"),
                F.col(f"{name}_n").alias("signals"),
                F.col(f"{name}_m1").alias(f"mean_return_{h1}"),
                F.col(f"{name}_m2").alias(f"mean_return_{h2}"),
                F.try_divide(F.col(f"{name}_up").cast("double"), F.col(f"{name}_k")).alias(
                    f"up_share_{h1}"
                ),
            )
            for name, _ in SIGNALS
        ]
    )
    return f.agg(*aggs).select(F.inline(rows))


def signal_forward_returns(spark: SparkSession, root: str) -> DataFrame:
    """Back-test of the four signals over 5 and 20 bars."""
    return forward_return_summary(load_features(spark, root))


def breakouts_of(features: DataFrame) -> DataFrame:
    """Rows whose close is strictly outside the Bollinger bands.

    When the last closes are all equal, both bands lie on the close and rounding decides nothing.
    """
    apart = F.round(F.col("bollinger_upper") - F.col("bollinger_lower"), 9) > 0
    band = F.when(F.col("close") > F.col("bollinger_upper"), F.lit("upper")).when(
        F.col("close") < F.col("bollinger_lower"), F.lit("lower")
    )
    return (
        features.withColumn("band", band)
        .where(F.col("band").isNotNull() & apart)
        .select("ticker", "date", "band", "close", "bollinger_upper", "bollinger_lower")
    )


def bollinger_breakouts(spark: SparkSession, root: str) -> DataFrame:
    """Days when close left the Bollinger bands."""
    return breakouts_of(load_features(spark, root))


def slice_features(
    features: DataFrame,
    tickers: Sequence[str] | None = None,
    start: str | None = None,
    end: str | None = None,
    columns: Sequence[str] = SLICE_COLUMNS,
    signals_only: bool = True,
) -> DataFrame:
    """Chosen feature columns for tickers and an inclusive date range, optionally signal days.

    The ticker filter is on the window key, so the optimizer moves it below the windows; the
    date filter stays above them, so indicators keep their history.
    """
    f = features
    if tickers is not None:
        f = f.where(F.col("ticker").isin(list(tickers)))
    if start is not None:
        f = f.where(F.col("date") >= F.to_date(F.lit(start)))
    if end is not None:
        f = f.where(F.col("date") <= F.to_date(F.lit(end)))
    if signals_only:
        f = f.where(
            F.col("buy_flag") | F.col("sell_flag") | F.col("golden_cross") | F.col("death_cross")
        )
    return f.select(*columns)


def feature_slice(
    spark: SparkSession,
    root: str,
    tickers: Sequence[str] | None = None,
    start: str = "2025-01-01",
    end: str = "2025-09-12",
    columns: Sequence[str] = SLICE_COLUMNS,
    signals_only: bool = True,
) -> DataFrame:
    """The dashboards' query: chosen columns for tickers and dates, signal days by default."""
    return slice_features(load_features(spark, root), tickers, start, end, columns, signals_only)


def lagging_of(bars: DataFrame) -> DataFrame:
    """Tickers whose latest date is before the latest date of any ticker.

    ``missed_dates`` counts the distinct dates of any ticker after the ticker's last date up to
    the global mark. Distinct dates are bounded by the calendar (one row per trading day), so
    the ordered index over them is small whatever the number of tickers.
    """
    last = bars.groupBy("ticker").agg(F.max("date").alias("last_date"))
    by_date = Window.orderBy("date")
    everything = by_date.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ordered = (
        bars.select("date")
        .distinct()
        .select(
            "date",
            F.row_number().over(by_date).alias("idx"),
            F.max("date").over(everything).alias("global_mark"),
            F.count(F.lit(1)).over(everything).alias("top_idx"),
        )
    )
    return (
        last.join(ordered, last.last_date == ordered.date)
        .where(F.col("last_date") < F.col("global_mark"))
        .select(
            "ticker",
            "last_date",
            "global_mark",
            (F.col("top_idx") - F.col("idx")).cast("bigint").alias("missed_dates"),
        )
    )


def lagging_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Tickers that a single global mark would skip, with the dates they miss."""
    return lagging_of(load_clean_bars(spark, root))


_ALL = features_sql()

CROSS_EVENTS_SQL = _ALL + """
SELECT ticker, date, CASE WHEN golden_cross THEN 'golden' ELSE 'death' END AS event,
       close, sma_50, sma_200
FROM features WHERE golden_cross OR death_cross"""

LATEST_SNAPSHOT_SQL = _ALL + """
SELECT * FROM features QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) = 1"""

SIGNAL_SUMMARY_SQL = _ALL + """
SELECT ticker, CAST(year(date) AS INTEGER) AS year, count(*) AS bars,
       count_if(buy_flag) AS buy_days, count_if(sell_flag) AS sell_days,
       count_if(golden_cross) AS golden_crosses, count_if(death_cross) AS death_crosses
FROM features GROUP BY ALL"""

SIGNAL_FORWARD_RETURNS_SQL = _ALL + """
, fwd AS (
  SELECT *, lead(close, 5) OVER w / close - 1 AS r5, lead(close, 20) OVER w / close - 1 AS r20
  FROM features WINDOW w AS (PARTITION BY ticker ORDER BY date)
), sig AS (
  SELECT 'buy' AS signal, * FROM fwd WHERE buy_flag
  UNION ALL SELECT 'sell', * FROM fwd WHERE sell_flag
  UNION ALL SELECT 'golden', * FROM fwd WHERE golden_cross
  UNION ALL SELECT 'death', * FROM fwd WHERE death_cross
), names AS (SELECT unnest(['buy', 'sell', 'golden', 'death']) AS signal)
SELECT n.signal, count(s.signal) AS signals, avg(s.r5) AS mean_return_5,
       avg(s.r20) AS mean_return_20,
       count_if(s.r5 > 0) / nullif(count(s.r5), 0) AS up_share_5
FROM names n LEFT JOIN sig s USING (signal) GROUP BY n.signal"""

BOLLINGER_BREAKOUTS_SQL = _ALL + """
SELECT ticker, date, CASE WHEN close > bollinger_upper THEN 'upper' ELSE 'lower' END AS band,
       close, bollinger_upper, bollinger_lower
FROM features WHERE close > bollinger_upper OR close < bollinger_lower"""

FEATURE_SLICE_SQL = _ALL + """
SELECT ticker, date, close, sma_20, sma_50, rsi, macd, signal_line,
       buy_flag, sell_flag, golden_cross, death_cross
FROM features
WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-09-12'
  AND (buy_flag OR sell_flag OR golden_cross OR death_cross)"""

LAGGING_TICKERS_SQL = _ALL + """
, last AS (SELECT ticker, max(date) AS last_date FROM clean GROUP BY ticker),
  g AS (SELECT max(date) AS global_mark FROM clean),
  d AS (SELECT DISTINCT date FROM clean)
SELECT l.ticker, l.last_date, g.global_mark,
       (SELECT count(*) FROM d WHERE d.date > l.last_date AND d.date <= g.global_mark)
         AS missed_dates
FROM last l, g WHERE l.last_date < g.global_mark"""
