"""Back-tests of the signals: trades on the crosses, and forward returns by year and sector."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.functions.windows import lead, series, shift
from candlewick.operators.indicators import with_forward_returns
from candlewick.plans.features_sql import features_sql
from candlewick.plans.indicators import load_features
from candlewick.plans.reports import SIGNALS
from candlewick.sources.tables import read_table


def trades_of(features: DataFrame) -> DataFrame:
    """Every purchase after a golden cross, with the sale after the next death cross.

    Orders are filled at the next row's open. After a golden cross the ticker is held and after a death
    cross it isn't, so a cross counts only if it differs from the one before it, and the first must be
    golden; a cross on the last row finds no later price. A ticker that is never sold again has a null
    exit_date and is valued at its last close. All windows share the exchange on ticker, and after the
    first only rows with a cross remain.
    """
    w = series()
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled = features.select(
        "ticker",
        "date",
        "golden_cross",
        "death_cross",
        lead("date", w).alias("fill_date"),
        lead("open", w).alias("fill_price"),
        (F.row_number().over(w) + 1).cast("bigint").alias("fill_row"),
        F.last("close").over(whole).alias("last_close"),
        F.count(F.lit(1)).over(whole).alias("last_row"),
    ).where((F.col("golden_cross") | F.col("death_cross")) & F.col("fill_date").isNotNull())
    turns = filled.withColumn("before", shift("golden_cross", w)).where(F.col("golden_cross") != F.coalesce("before", F.lit(False)))
    sold = {f"sale_{c}": lead(f"fill_{c}", w) for c in ("date", "price", "row")}
    bought = turns.withColumns(sold).where("golden_cross")
    exit_price = F.when(F.col("sale_date").isNull(), F.col("last_close")).otherwise(F.col("sale_price"))
    return bought.select(
        "ticker",
        F.col("fill_date").alias("entry_date"),
        F.col("fill_price").alias("entry_price"),
        F.col("sale_date").alias("exit_date"),
        exit_price.alias("exit_price"),
        (F.try_divide(exit_price, F.col("fill_price")) - 1).alias("trade_return"),
        (F.coalesce("sale_row", "last_row") - F.col("fill_row")).alias("bars_held"),
    )


def cross_strategy_backtest(spark: SparkSession, root: str) -> DataFrame:
    """What would buying after golden crosses and selling after death crosses have returned?"""
    return trades_of(load_features(spark, root))


def forward_returns_by_year(features: DataFrame, listings: DataFrame, horizons: Sequence[int] = (5, 20)) -> DataFrame:
    """Forward returns after each signal, per calendar year of the signal and sector of the ticker.

    Every year and sector with a feature row has one row per signal. Tickers without a listing or sector
    form a group of their own. Returns look ahead over the ticker's whole series, past the end of a year.
    """
    near, far = horizons
    sectors = listings.select("ticker", "sector")
    rows = with_forward_returns(features, horizons).join(sectors, "ticker", "left")
    r1, r2 = F.col(f"fwd_return_{near}"), F.col(f"fwd_return_{far}")
    measured = [
        F.struct(
            F.lit(name).alias("signal"),
            F.count_if(flag).alias("signals"),
            F.avg(F.when(F.col(flag), r1)).alias(f"mean_return_{near}"),
            F.avg(F.when(F.col(flag), r2)).alias(f"mean_return_{far}"),
            F.try_divide(F.count_if(F.col(flag) & (r1 > 0)), F.count(F.when(F.col(flag), r1))).alias(f"up_share_{near}"),
        )
        for name, flag in SIGNALS
    ]
    by = rows.groupBy(F.year("date").alias("year"), "sector").agg(F.array(*measured).alias("signals"))
    return by.select("year", "sector", F.inline("signals"))


def signal_forward_returns_by_year(spark: SparkSession, root: str) -> DataFrame:
    """In which years and sectors did the four signals work?"""
    return forward_returns_by_year(load_features(spark, root), read_table(spark, root, "listings"))


# Walks through each ticker's rows one by one, so that holding and selling follow the rules literally.
CROSS_STRATEGY_BACKTEST_SQL = features_sql() + """
, row_by_row AS (
  SELECT *, row_number() OVER p AS n, count(*) OVER (PARTITION BY ticker) AS rows
  FROM features WINDOW p AS (PARTITION BY ticker ORDER BY date)
), state AS (
  SELECT ticker, n, false AS held, golden_cross AND rows > 1 AS buy, false AS sell
  FROM row_by_row WHERE n = 1
  UNION ALL
  SELECT r.ticker, r.n, (s.held OR s.buy) AND NOT s.sell,
         r.golden_cross AND r.n < r.rows AND NOT ((s.held OR s.buy) AND NOT s.sell),
         r.death_cross AND r.n < r.rows AND (s.held OR s.buy) AND NOT s.sell
  FROM state s JOIN row_by_row r ON r.ticker = s.ticker AND r.n = s.n + 1
), entries AS (
  SELECT s.ticker, s.n + 1 AS entry,
         (SELECT min(x.n) + 1 FROM state x WHERE x.ticker = s.ticker AND x.n > s.n AND x.sell) AS sale
  FROM state s WHERE s.buy
)
SELECT e.ticker, a.date AS entry_date, a.open AS entry_price, b.date AS exit_date,
       coalesce(b.open, z.close) AS exit_price,
       coalesce(b.open, z.close) / nullif(a.open, 0) - 1 AS trade_return,
       coalesce(e.sale, z.n) - e.entry AS bars_held
FROM entries e
JOIN row_by_row a ON a.ticker = e.ticker AND a.n = e.entry
JOIN row_by_row z ON z.ticker = e.ticker AND z.n = z.rows
LEFT JOIN row_by_row b ON b.ticker = e.ticker AND b.n = e.sale"""

SIGNAL_FORWARD_RETURNS_BY_YEAR_SQL = features_sql() + """
, fwd AS (
  SELECT f.*, l.sector, CAST(year(f.date) AS INTEGER) AS year,
         lead(f.close, 5) OVER w / f.close - 1 AS r5, lead(f.close, 20) OVER w / f.close - 1 AS r20
  FROM features f LEFT JOIN listings l USING (ticker)
  WINDOW w AS (PARTITION BY f.ticker ORDER BY f.date)
), sig AS (
  SELECT year, sector, 'buy' AS signal, buy_flag AS flag, r5, r20 FROM fwd
  UNION ALL SELECT year, sector, 'sell', sell_flag, r5, r20 FROM fwd
  UNION ALL SELECT year, sector, 'golden', golden_cross, r5, r20 FROM fwd
  UNION ALL SELECT year, sector, 'death', death_cross, r5, r20 FROM fwd
)
SELECT year, sector, signal, count_if(flag) AS signals, avg(r5) FILTER (WHERE flag) AS mean_return_5,
       avg(r20) FILTER (WHERE flag) AS mean_return_20,
       count_if(flag AND r5 > 0) / nullif(count(r5) FILTER (WHERE flag), 0) AS up_share_5
FROM sig GROUP BY ALL"""
