"""Reference SQL for clean bars and features, for DuckDB over the landed tables.

It restates the definitions with plain window functions and a recursive EMA, one step per row,
so that tests can compare the Spark plans against an independent formulation.
"""

from __future__ import annotations

# The version rule and cleaning of clean_bars: latest ingested_at per (ticker, date), ties to
# the largest values, then complete and finite rows with a non-zero close, adjusted by
# adj_close / close.
CLEAN_BARS_CTE = """
landed AS (
  SELECT ticker, CAST(bar_ts AS DATE) AS date, open, high, low, close, adj_close, volume,
         ingested_at
  FROM price_history
), latest AS (
  SELECT * FROM landed
  QUALIFY row_number() OVER (
    PARTITION BY ticker, date
    ORDER BY ingested_at DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
             close DESC NULLS LAST, adj_close DESC NULLS LAST, volume DESC NULLS LAST) = 1
), clean AS (
  SELECT ticker, date,
         open * (adj_close / close) AS open,
         high * (adj_close / close) AS high,
         low * (adj_close / close) AS low,
         close * (adj_close / close) AS close,
         volume
  FROM latest
  WHERE isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
    AND isfinite(adj_close) AND volume IS NOT NULL AND close <> 0
)"""

CLEAN_BARS_SQL = f"WITH {CLEAN_BARS_CTE}\nSELECT * FROM clean"


def features_cte(source: str = "clean") -> str:
    """CTEs ending in ``features`` over a bar relation named ``source``."""
    return f"""
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) - 1 AS i,
         lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close
  FROM {source}
), step AS (
  SELECT *, close / prev_close - 1 AS ret,
         coalesce(close - prev_close, 0.0) AS d
  FROM numbered
), rolled AS (
  SELECT *,
    CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS sma_20,
    CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS sma_50,
    CASE WHEN count(close) OVER w200 = 200 THEN avg(close) OVER w200 END AS sma_200,
    CASE WHEN count(close) OVER w20 = 20 THEN stddev_samp(close) OVER w20 END AS sd_20,
    CASE WHEN count(ret) OVER w20 = 20 THEN stddev_samp(ret) OVER w20 END AS volatility_20,
    CASE WHEN count(*) OVER w14 = 14
         THEN avg(CASE WHEN d > 0 THEN d ELSE 0.0 END) OVER w14 END AS g,
    CASE WHEN count(*) OVER w14 = 14
         THEN avg(CASE WHEN d < 0 THEN -d ELSE 0.0 END) OVER w14 END AS l,
    CASE WHEN count(volume) OVER w20 = 20 THEN avg(CAST(volume AS DOUBLE)) OVER w20 END
      AS vol_ma_20
  FROM step
  WINDOW w20 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
         w200 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW),
         w14 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
), ema AS MATERIALIZED (
  SELECT ticker, i, close AS e12, close AS e26, 0.0::DOUBLE AS sig
  FROM numbered WHERE i = 0
  UNION ALL
  SELECT n.ticker, n.i,
         e.e12 + (2.0 / 13.0) * (n.close - e.e12),
         e.e26 + (2.0 / 27.0) * (n.close - e.e26),
         e.sig + 0.2 * ((e.e12 + (2.0 / 13.0) * (n.close - e.e12))
                        - (e.e26 + (2.0 / 27.0) * (n.close - e.e26)) - e.sig)
  FROM ema e JOIN numbered n ON n.ticker = e.ticker AND n.i = e.i + 1
), features AS (
  SELECT r.ticker, r.date, r.open, r.high, r.low, r.close, r.volume,
    r.sma_20, r.sma_50, r.sma_200, r.volatility_20,
    CASE WHEN r.l > 0 THEN 100 - 100 / (1 + r.g / r.l) WHEN r.g > 0 THEN 100.0 END AS rsi,
    e.e12 - e.e26 AS macd, e.sig AS signal_line,
    r.sma_20 + 2 * r.sd_20 AS bollinger_upper, r.sma_20 - 2 * r.sd_20 AS bollinger_lower,
    r.vol_ma_20,
    coalesce(round(r.sma_20 - r.sma_50, 9) > 0 AND round(
      CASE WHEN r.l > 0 THEN 100 - 100 / (1 + r.g / r.l) WHEN r.g > 0 THEN 100.0 END - 30, 9) < 0,
      false) AS buy_flag,
    coalesce(round(r.sma_20 - r.sma_50, 9) < 0 AND round(
      CASE WHEN r.l > 0 THEN 100 - 100 / (1 + r.g / r.l) WHEN r.g > 0 THEN 100.0 END - 70, 9) > 0,
      false) AS sell_flag,
    coalesce(round(r.sma_50 - r.sma_200, 9) > 0 AND round(
      lag(r.sma_50) OVER p - lag(r.sma_200) OVER p, 9) <= 0, false) AS golden_cross,
    coalesce(round(r.sma_50 - r.sma_200, 9) < 0 AND round(
      lag(r.sma_50) OVER p - lag(r.sma_200) OVER p, 9) >= 0, false) AS death_cross
  FROM rolled r JOIN ema e ON e.ticker = r.ticker AND e.i = r.i
  WINDOW p AS (PARTITION BY r.ticker ORDER BY r.date)
)"""


def features_sql(where: str = "TRUE") -> str:
    """Features over the clean bars that satisfy ``where`` (a condition on ``date``)."""
    return (
        f"WITH RECURSIVE {CLEAN_BARS_CTE}, ranged AS (SELECT * FROM clean WHERE {where}),"
        f"{features_cte('ranged')}"
    )


STOCK_FEATURES_SQL = features_sql() + "\nSELECT * FROM features"
