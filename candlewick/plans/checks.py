"""Quality jobs over landed bars: the three batch checks, the gate and a per-ticker report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.dates import utc_instant
from candlewick.operators.quality import fault_counts, non_positive, quality_report
from candlewick.sources.bars import with_bar_date
from candlewick.sources.tables import read_table


def landed_batch(spark: SparkSession, root: str) -> DataFrame:
    """Every landed row with ``date``, the calendar date of ``bar_ts``."""
    return with_bar_date(read_table(spark, root, "price_history"))


def null_dates_of(batch: DataFrame) -> DataFrame:
    """One row: all rows, rows with a NULL date, and whether there are none."""
    return batch.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("date").isNull()).alias("null_dates"),
    ).withColumn("passed", F.col("null_dates") == 0)


def duplicate_keys_of(batch: DataFrame) -> DataFrame:
    """(ticker, date) keys on more than one row, with their row count; NULLs compare equal."""
    return (
        batch.groupBy("ticker", "date")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def non_positive_closes_of(batch: DataFrame) -> DataFrame:
    """Rows whose close is zero or negative; a NULL or NaN close passes."""
    return batch.where(non_positive("close")).select("ticker", "date", "close", "ingested_at")


def check_null_date(spark: SparkSession, root: str) -> DataFrame:
    return null_dates_of(landed_batch(spark, root))


def check_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_keys_of(landed_batch(spark, root))


def check_close_positive(spark: SparkSession, root: str) -> DataFrame:
    return non_positive_closes_of(landed_batch(spark, root))


def quality_gate(spark: SparkSession, root: str, day: str = "2025-09-12") -> DataFrame:
    """The three checks over the rows that landed on one UTC day, in order, with the blocker."""
    # Plain bounds on the column let the scan skip files and row groups of other days.
    start, end = utc_instant(day), utc_instant(str(dt.date.fromisoformat(day) + dt.timedelta(days=1)))
    landed = landed_batch(spark, root).where((F.col("ingested_at") >= start) & (F.col("ingested_at") < end))
    return quality_report(landed)


def bars_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker: rows, NULL dates, rows repeating a (ticker, date), non-positive closes."""
    return fault_counts(landed_batch(spark, root), by=["ticker"])


CHECK_NULL_DATE_SQL = """
SELECT count(*) AS rows, count(*) FILTER (WHERE bar_ts IS NULL) AS null_dates,
       count(*) FILTER (WHERE bar_ts IS NULL) = 0 AS passed
FROM price_history"""

CHECK_DUPLICATE_KEYS_SQL = """
SELECT ticker, CAST(bar_ts AS DATE) AS date, count(*) AS rows
FROM price_history GROUP BY ALL HAVING count(*) > 1"""

CHECK_CLOSE_POSITIVE_SQL = """
SELECT ticker, CAST(bar_ts AS DATE) AS date, close, ingested_at
FROM price_history WHERE close <= 0 AND NOT isnan(close)"""

QUALITY_GATE_SQL = """
WITH b AS (
  SELECT ticker, CAST(bar_ts AS DATE) AS date, close FROM price_history
  WHERE CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) = DATE '2025-09-12'
), k AS (
  SELECT ticker, date, count(*) AS n, count(*) FILTER (WHERE date IS NULL) AS nd,
         count(*) FILTER (WHERE close <= 0 AND NOT isnan(close)) AS np
  FROM b GROUP BY ALL
), c AS (
  SELECT coalesce(sum(nd), 0) AS v1, coalesce(sum(n - 1), 0) AS v2, coalesce(sum(np), 0) AS v3
  FROM k
)
SELECT 'null_date' AS "check", 1 AS position, v1 AS violations, v1 = 0 AS passed,
       v1 > 0 AS blocking FROM c
UNION ALL SELECT 'duplicate_key', 2, v2, v2 = 0, v2 > 0 AND v1 = 0 FROM c
UNION ALL SELECT 'close_positive', 3, v3, v3 = 0, v3 > 0 AND v1 = 0 AND v2 = 0 FROM c"""

BARS_QUALITY_REPORT_SQL = """
WITH k AS (
  SELECT ticker, CAST(bar_ts AS DATE) AS date, count(*) AS n,
         count(*) FILTER (WHERE bar_ts IS NULL) AS nd,
         count(*) FILTER (WHERE close <= 0 AND NOT isnan(close)) AS np
  FROM price_history GROUP BY ALL
)
SELECT ticker, sum(n) AS rows, sum(nd) AS null_dates, sum(n - 1) AS duplicate_rows,
       sum(np) AS non_positive_closes
FROM k GROUP BY ticker"""
