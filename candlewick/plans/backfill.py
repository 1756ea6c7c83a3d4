"""What to ask the provider for again: trading dates on which a listed ticker has no clean bar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.functions.windows import series
from candlewick.plans.features_sql import CLEAN_BARS_CTE
from candlewick.sources.bars import clean_bars, with_bar_date
from candlewick.sources.tables import read_table


def missing_ranges(landed: DataFrame, listings: DataFrame) -> DataFrame:
    """One row per ticker and unbroken run of trading dates without a clean bar.

    Trading dates are those on which any ticker has a clean bar, numbered in order. A ticker should have
    one on each from listed_on until the day before delisted_on. `landed_dates` counts the run's dates for
    which rows came but none was complete.

    Gaps are found between neighbouring bars, so the work grows with the bars there are and not with
    tickers times dates. The calendar has at most one row per day.
    """
    clean = clean_bars(landed).select("ticker", "date")
    calendar = clean.select("date").distinct().withColumn("day", F.row_number().over(Window.orderBy("date")))
    dates = calendar.agg(F.array_sort(F.collect_list("date"))).scalar()
    before = lambda date: F.size(F.filter("dates", lambda d: d < F.col(date)))
    listed = listings.withColumn("dates", dates).select(
        "ticker",
        before("listed_on").alias("opening"),
        F.when(F.col("delisted_on").isNull(), F.size("dates")).otherwise(before("delisted_on")).alias("closing"),
    )

    came = clean.withColumn("clean", F.lit(1)).unionByName(with_bar_date(landed).select("ticker", "date", F.lit(0).alias("clean")))
    came = came.groupBy("ticker", "date").agg(F.max("clean").alias("clean")).join(calendar, "date")
    # A closing bar after each ticker's last date ends a gap there.
    ends = listed.select("ticker", F.lit(1).alias("clean"), (F.col("closing") + 1).alias("day"), "opening", "closing")
    bars = came.join(listed, "ticker").where((F.col("day") > F.col("opening")) & (F.col("day") <= F.col("closing")))
    bars = bars.select("ticker", "clean", "day", "opening", "closing").unionByName(ends)

    w = series(order="day")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    incomplete = bars.withColumn("incomplete", F.sum(1 - F.col("clean")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    on_clean = lambda c: F.max(F.when(F.col("clean") == 1, F.col(c))).over(earlier)
    gaps = incomplete.withColumns({"last": F.coalesce(on_clean("day"), "opening"), "known": F.coalesce(on_clean("incomplete"), F.lit(0))})
    gaps = gaps.where((F.col("clean") == 1) & (F.col("day") > F.col("last") + 1))
    return gaps.select(
        "ticker",
        F.get(dates, F.col("last")).alias("from_date"),
        F.get(dates, F.col("day") - 2).alias("to_date"),
        (F.col("day") - F.col("last") - 1).cast("bigint").alias("missing_dates"),
        (F.col("incomplete") - F.col("known")).cast("bigint").alias("landed_dates"),
    )


def backfill_requests(spark: SparkSession, root: str) -> DataFrame:
    """The date ranges to request again, for every listed ticker."""
    return missing_ranges(read_table(spark, root, "price_history"), read_table(spark, root, "listings"))


BACKFILL_REQUESTS_SQL = f"""
WITH {CLEAN_BARS_CTE}, days AS (
  SELECT date, row_number() OVER (ORDER BY date) AS day FROM (SELECT DISTINCT date FROM clean)
), missing AS (
  SELECT l.ticker, d.date, d.day - row_number() OVER (PARTITION BY l.ticker ORDER BY d.day) AS run,
         EXISTS (FROM landed x WHERE x.ticker = l.ticker AND x.date = d.date) AS came
  FROM listings l JOIN days d ON d.date >= l.listed_on AND (l.delisted_on IS NULL OR d.date < l.delisted_on)
  WHERE NOT EXISTS (FROM clean c WHERE c.ticker = l.ticker AND c.date = d.date)
)
SELECT ticker, min(date) AS from_date, max(date) AS to_date, count(*) AS missing_dates,
       count_if(came)::BIGINT AS landed_dates
FROM missing GROUP BY ticker, run"""
