"""Quality faults per landing day, counted as bars arrive.

Two chained event-time aggregations: first per (landing day, ticker, date), which counts rows,
missing dates and non-positive closes per key, then per landing day, which adds them up and
counts the rows beyond the first per key. Each landing day is emitted once the watermark on
``ingested_at`` has passed it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.dates import utc_date
from candlewick.operators.quality import non_positive
from candlewick.sources.bars import with_bar_date


def quality_stream(landed: DataFrame, delay: str = "1 hour") -> DataFrame:
    keyed = (
        with_bar_date(landed)
        .withWatermark("ingested_at", delay)
        .groupBy(F.window("ingested_at", "1 day").alias("landing"), "ticker", "date")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("date").isNull()).alias("nd"),
            F.count_if(non_positive("close")).alias("np"),
        )
    )
    per_day = keyed.groupBy(F.window(F.window_time("landing"), "1 day").alias("day")).agg(
        F.sum("n").alias("rows"),
        F.sum("nd").alias("null_dates"),
        F.sum(F.col("n") - 1).alias("duplicate_rows"),
        F.sum("np").alias("non_positive_closes"),
    )
    return per_day.select(
        utc_date(F.col("day.start")).alias("landing_day"),
        F.col("rows").cast("bigint").alias("rows"),
        F.col("null_dates").cast("bigint").alias("null_dates"),
        F.col("duplicate_rows").cast("bigint").alias("duplicate_rows"),
        F.col("non_positive_closes").cast("bigint").alias("non_positive_closes"),
    )
