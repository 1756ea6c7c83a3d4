"""Daily bars from the tick feed as a stream, each day emitted once it can no longer change.

A print counts for the UTC date of its execution only if it was received before that date's
end plus the allowed lateness. The event-time watermark trails the latest execution time by a
day plus the lateness, so no counting print is ever behind it; a day's bar is final, and
emitted, once the watermark has passed the day's end.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.dates import utc_date

_DAY = 86_400_000_000
_HOUR = 3_600_000_000


def counting_prints(trades: DataFrame, lateness_hours: float = 1.0) -> DataFrame:
    """Prints received before their UTC date's end plus the lateness; late prints are dropped."""
    day_start = F.floor(F.unix_micros("trade_ts") / F.lit(_DAY)) * F.lit(_DAY)
    cutoff = F.timestamp_micros(day_start + F.lit(_DAY + int(lateness_hours * _HOUR)))
    return trades.where(F.col("received_at") < cutoff)


def daily_bar_stream(trades: DataFrame, lateness_hours: float = 1.0) -> DataFrame:
    """Streaming OHLCV bars per ticker and UTC date, in append mode."""
    delay = f"{ceil((24 + lateness_hours) * 60)} minutes"
    prints = (
        trades.withWatermark("trade_ts", delay)
        .transform(lambda df: counting_prints(df, lateness_hours))
        .dropDuplicates(["trade_id", "trade_ts"])
    )
    # Prints without a price still move event time forward but never enter a bar; the price
    # condition sits inside the aggregates (not in a filter, which would run before the
    # watermark), and days whose prints all lack a price are dropped after aggregation.
    priced = F.col("price").isNotNull()
    order = F.when(priced, F.struct("trade_ts", "trade_id"))
    bars = prints.groupBy("ticker", F.window("trade_ts", "1 day").alias("day")).agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum(F.when(priced, F.col("size"))).alias("volume"),
        F.count("price").alias("__priced"),
    )
    return bars.where(F.col("__priced") > 0).select(
        "ticker",
        utc_date(F.col("day.start")).alias("date"),
        "open",
        "high",
        "low",
        "close",
        "volume",
    )
