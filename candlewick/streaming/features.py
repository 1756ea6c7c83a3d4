"""Features as bars land: per-ticker state carried across micro-batches and restarts.

Each landed row is cleaned on its own (no version rule). A cleaned row is accepted when its date
is later than every date of its ticker among cleaned rows that landed earlier; late bars and
restatements are dropped, as the daily run's date cutoff drops them. Accepted bars extend the
ticker's series in date order.

A landing time counts once it is complete: its rows are held in the ticker's state until bars that
landed more than ``delay`` later have been read. So it doesn't matter over how many files or
micro-batches a load is spread, and the newest landing waits for the next one.

Besides the held rows, one for each date of a landing time however often it was repeated, the state
per ticker is small and bounded: the last accepted date, the last 200 closes and volumes (enough for
the longest frame and the previous row's means) and the three EMA values.

A call into Python costs far more than the few new rows of one ticker. So tickers share a fixed number of
groups by hash, and one call works out the rows of all tickers in its group together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from candlewick.functions.numeric import finite
from candlewick.operators.series import HISTORY, averages, nearby_features
from candlewick.schema import FEATURE_COLUMNS, FEATURES
from candlewick.sources.bars import with_bar_date

#: Groups that tickers are dealt to; it must stay the same for the life of a checkpoint.
GROUPS = 1024

#: A day before all dates, and a number of days that no two dates are apart.
NEVER, AGES = -(1 << 33), 1 << 35

#: A ticker in its group's state: last accepted date in days, how many closes are kept, and its three averages.
SERIES = np.dtype([("last_day", "i8"), ("kept", "i8"), ("fast", "f8"), ("slow", "f8"), ("signal", "f8")])

#: A row in the group's state: its ticker's number, landing time in microseconds, date in days, and its values.
HELD = np.dtype(
    [("series", "i8"), ("landed", "i8"), ("day", "i8"), ("open", "f8"), ("high", "f8"), ("low", "f8"), ("close", "f8"), ("volume", "i8")]
)

#: Numbers are kept as bytes: as arrays, each would be converted on its own. Closes and volumes follow each other by ticker.
STATE = T.StructType(
    [T.StructField("tickers", T.ArrayType(T.StringType()))]
    + [T.StructField(name, T.BinaryType()) for name in ("series", "closes", "volumes", "held")]
)

OUTPUT = T.StructType(
    [T.StructField("landed", T.LongType()), T.StructField("day", T.LongType())]
    + [f for f in FEATURES.fields if f.name != "date"]
)


def clean_rows(landed: DataFrame) -> DataFrame:
    """Row-by-row cleaning of landed bars: complete, finite, non-zero close, adjusted prices."""
    o, h, l_, c, a = (finite(x) for x in ["open", "high", "low", "close", "adj_close"])
    complete = (
        o.isNotNull() & h.isNotNull() & l_.isNotNull() & c.isNotNull() & a.isNotNull()
        & F.col("volume").isNotNull() & (c != 0)
    )
    f = a / c
    return (
        with_bar_date(landed)
        .where(complete)
        .select(
            "ticker",
            "date",
            (o * f).alias("open"),
            (h * f).alias("high"),
            (l_ * f).alias("low"),
            (c * f).alias("close"),
            "volume",
            "ingested_at",
        )
    )


def _starts(*columns: np.ndarray) -> np.ndarray:
    """For each row of sorted columns, the first row with the same values."""
    new = np.zeros(len(columns[0]), bool)
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


def _once(rows: np.ndarray) -> np.ndarray:
    """One row per ticker, landing time and date, in that order: of differing ones the largest by value."""
    rows = rows[np.lexsort([rows[c] for c in reversed(HELD.names)])]
    first = _starts(rows["series"], rows["landed"], rows["day"])
    return rows[np.append(first[1:] != first[:-1], True)] if len(rows) else rows


def _accept(rows: np.ndarray, last_day: np.ndarray) -> np.ndarray:
    """Rows later than every date of their ticker that landed earlier, from ``_once``; they come in date order."""
    if not len(rows):
        return rows
    # Each ticker's days lie above those of the one before it, so one running maximum serves all.
    base = rows["series"] * AGES
    day, stored = base + rows["day"], base + last_day[rows["series"]]
    reached = np.concatenate([stored[:1], np.maximum.accumulate(day)])
    return rows[day > np.maximum(stored, reached[_starts(rows["series"], rows["landed"])])]


def _numbered(tickers: list, batches: Iterator[pd.DataFrame], rows: np.ndarray) -> np.ndarray:
    """The held rows and the batches' ones, once each; tickers not seen before are added to the list."""
    numbers, parts = {t: i for i, t in enumerate(tickers)}, [rows]
    for batch in batches:
        codes, names = pd.factorize(batch["ticker"])
        names = [*names, None] if (codes < 0).any() else names
        part = np.empty(len(batch), HELD)
        part["series"] = np.array([numbers.setdefault(t, len(numbers)) for t in names], "i8")[codes]
        for c in HELD.names[1:]:
            part[c] = batch[c].to_numpy()
        parts.append(part)
        if sum(map(len, parts[1:])) > len(parts[0]):
            parts = [_once(np.concatenate(parts))]
    tickers[:] = numbers
    return _once(np.concatenate(parts))


def advance(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Hold this batch's rows for one group of tickers; accept those of complete landing times, compute
    their features and update the state."""
    tickers, *kept = state.get if state.exists else ([], b"", b"", b"", b"")
    tickers = list(tickers)
    series, closes, volumes, held = (np.frombuffer(x, t) for x, t in zip(kept, (SERIES, "f8", "i8", HELD), strict=True))
    rows = _numbered(tickers, batches, held)
    series = np.concatenate([series, np.zeros(len(tickers) - len(series), SERIES)])
    series["last_day"][series["kept"] == 0] = NEVER
    watermark = state.getCurrentWatermarkMs()
    complete = rows["landed"] <= watermark * 1000
    new, held = _accept(rows[complete], series["last_day"]), rows[~complete]
    if len(new):
        macd, signal = np.empty(len(new)), np.empty(len(new))
        for k in np.split(np.arange(len(new)), np.flatnonzero(np.diff(new["series"])) + 1):
            s = series[new["series"][k[0]]]
            last = (float(s["fast"]), float(s["slow"]), float(s["signal"])) if s["kept"] else None
            macd[k], signal[k], (s["fast"], s["slow"], s["signal"]) = averages(new["close"][k], last)
            s["last_day"] = new["day"][k[-1]]
        # Every ticker's kept rows, and its new ones after them.
        owner = np.concatenate([np.repeat(np.arange(len(series)), series["kept"]), new["series"]])
        order = np.argsort(owner, kind="stable")
        owner, fresh = owner[order], order >= len(closes)
        closes, volumes = np.concatenate([closes, new["close"]])[order], np.concatenate([volumes, new["volume"]])[order]
        place = np.arange(len(owner)) - _starts(owner)
        found = {name: values[fresh] for name, values in nearby_features(closes, volumes, place).items()}
        found |= {name: new[name] for name in HELD.names[1:]} | {"macd": macd, "signal_line": signal}
        count = np.bincount(owner, minlength=len(series))
        recent = place >= count[owner] - HISTORY
        closes, volumes, series["kept"] = closes[recent], volumes[recent], np.minimum(count, HISTORY)
        yield pd.DataFrame({"ticker": np.array(tickers, object)[new["series"]], **found}, columns=OUTPUT.names)
    state.update((tickers, *(x.tobytes() for x in (series, closes, volumes, held))))
    if len(held):
        state.setTimeoutTimestamp(max(int(held["landed"].min()) // 1000, watermark) + 1)


def feature_stream(landed: DataFrame, delay: str = "1 hour") -> DataFrame:
    """A streaming DataFrame of feature rows (plus ``ingested_at``) for accepted bars.

    ``delay`` is how long after a landing time, measured in landing times, its files may appear.
    Rows without a date or a landing time have no place in the order and are dropped.
    """
    rows = clean_rows(landed).where("date IS NOT NULL AND ingested_at IS NOT NULL")
    features = (
        rows.withWatermark("ingested_at", delay)
        .withColumns({"landed": F.unix_micros("ingested_at"), "day": F.unix_date("date").cast("long")})
        .drop("date")
        .withColumn("group", F.pmod(F.hash("ticker"), F.lit(GROUPS)))
        .groupBy("group")
        .applyInPandasWithState(advance, OUTPUT, STATE, "append", GroupStateTimeout.EventTimeTimeout)
    )
    dated = features.withColumn("date", F.date_from_unix_date(F.col("day").cast("int")))
    return dated.select(*FEATURE_COLUMNS, F.timestamp_micros("landed").alias("ingested_at"))


def crosses(features: DataFrame) -> DataFrame:
    """Golden and death cross alerts from feature rows."""
    return features.where(F.col("golden_cross") | F.col("death_cross")).select(
        "ticker",
        "date",
        F.when(F.col("golden_cross"), F.lit("golden")).otherwise(F.lit("death")).alias("event"),
        "close",
        "sma_50",
        "sma_200",
        "ingested_at",
    )
