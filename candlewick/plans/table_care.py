"""Care for a stored feature table: add indicators to its history, and compare it with current data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.plans.analytics import beta_of, sharpe_of, true_range_of
from candlewick.plans.features import dealt, stock_features
from candlewick.schema import FLAG_COLUMNS
from candlewick.sources.bars import clean_bars
from candlewick.sources.feature_table import FeatureTable

#: Prices are equal if they differ by at most this share; stored ones may have been computed in another order.
TOLERANCE = 1e-9

KEY = ["ticker", "date"]

#: Bytes of the stored table's files that one task compares: some 400,000 rows.
TASK_BYTES = 64 << 20


def add_columns(table: FeatureTable, values: DataFrame) -> DataFrame:
    """Give the stored rows new number columns, matched by ticker and date, and return the whole table.

    ``values`` has one row per ticker and date. Stored rows without one get NULL; stored columns keep their
    values. Columns that the table already has are left alone, so repeating the job writes nothing. The
    widened table is a new version: readers see the old table or the new one, and those that select the
    old columns go on as before.
    """
    stored = table.read()
    if stored is None:
        raise ValueError("there is no table to extend")
    new = [c for c in values.columns if c not in stored.columns]
    if new:
        wide = stored.join(values.select(*KEY, *new), KEY, "left")
        table.replace(wide, [*table.added_columns(), *new])
    return table.read()


def extend_with_risk(landed: DataFrame, table: FeatureTable) -> DataFrame:
    """Add the average true range, the Sharpe ratio and the beta to the market to all stored rows."""
    # Every indicator reads the clean bars, so they are kept in the order that all of them need.
    bars = clean_bars(landed).repartition("ticker").sortWithinPartitions(*KEY).persist()
    try:
        ranges = true_range_of(bars).drop("true_range")
        return add_columns(table, ranges.join(sharpe_of(bars), KEY).join(beta_of(bars), KEY))
    finally:
        bars.unpersist()


def _differ(column: str) -> Column:
    """Whether a stored price is another than the current one; two missing ones are the same."""
    a, b = F.col(f"stored.{column}"), F.col(f"current.{column}")
    near = F.abs(a - b) <= F.greatest(F.abs(a), F.abs(b)) * F.lit(TOLERANCE)
    return ~(a.eqNullSafe(b) | F.coalesce(near, F.lit(False)))


def audit(stored: DataFrame, current: DataFrame, task_bytes: int = TASK_BYTES) -> DataFrame:
    """Rows in which a feature table disagrees with features computed from current data.

    ``finding`` is 'missing' (not stored), 'orphaned' (stored, but there is no such bar now) or 'changed'
    (prices, volume or a flag differ; indicators aren't compared, as they depend on each run's history).
    ``signals_changed`` tells whether a flag differs, where an absent row has none set. Both sides have one
    row per ticker and date. Only the compared columns are read and shuffled. One task compares up to
    ``task_bytes`` of the stored files, or more if Spark's own number of tasks is enough for that.
    """
    compared = ["open", "high", "low", "close", "volume", *FLAG_COLUMNS]
    side = lambda rows, name: rows.select(*KEY, F.struct(*compared).alias(name))
    both = dealt(side(stored, "stored"), task_bytes, *KEY).join(side(current, "current"), KEY, "full")
    flag = lambda name, c: F.coalesce(F.col(f"{name}.{c}"), F.lit(False))
    signals = F.lit(False)
    for c in FLAG_COLUMNS:
        signals = signals | (flag("stored", c) != flag("current", c))
    numbers = ~F.col("stored.volume").eqNullSafe(F.col("current.volume"))
    for c in compared[:4]:
        numbers = numbers | _differ(c)
    finding = F.when(F.col("stored").isNull(), "missing").when(F.col("current").isNull(), "orphaned").when(numbers | signals, "changed")
    return both.select(
        *KEY,
        finding.alias("finding"),
        F.col("stored.close").alias("stored_close"),
        F.col("current.close").alias("current_close"),
        signals.alias("signals_changed"),
    ).where("finding is not null")


def audit_table(landed: DataFrame, table: FeatureTable) -> DataFrame:
    """Compare a stored table with features over all clean bars of the landed data."""
    return audit(table.read(), stock_features(clean_bars(landed)))
