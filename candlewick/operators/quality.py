"""Batch quality checks: a missing date, a repeated (ticker, date) key and a non-positive close.

All three are computed by one partial aggregate on the key followed by one global aggregate, so
a key repeated on a third of the rows is combined before any shuffle. Only the three counts reach
the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHECKS = ["null_date", "duplicate_key", "close_positive"]


class QualityGateError(ValueError):
    """Raised when a batch fails a check; ``check`` names the first failed one.

    ``stage`` is the folder of the rejected batch, if it was staged.
    """

    stage: str | None = None

    def __init__(self, check: str, violations: int):
        self.check = check
        self.violations = violations
        super().__init__(f"quality check {check} failed: {violations} violating rows")


def non_positive(close: str = "close"):
    """close <= 0; a NULL or NaN close passes."""
    c = F.col(close)
    return c.isNotNull() & ~F.isnan(c) & (c <= 0)


def key_counts(
    batch: DataFrame,
    keys: Sequence[str] = ("ticker", "date"),
    date: str = "date",
    close: str = "close",
    extra: Sequence[str] = (),
) -> DataFrame:
    """Per key: rows, rows with a NULL date and rows with a non-positive close.

    Grouping treats NULL keys as equal, as the duplicate rule requires.
    """
    return batch.groupBy(*keys, *extra).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(date).isNull()).alias("nd"),
        F.count_if(non_positive(close)).alias("np"),
    )


def fault_counts(
    batch: DataFrame,
    keys: Sequence[str] = ("ticker", "date"),
    date: str = "date",
    close: str = "close",
    by: Sequence[str] = (),
) -> DataFrame:
    """rows, null_dates, duplicate_rows (rows beyond the first per key) and non_positive_closes.

    With ``by`` (columns that are part of the key) the counts are per group, else one row.
    """
    k = key_counts(batch, [*by, *[c for c in keys if c not in by]], date, close)
    zero = F.lit(0).cast("bigint")
    return k.groupBy(*by).agg(
        F.coalesce(F.sum("n"), zero).alias("rows"),
        F.coalesce(F.sum("nd"), zero).alias("null_dates"),
        F.coalesce(F.sum(F.col("n") - 1), zero).alias("duplicate_rows"),
        F.coalesce(F.sum("np"), zero).alias("non_positive_closes"),
    )


def quality_report(batch: DataFrame, keys: Sequence[str] = ("ticker", "date")) -> DataFrame:
    """The three checks in order: check, position, violations, passed and blocking.

    ``blocking`` is true only for the first failed check; a batch with any failure is rejected.
    """
    c = fault_counts(batch, keys)
    counts = [F.col(x) for x in ["null_dates", "duplicate_rows", "non_positive_closes"]]
    rows = []
    for i, name in enumerate(CHECKS):
        earlier_passed = F.lit(True)
        for prev in counts[:i]:
            earlier_passed = earlier_passed & (prev == 0)
        rows.append(
            F.struct(
                F.lit(name).alias("check"),
                F.lit(i + 1).alias("position"),
                counts[i].cast("bigint").alias("violations"),
                (counts[i] == 0).alias("passed"),
                ((counts[i] > 0) & earlier_passed).alias("blocking"),
            )
        )
    return c.select(F.inline(F.array(*rows)))


def first_failure(batch: DataFrame, keys: Sequence[str] = ("ticker", "date")) -> tuple[str, int] | None:
    """The first failed check and its violations, or None; collects one row of counts."""
    row = fault_counts(batch, keys).first()
    counts = [row["null_dates"], row["duplicate_rows"], row["non_positive_closes"]]
    for name, n in zip(CHECKS, counts):
        if n:
            return name, int(n)
    return None


def validate(batch: DataFrame, keys: Sequence[str] = ("ticker", "date")) -> None:
    """Raise ``QualityGateError`` naming the first failed check; a clean batch passes silently."""
    failure = first_failure(batch, keys)
    if failure is not None:
        raise QualityGateError(*failure)
