"""Signal predicates. Comparisons with NULL are false, so a flag is never NULL.

Two values compare as equal when their difference rounded to TIE_PLACES decimals is 0, so that
floating-point noise in two means of the same prices cannot fire or hide a signal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIE_PLACES = 9


def _diff(a: Column, b: Column | float) -> Column:
    b = b if isinstance(b, Column) else F.lit(float(b))
    return F.round(a - b, TIE_PLACES)


def above(a: Column, b: Column | float) -> Column:
    return _diff(a, b) > 0


def below(a: Column, b: Column | float) -> Column:
    return _diff(a, b) < 0


def at_or_above(a: Column, b: Column | float) -> Column:
    return _diff(a, b) >= 0


def at_or_below(a: Column, b: Column | float) -> Column:
    return _diff(a, b) <= 0


def flag(cond: Column) -> Column:
    """A comparison with a NULL is false."""
    return F.coalesce(cond, F.lit(False))


def buy_flag(fast: Column, slow: Column, rsi: Column, oversold: float = 30.0) -> Column:
    """Oversold in an uptrend: fast mean above slow mean and RSI below the threshold."""
    return flag(above(fast, slow) & below(rsi, oversold))


def sell_flag(fast: Column, slow: Column, rsi: Column, overbought: float = 70.0) -> Column:
    """Overbought in a downtrend: fast mean below slow mean and RSI above the threshold."""
    return flag(below(fast, slow) & above(rsi, overbought))


def cross_above(a: Column, b: Column, prev_a: Column, prev_b: Column) -> Column:
    """a is above b now and was at or below it on the previous row (golden cross)."""
    return flag(above(a, b) & at_or_below(prev_a, prev_b))


def cross_below(a: Column, b: Column, prev_a: Column, prev_b: Column) -> Column:
    """a is below b now and was at or above it on the previous row (death cross)."""
    return flag(below(a, b) & at_or_above(prev_a, prev_b))
