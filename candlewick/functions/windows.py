"""Trailing row-frame aggregates over one series per key.

Every frame counts rows, not days, so a gap in the calendar closes up. A frame that does not yet
hold n non-NULL values gives NULL instead of a partial aggregate.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def series(key: str = "ticker", order: str | list[str] = "date") -> WindowSpec:
    """One series per key, ordered by one or more columns."""
    return Window.partitionBy(key).orderBy(order)


def trailing(w: WindowSpec, n: int) -> WindowSpec:
    """This row and the n - 1 rows before it."""
    return w.rowsBetween(-(n - 1), Window.currentRow)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full(c: Column | str, n: int, w: WindowSpec) -> Column:
    """True when the trailing n-row frame holds n non-NULL values."""
    return F.count(_col(c)).over(trailing(w, n)) == n


def rolling_mean(c: Column | str, n: int, w: WindowSpec) -> Column:
    """Mean of the last n values; NULL until the frame is full."""
    c = _col(c)
    return F.when(full(c, n, w), F.avg(c).over(trailing(w, n)))


def rolling_std(c: Column | str, n: int, w: WindowSpec) -> Column:
    """Sample standard deviation (divisor n - 1) of the last n values; NULL until full."""
    c = _col(c)
    return F.when(full(c, n, w), F.stddev_samp(c).over(trailing(w, n)))


def shift(c: Column | str, w: WindowSpec, k: int = 1) -> Column:
    """The value k rows earlier; NULL on the first k rows."""
    return F.lag(_col(c), k).over(w)


def lead(c: Column | str, w: WindowSpec, k: int = 1) -> Column:
    """The value k rows later; NULL on the last k rows."""
    return F.lead(_col(c), k).over(w)


def pct_change(c: Column | str, w: WindowSpec) -> Column:
    """x / previous x - 1; NULL on the first row or when the previous value is 0."""
    c = _col(c)
    return F.try_divide(c, shift(c, w)) - F.lit(1.0)


def with_long_moments(df: DataFrame, pairs: dict[str, tuple[str, str]], n: int, w: WindowSpec) -> DataFrame:
    """Means (``mean_<column>``) and sample covariances of column pairs over the last n rows, for long frames.

    Spark goes through a trailing frame anew for every row. So the frame is put together from equal parts,
    whose own frames are short: a pair's covariance is that within the parts and that between their means.
    The means are taken from the oldest part's, so equal values have a deviation of exactly 0. NULL until all n
    values exist.
    """
    length = n // max(k for k in range(1, isqrt(n) + 1) if n % k == 0)
    parts = range(0, n, length)
    names = sorted({c for pair in pairs.values() for c in pair})
    here = trailing(w, length)
    columns = df.columns
    df = df.withColumns({f"__mean_{c}": rolling_mean(c, length, w) for c in names})
    df = df.withColumns({f"__in_{o}": F.covar_pop(a, b).over(here) * length for o, (a, b) in pairs.items()})
    part = F.struct(*[f"__mean_{c}" for c in names], *[f"__in_{o}" for o in pairs])
    df = df.withColumn("__part", part).withColumns({f"__part_{k}": shift("__part", w, k) if k else F.col("__part") for k in parts})
    add = lambda terms: sum(terms[1:], terms[0])
    of = lambda name: [F.col(f"__part_{k}.{name}") for k in parts]
    apart = {f"__off_{c}_{i}": m - of(f"__mean_{c}")[-1] for c in names for i, m in enumerate(of(f"__mean_{c}"))}
    df = df.select(*columns, *[F.col(f"__part_{parts[-1]}.__mean_{c}").alias(f"__first_{c}") for c in names], *[v.alias(k) for k, v in apart.items()], *[add(of(f"__in_{o}")).alias(f"__in_{o}") for o in pairs])
    off = lambda c: [F.col(f"__off_{c}_{i}") for i in range(len(parts))]
    df = df.withColumns({f"__sum_{c}": add(off(c)) for c in names})
    found = {f"mean_{c}": F.col(f"__first_{c}") + F.col(f"__sum_{c}") / len(parts) for c in names}
    for out, (a, b) in pairs.items():
        between = add([x * y for x, y in zip(off(a), off(b))]) - F.col(f"__sum_{a}") * F.col(f"__sum_{b}") / len(parts)
        found[out] = (F.col(f"__in_{out}") + between * length) / (n - 1)
    return df.select(*columns, *[v.alias(k) for k, v in found.items()])
