"""Exponential moving averages with built-in window functions.

The recurrence ``e[0] = x[0]``, ``e[t] = e[t-1] + a * (x[t] - e[t-1])`` with ``a = 2 / (span + 1)``
has no built-in, and a per-row loop would leave the JVM. It is linear, so it has a closed form:
with ``r = 1 - a``,

    e[t] = a * sum_{j <= t} r^(t-j) * x[j] + r^(t+1) * x[0].

Evaluated naively the weights ``r^-j`` overflow after a few thousand rows, so each series is cut
into blocks of B rows. Inside a block, with p the position in the block,

    e[t] = a * r^p * S[t] + r^(p+1) * C,    S[t] = sum of x[j] * r^-(p_j) over the block so far,

where C is the EMA at the end of the previous block (the first value for block 0). S is a running
window sum partitioned by (key, block), so it never grows beyond ``exp(limit)``. The carry C is
the previous block's end value ``a * r^(B-1) * S_end``; the term that value itself owes to the
block before, ``r^B * C_prev``, is below ``exp(-limit)`` relative and vanishes in double precision.
B is chosen per call so that ``r^B <= exp(-limit)`` for the slowest span.

All steps are window functions over one series per key, so they reuse the exchange of the other
indicators. Blocks follow each other in the series' order, so a sort by block and then by that order
serves windows over blocks and over whole series alike. ``with_blocks`` numbers the blocks once for
several averages and for the indicators after them. Input values must be non-NULL and keys must be
unique per order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.windows import series

# r^B <= exp(-CARRY_LIMIT): the dropped carry term is ~4e-18 relative, below half an ulp.
CARRY_LIMIT = 40.0
# Largest exponent allowed for r^-p inside a block; exp(600) is far from double overflow.
SCALE_LIMIT = 600.0

ROW, BLOCK = "__ema_row", "__ema_blk"


def alpha(span: float) -> float:
    """Smoothing factor of an EMA with the given span."""
    return 2.0 / (span + 1.0)


def block_length(spans: Sequence[float]) -> int:
    """Rows per block so that the slowest span's carry term vanishes."""
    slowest = min(-math.log(1.0 - alpha(s)) for s in spans)
    return int(math.ceil(CARRY_LIMIT / slowest))


def _steepest(specs: Sequence[tuple[str, str, float]]) -> float:
    """By how much the exponent of the fastest span's weights grows with each row."""
    return max(-math.log(1.0 - alpha(s[2])) for s in specs)


def _groups(specs: Sequence[tuple[str, str, float]]) -> list[list[tuple[str, str, float]]]:
    """Split specs into groups that can share one block length without overflow."""
    groups: list[list[tuple[str, str, float]]] = []
    for spec in sorted(specs, key=lambda s: s[2]):
        for g in groups:
            if _steepest([*g, spec]) * block_length([s[2] for s in [*g, spec]]) <= SCALE_LIMIT:
                g.append(spec)
                break
        else:
            groups.append([spec])
    return groups


def with_blocks(
    df: DataFrame, length: int, key: str = "ticker", order: str = "date"
) -> DataFrame:
    """Number each series' rows, and its blocks of ``length`` rows."""
    out = df.withColumn(ROW, F.row_number().over(series(key, order)) - 1)
    return out.withColumn(BLOCK, F.floor(F.col(ROW) / length))


def with_ema(
    df: DataFrame,
    specs: Sequence[tuple[str, str, float]],
    key: str = "ticker",
    order: str = "date",
    length: int | None = None,
) -> DataFrame:
    """Add one EMA column per ``(output, input, span)``, each seeded with the series' first value.

    Specs in one call must only read columns that already exist; chain calls for an EMA of an
    EMA (as MACD's signal line does). ``length`` says that ``with_blocks`` has numbered blocks of so
    many rows, which suit all spans; their columns stay.
    """
    groups = _groups(specs)
    if length and (len(groups) > 1 or length < block_length([s[2] for s in specs]) or _steepest(specs) * length > SCALE_LIMIT):
        raise ValueError(f"blocks of {length} rows don't suit these spans")
    out = df
    for group in groups:
        b = length or block_length([s[2] for s in group])
        if not length:
            out = with_blocks(out, b, key, order)
        pos = F.col(ROW) % b
        w = series(key, [BLOCK, order])
        in_block = (
            Window.partitionBy(key, BLOCK)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        before = w.rowsBetween(Window.unboundedPreceding, -1)
        so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        sums = {}
        for name, src, span in group:
            r = 1.0 - alpha(span)
            sums[f"__ema_s_{name}"] = F.sum(F.col(src) * F.pow(F.lit(r), -pos)).over(in_block)
            sums[f"__ema_x0_{name}"] = F.first(F.col(src)).over(so_far)
        out = out.withColumns(sums)
        results = {}
        for name, _src, span in group:
            a = alpha(span)
            r = 1.0 - a
            s = F.col(f"__ema_s_{name}")
            end_of_block = F.when(pos == b - 1, F.lit(a * r ** (b - 1)) * s)
            carry = F.coalesce(
                F.last(end_of_block, ignorenulls=True).over(before), F.col(f"__ema_x0_{name}")
            )
            results[name] = F.lit(a) * F.pow(F.lit(r), pos) * s + F.pow(F.lit(r), pos + 1) * carry
        out = out.withColumns(results).drop(*sums.keys())
        if not length:
            out = out.drop(ROW, BLOCK)
    return out
