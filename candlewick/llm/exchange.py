"""Move large sets of hashes between tasks as a few compact binary rows.

A row per hash would cost Spark far more than the hash itself. Each task instead sorts what it has
gathered, cuts it by hash range into one row for each receiving partition, and stores the numbers
byte plane by byte plane, so that the shuffle's compression removes the planes that hardly change.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

#: A task hands on what it holds once it has so many hashes (about 100 MB with working copies).
HELD = 2_000_000
#: Hashes that the owner of a range gets, about (64 MB, and some 250 MB with working copies).
SHARE = 4_000_000


def partitions(spark: SparkSession, hashes: int = 0) -> int:
    """Spark's own number of shuffle partitions, or more if each would own over SHARE of so many hashes."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-hashes // SHARE))


def range_rows(keys: np.ndarray, owners: np.ndarray, parts: int) -> Iterator[tuple[int, bytes, bytes]]:
    """One (partition, keys, owners) row for each hash range that sorted `keys` reach."""
    edges = np.array([(p << 64) // parts for p in range(1, parts)], np.uint64)
    cuts = np.searchsorted(keys, edges)
    for part, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(keys)], strict=True)):
        if b > a:
            yield part, planes(keys[a:b]), planes(owners[a:b])


def planes(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes()


def unplanes(column: pa.Array, kind: type) -> np.ndarray:
    """All numbers of a column of planes(), row after row."""
    parts = [np.frombuffer(x.as_buffer(), np.uint8).reshape(8, -1).T for x in column if x.is_valid]
    return np.concatenate(parts).reshape(-1).view(kind) if parts else np.empty(0, kind)


def runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal values begins and ends in sorted `keys`."""
    change = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    some = len(keys) > 0
    return np.concatenate([[0] * some, change]).astype(np.int64), np.concatenate([change, [len(keys)] * some]).astype(np.int64)
