"""Remove passages that already stand in an earlier document.

Every window of `width` words gets a Rabin-Karp hash. A window is repeated if the same words start
in a document with a smaller doc_id. Overlapping repeated windows merge into removal intervals, and
the words in them go.

1. Each task keeps a window once, under the smallest doc_id it has seen; its other documents are
   known to be repeats at once. So a passage in a third of all rows is one entry per task.
2. Partitions that each own a hash range find the smallest doc_id over all tasks and name the
   repeats.
3. The repeats meet their documents in the partition that doc_id chooses, where the windows are
   hashed again and the words cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.exchange import HELD, partitions, planes, range_rows, runs, unplanes
from candlewick.llm.words import covered, mix, slices, windows, words

WIDTH = 13

_ROWS = "part int, keys binary, owners binary"


def remove_repeated_passages(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Documents without the words that repeat an earlier document's passage.

    Returns doc_id, text (the kept words joined by one space), n_words and n_removed, one row per
    input row. Null and empty texts have no words and give an empty text. Rows that share a doc_id
    never repeat each other. A row without doc_id keeps its words and repeats nobody. Other columns
    are ignored.
    """
    parts = partitions(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    seen = docs.where("doc_id is not null").mapInArrow(_first_seen(width, parts), _ROWS)
    repeats = seen.repartitionById(parts, "part").mapInArrow(_repeats(parts), _ROWS)
    home = _home(F.col("doc_id"), parts)
    rows = docs.select(F.coalesce(home, F.lit(0)).cast("int").alias("part"), F.lit(1).alias("step"), "doc_id", "text", F.lit(None).cast("binary").alias("keys"))
    marks = repeats.select("part", F.lit(0).alias("step"), F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("string").alias("text"), "keys")
    together = rows.unionByName(marks).repartitionById(parts, "part").sortWithinPartitions("step")
    return together.mapInArrow(_cut(width), "doc_id long, text string, n_words long, n_removed long")


def _home(doc_id, parts: int):
    """The partition in which a document meets its repeats; works on columns and on arrays."""
    if isinstance(doc_id, np.ndarray):
        return (doc_id ^ (doc_id >> 17) ^ (doc_id >> 34)) % parts
    return F.pmod(doc_id.bitwiseXOR(F.shiftright(doc_id, 17)).bitwiseXOR(F.shiftright(doc_id, 34)), F.lit(parts))


def _mark(windows: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """One number for a window in a document."""
    return mix(windows ^ mix(doc_ids.view(np.uint64)))


def _first_seen(width: int, parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, owners, held = [], [], 0
        for batch in batches:
            text, doc_ids = batch.column("text"), batch.column("doc_id").to_numpy()
            for a, b in slices(text):
                found = words(text[a:b])
                hashes, at = windows(found, width)
                keys.append(hashes)
                owners.append(doc_ids[a:b][found.text_of(at)])
                held += len(hashes)
                if held >= HELD:
                    yield _hand_on(keys, owners, parts)
                    keys, owners, held = [], [], 0
        if held:
            yield _hand_on(keys, owners, parts)

    return run


def _hand_on(keys: list[np.ndarray], owners: list[np.ndarray], parts: int) -> pa.RecordBatch:
    keys, first, repeated = _split(np.concatenate(keys), np.concatenate(owners))
    rows = [*range_rows(keys, first, parts), *_mark_rows(*repeated, parts)]
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), (pa.int32(), pa.binary(), pa.binary()), strict=True)], ["part", "keys", "owners"])


def _split(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """Each window once with its smallest doc_id, and the (window, doc_id) that repeat it."""
    order = np.argsort(keys)
    keys, owners = keys[order], owners[order]
    starts, ends = runs(keys)
    first = np.minimum.reduceat(owners, starts) if len(starts) else owners
    later = owners > np.repeat(first, ends - starts)
    return keys[starts], first, (keys[later], owners[later])


def _mark_rows(keys: np.ndarray, doc_ids: np.ndarray, parts: int) -> Iterator[tuple[int, bytes, None]]:
    """Repeats as marks, one row for each partition in which their documents will be."""
    home = _home(doc_ids, parts)
    marks = _mark(keys, doc_ids)
    order = np.lexsort((marks, home))
    home, marks = home[order], marks[order]
    for a, b in zip(*runs(home), strict=True):
        yield int(home[a]), planes(np.unique(marks[a:b])), None


def _repeats(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, owners = [], []
        for batch in batches:
            known = batch.column("owners").is_null()
            if known.true_count:
                yield batch.filter(known)
            fresh = batch.filter(pc.invert(known))
            keys.append(unplanes(fresh.column("keys"), np.uint64))
            owners.append(unplanes(fresh.column("owners"), np.int64))
        if keys:
            _, _, repeated = _split(np.concatenate(keys), np.concatenate(owners))
            rows = [*_mark_rows(*repeated, parts)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary()), pa.nulls(len(rows), pa.binary())], ["part", "keys", "owners"])

    return run


def _cut(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrived, marks = [], None
        for batch in batches:
            is_mark = batch.column("keys").is_valid()
            if is_mark.true_count:
                arrived.append(unplanes(batch.column("keys"), np.uint64))
            batch = batch.filter(pc.invert(is_mark))
            if not batch.num_rows:
                continue
            if marks is None:
                marks = np.unique(np.concatenate([np.empty(0, np.uint64), *arrived]))
            for a, b in slices(batch.column("text")):
                yield _without(batch.slice(a, b - a), marks, width)

    return run


def _without(batch: pa.RecordBatch, marks: np.ndarray, width: int) -> pa.RecordBatch:
    text, ids = batch.column("text"), batch.column("doc_id")
    found = words(text)
    hashes, at = windows(found, width)
    at_mark = _mark(hashes, ids.fill_null(0).to_numpy()[found.text_of(at)])
    place = np.searchsorted(marks, at_mark)
    hit = place < len(marks)
    hit[hit] = marks[place[hit]] == at_mark[hit]
    hit &= ids.is_valid().to_numpy(zero_copy_only=False)[found.text_of(at)]
    gone = covered(at[hit], width, len(found.hashes))
    before = np.concatenate([[0], np.cumsum(gone)])
    n_removed = before[found.first[1:]] - before[found.first[:-1]]
    kept = []
    for i, body in enumerate(text.cast(pa.binary()).to_pylist()):
        parts = (body or b"").split()
        if n_removed[i]:
            parts = [w for w, out in zip(parts, gone[found.first[i] : found.first[i + 1]].tolist(), strict=True) if not out]
        kept.append(b" ".join(parts))
    return pa.RecordBatch.from_arrays([ids, pa.array(kept, pa.binary()).cast(pa.string()), pa.array(np.diff(found.first)), pa.array(n_removed)], ["doc_id", "text", "n_words", "n_removed"])
