"""Remove every string of `width` bytes that already stands in an earlier document.

The repeats are found as a suffix array finds them, by prefix doubling: positions are named by the string
that begins there, Spark sorts the names, and longer strings get their names from pairs of shorter ones,
until a position's name is unique or its string is long enough. Sorting every byte's position in every
round would move many times the text, so the rounds work on as few positions as the text allows:

1. Each string of `width` bytes is represented by one short string in it: that with the smallest hash, so
   equal strings choose alike. Neighbouring strings mostly choose the same one and form a stretch of text.
   Spark sorts the stretches by their short strings. Unique ones are out, on average 1 position in 14 took part.
2. Where a short string occurs in several stretches, these are compared as a whole. A stretch that equals one
   of a smaller doc_id goes as a whole. Equal stretches are kept once.
3. What differs is near the places where copied text begins, ends or was edited. There every position is
   ranked by the pair of names of its first and second half, `width` / 2 apart.

Documents never travel with their positions. What is known of them meets them in the partition that
doc_id chooses, where the names are worked out again from the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.exchange import planes, runs, unplanes
from candlewick.llm.words import byte_hashes, mix, slices, text_buffers
from candlewick.session import work_dir

WIDTH = 50

#: Bytes of text for each partition, about, and entries that a task gathers before it hands them on.
PART_BYTES, HELD = 32_000_000, 1_500_000
#: Window starts that are worked on at once, below 2 ** 24; a longer text is taken in pieces.
PIECE = 1 << 20

_KEPT = "doc_id long, text binary, n_bytes long, n_removed long, n_spans long"
_FOUND = "part int, kind int, a binary, b binary, owners binary"
_HOME = "part int, kind int, doc_id long, size int, body binary"
#: Kinds of rows that meet the documents: strings to remove, stretches to look into, and the documents.
_GONE, _OPEN, _DOCUMENT = 0, 1, 2
#: Names are cut to 40 and 48 bits. Two strings count as equal only if both of their names are.
_SHORT, _LONG = np.uint64(2**64 - 2**24), np.uint64(2**64 - 2**16)


class Stretches(NamedTuple):
    """Runs of window starts from `start` to `end` that share a short string, and names for both."""

    start: np.ndarray
    end: np.ndarray
    core: np.ndarray
    whole: np.ndarray
    text: np.ndarray


def remove_repeated_strings(docs: DataFrame, width: int = WIDTH, piece: int = PIECE) -> DataFrame:
    """Documents without the bytes covered by a string of an earlier document.

    Returns doc_id, text (the remaining bytes, which may cut a character), n_bytes, n_removed and n_spans
    (unbroken removed stretches), one row per input row. Null and empty texts have no bytes. Rows that share
    a doc_id never repeat each other, and a row without doc_id keeps its text and repeats nobody. Other
    columns are ignored. `width` is at least 16; `piece` window starts are worked on at once.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // PART_BYTES)

    named = docs.where("doc_id is not null").mapInArrow(_named(width, parts, piece), _FOUND)
    path = work_dir(spark, "string-stretches")
    named.repartitionById(parts, "part").mapInArrow(_compared(parts), _FOUND).write.parquet(path)
    known = spark.read.parquet(path)

    halves = _at_home(docs, known.where(F.col("kind") == _OPEN), parts).mapInArrow(_open_windows(width, parts, piece), _FOUND)
    repeats = halves.repartitionById(parts, "part").mapInArrow(_compared(parts, look_into=False), _FOUND)
    return _at_home(docs, known.unionByName(repeats), parts).mapInArrow(_cut(width, piece), _KEPT)


def _at_home(docs: DataFrame, marks: DataFrame, parts: int) -> DataFrame:
    """Documents, compressed, behind what is known of them, in the partition that doc_id chooses."""
    packed = docs.mapInArrow(_packed(parts), _HOME)
    marks = marks.select("part", "kind", F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("int").alias("size"), F.col("a").alias("body"))
    return marks.unionByName(packed).repartitionById(parts, "part").sortWithinPartitions("kind")


def _home(doc_ids: np.ndarray, parts: int) -> np.ndarray:
    return (mix(doc_ids.view(np.uint64)) % np.uint64(parts)).astype(np.int32)


def _packed(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            bodies = [x or b"" for x in batch.column("text").cast(pa.binary()).to_pylist()]
            sizes = np.array([len(x) for x in bodies], np.int32)
            # Documents without an id may go anywhere.
            home = _home(np.where(ids.is_valid().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy(), np.cumsum(sizes)), parts)
            packed = pa.array([pa.compress(x, "zstd", asbytes=True) for x in bodies], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(home), pa.array(np.full(len(ids), _DOCUMENT, np.int32)), ids, pa.array(sizes), packed], ["part", "kind", "doc_id", "size", "body"])

    return run


def _stretches(data: np.ndarray, offsets: np.ndarray, width: int, size: int) -> Iterator[tuple[int, np.ndarray, Stretches]]:
    """The stretches of some texts, piece by piece, each with its place in data and its bytes.

    The texts are one longer than `size` or fit in one piece, so that a text is always cut at the same places.
    """
    for at in range(0, len(data) - width + 1, size):
        piece = data[at : at + size + width - 1]
        core = width // 2
        chosen = _smallest_in_each(piece, width, width - core + 1)
        for stop in offsets[np.searchsorted(offsets, at, side="right") :].tolist():
            chosen[max(stop - width + 1 - at, 0) : stop - at] = -1
        start, end = runs(chosen)
        some = chosen[start] >= 0
        start, end = start[some], end[some]
        if len(start):
            short = byte_hashes(piece, chosen[start], chosen[start] + core)
            whole = byte_hashes(piece, start, end + width - 1)
            text = np.searchsorted(offsets, at + start, side="right") - 1
            yield at, piece, Stretches(start, end, short & _SHORT, whole & _LONG, text)


def _smallest_in_each(data: np.ndarray, width: int, choices: int) -> np.ndarray:
    """For each window, which of its first `choices` places has the smallest hash of the 8 bytes there."""
    grams = data.astype(np.uint64)
    for step in (1, 2, 4):
        grams = grams[:-step] | (grams[step:] << np.uint64(8 * step))
    grams *= np.uint64(0x9E3779B97F4A7C15)
    grams ^= grams >> np.uint64(29)
    grams *= np.uint64(0xD1342543DE82EF95)
    place = np.uint64((1 << 24) - 1)
    least = (grams & ~place) | np.arange(len(grams), dtype=np.uint64)
    reach = 1
    while reach < choices:
        step = min(reach, choices - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    return (least[: len(data) - width + 1] & place).astype(np.int64)


def _named(width: int, parts: int, piece: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def entries():
            for batch in batches:
                text, ids = batch.column("text"), batch.column("doc_id").to_numpy()
                for a, b in slices(text, piece):
                    for _, _, found in _stretches(*text_buffers(text[a:b]), width, piece):
                        yield found.core, found.whole, ids[a:b][found.text]

        yield from _handed_on(entries(), parts)

    return run


def _handed_on(entries: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]], parts: int) -> Iterator[pa.RecordBatch]:
    """Pairs of names with their doc_ids, sent to the partition that owns the first name's range.

    Each pair goes once, under its smallest doc_id; the others of this task are known to repeat it.
    """
    held, count = [], 0
    for entry in entries:
        held.append(entry)
        count += len(entry[0])
        if count >= HELD:
            yield _ranges(*map(np.concatenate, zip(*held, strict=True)), parts)
            held, count = [], 0
    if count:
        yield _ranges(*map(np.concatenate, zip(*held, strict=True)), parts)


def _ranges(a: np.ndarray, b: np.ndarray, owners: np.ndarray, parts: int) -> pa.RecordBatch:
    a, b, owners, repeated = _first_owners(a, b, owners)
    edges = np.array([(p << 64) // parts for p in range(1, parts)], np.uint64)
    cuts = [0, *np.searchsorted(a, edges), len(a)]
    rows = [(part, _GONE, planes(a[x:y]), planes(b[x:y]), planes(owners[x:y])) for part, (x, y) in enumerate(zip(cuts, cuts[1:])) if y > x]
    return _rows([*rows, *_marks(_GONE, *repeated, parts)])


def _first_owners(a: np.ndarray, b: np.ndarray, owners: np.ndarray):
    """Each pair of names once, in order, with its smallest doc_id, and the (name, doc_id) that repeat it."""
    order = np.lexsort((owners, b, a))
    a, b, owners = a[order], b[order], owners[order]
    start = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])[: len(a)])
    first = np.repeat(owners[start], np.diff([*start, len(a)]))
    later = owners > first
    return a[start], b[start], owners[start], (_name(a[later], b[later]), owners[later])


def _name(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mix(a ^ mix(b))


def _marks(kind: int, names: np.ndarray, doc_ids: np.ndarray, parts: int) -> Iterator[tuple]:
    """Names in documents as one number each, one row for each partition where the documents will be."""
    home, marks = _home(doc_ids, parts), _mark(names, doc_ids)
    order = np.lexsort((marks, home))
    home, marks = home[order], marks[order]
    for x, y in zip(*runs(home), strict=True):
        yield int(home[x]), kind, planes(np.unique(marks[x:y])), None, None


def _mark(names: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    return mix(names ^ mix(doc_ids.view(np.uint64)))


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    types = {"part": pa.int32(), "kind": pa.int32(), "a": pa.binary(), "b": pa.binary(), "owners": pa.binary()}
    columns = zip(*rows, strict=True) if rows else [[]] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types.values(), strict=True)], [*types])


def _compared(parts: int, look_into: bool = True):
    """Compare all pairs of names in a range. Those with a second name of their own are to be looked into."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            known = batch.column("owners").is_null()
            yield batch.filter(known)
            fresh = batch.filter(batch.column("owners").is_valid())
            held.append((unplanes(fresh.column("a"), np.uint64), unplanes(fresh.column("b"), np.uint64), unplanes(fresh.column("owners"), np.int64)))
        if not held:
            return
        a, b, owners, repeated = _first_owners(*map(np.concatenate, zip(*held, strict=True)))
        yield _rows([*_marks(_GONE, *repeated, parts)])
        if look_into:
            again = np.zeros(len(a) + 1, bool)
            again[1:-1] = a[1:] == a[:-1]
            several = again[1:] | again[:-1]
            yield _rows([*_marks(_OPEN, _name(a, b)[several], owners[several], parts)])

    return run


def _arrivals(batches: Iterator[pa.RecordBatch], piece: int) -> Iterator[tuple[pa.RecordBatch, pa.Array, dict[int, np.ndarray]]]:
    """The documents of a partition in slices, with their texts and the marks that came before them."""
    arrived: dict[int, list] = {_GONE: [np.empty(0, np.uint64)], _OPEN: [np.empty(0, np.uint64)]}
    marks = None
    for batch in batches:
        kinds = batch.column("kind").to_numpy()
        for kind, held in arrived.items():
            if (kinds == kind).any():
                held.append(unplanes(batch.filter(pa.array(kinds == kind)).column("body"), np.uint64))
        batch = batch.filter(pa.array(kinds == _DOCUMENT))
        if not batch.num_rows:
            continue
        marks = marks or {kind: np.unique(np.concatenate(held)) for kind, held in arrived.items()}
        sizes = batch.column("size").to_pylist()
        text = pa.array([pa.decompress(x, n, "zstd", asbytes=True) if n else b"" for x, n in zip(batch.column("body").to_pylist(), sizes, strict=True)], pa.large_binary())
        for a, b in slices(text, piece):
            yield batch.slice(a, b - a), text[a:b], marks


def _among(marks: np.ndarray, values: np.ndarray) -> np.ndarray:
    place = np.searchsorted(marks, values)
    hit = place < len(marks)
    hit[hit] = marks[place[hit]] == values[hit]
    return hit


def _halves(piece: np.ndarray, found: Stretches, which: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every window of some stretches: where it starts, and the names of its two halves."""
    sizes = (found.end - found.start)[which]
    at = np.repeat(found.start[which], sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    half = width // 2
    return at, byte_hashes(piece, at, at + half) & _SHORT, byte_hashes(piece, at + half, at + width) & _LONG


def _open_windows(width: int, parts: int, piece: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def entries():
            for batch, text, marks in _arrivals(batches, piece):
                if not len(marks[_OPEN]):
                    continue
                ids = batch.column("doc_id")
                known, ids = ids.is_valid().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()
                for _, part, found in _stretches(*text_buffers(text), width, piece):
                    which = np.flatnonzero(_among(marks[_OPEN], _mark(_name(found.core, found.whole), ids[found.text])) & known[found.text])
                    if len(which):
                        _, a, b = _halves(part, found, which, width)
                        yield a, b, np.repeat(ids[found.text[which]], (found.end - found.start)[which])

        yield from _handed_on(entries(), parts)

    return run


def _cut(width: int, piece: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, text, marks in _arrivals(batches, piece):
            data, offsets = text_buffers(text)
            ids = batch.column("doc_id")
            known, values = ids.is_valid().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()
            steps = np.zeros(len(data) + 1, np.int32)
            for at, part, found in _stretches(data, offsets, width, piece):
                mine = _mark(_name(found.core, found.whole), values[found.text])
                gone = _among(marks[_GONE], mine) & known[found.text]
                np.add.at(steps, at + found.start[gone], 1)
                np.add.at(steps, at + found.end[gone] + width - 1, -1)
                which = np.flatnonzero(_among(marks[_OPEN], mine) & known[found.text] & ~gone)
                start, a, b = _halves(part, found, which, width)
                owner = np.repeat(values[found.text[which]], (found.end - found.start)[which])
                start = start[_among(marks[_GONE], _mark(_name(a, b), owner))]
                np.add.at(steps, at + start, 1)
                np.add.at(steps, at + start + width, -1)
            gone = np.cumsum(steps[:-1]) > 0
            before = np.concatenate([[0], np.cumsum(gone)])
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            edges = offsets[:-1][offsets[:-1] < len(data)]
            begins[edges] = gone[edges]
            spans = np.concatenate([[0], np.cumsum(begins)])
            removed = before[offsets[1:]] - before[offsets[:-1]]
            kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(text), [None, pa.py_buffer(np.ascontiguousarray(offsets - before[offsets])), pa.py_buffer(data[~gone].tobytes())])
            yield pa.RecordBatch.from_arrays([ids, kept.cast(pa.binary()), pa.array(np.diff(offsets)), pa.array(removed), pa.array(spans[offsets[1:]] - spans[offsets[:-1]])], ["doc_id", "text", "n_bytes", "n_removed", "n_spans"])

    return run
