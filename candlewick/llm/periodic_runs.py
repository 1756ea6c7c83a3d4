"""Find stretches of words that repeat with a fixed period, and cut each down to its first period.

Menus, logs and failed generations repeat a sentence or a block of lines many times over. A run is a
stretch of consecutive words in which words `period` apart are identical, for the smallest such period,
and that can't be made longer on either side.

Runs show in a suffix automaton. Its suffix links form a tree whose path from the root to a word holds
all strings that end there. Words are appended one after another, and each recolours its path with its
own number, as a link-cut tree's access does. A path segment that carried another number says where its
strings ended last. If that is no further back than they are long, they make a square: two equal
neighbours. Squares are extended to runs. Heavy paths keep a path at a logarithmic number of segments.

Most texts repeat little. So a text's word triples first tell where runs can be at all, and only those
places go through the automaton.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.words import Words, slices, windows, words

#: A run has at least so many words and so many periods.
LENGTH, REPEATS = 6, 4

_FOUND = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def find_runs(docs: DataFrame, length: int = LENGTH, repeats: int = REPEATS) -> DataFrame:
    """Every document's runs and its text without their repetitions.

    Returns doc_id, n_words, runs (start, length, period, counted in words and in this order) and
    collapsed: all words except those that lie in a run after its first period, joined by one space.
    One row per input row, also for repeated ids and rows without one. Null and empty texts have no
    words, no runs and an empty collapsed text. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_with_runs(length, repeats), _FOUND)


def _with_runs(length: int, repeats: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column("text")):
                yield _found(batch.slice(a, b - a), length, repeats)

    return run


def _found(batch: pa.RecordBatch, length: int, repeats: int) -> pa.RecordBatch:
    text = batch.column("text")
    cut = words(text)
    by_text = _runs_by_text(cut, length, repeats)
    collapsed = []
    for i, body in enumerate(text.cast(pa.binary()).to_pylist()):
        kept = (body or b"").split()
        if i in by_text:
            kept = [w for w, out in zip(kept, _repetitions(by_text[i], len(kept)).tolist(), strict=True) if not out]
        collapsed.append(b" ".join(kept))
    runs = [[dict(zip(("start", "length", "period"), x, strict=True)) for x in by_text.get(i, [])] for i in range(len(text))]
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    columns = [batch.column("doc_id"), pa.array(np.diff(cut.first)), pa.array(runs, kind), pa.array(collapsed, pa.binary()).cast(pa.string())]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])


def _repetitions(runs: list[tuple[int, int, int]], count: int) -> np.ndarray:
    """Which of `count` words lie in a run after its first period."""
    start, length, period = np.array(runs).T
    steps = np.zeros(count + 1, np.int64)
    np.add.at(steps, start + period, 1)
    np.add.at(steps, start + length, -1)
    return np.cumsum(steps[:-1]) > 0


def _runs_by_text(cut: Words, length: int, repeats: int) -> dict[int, list[tuple[int, int, int]]]:
    """Each text's runs in order, for the texts that have any."""
    found: dict[int, list[tuple[int, int, int]]] = {}
    for a, b in _suspects(cut, length, repeats):
        bodies = [cut.data[s:e].tobytes() for s, e in zip(cut.starts[a:b].tolist(), cut.ends[a:b].tolist(), strict=True)]
        text = int(cut.text_of(a))
        first = int(cut.first[text])
        for start, size, period in runs_of(bodies):
            if size >= max(length, repeats * period):
                found.setdefault(text, []).append((a - first + start, size, period))
    return {text: sorted(runs, key=lambda x: (x[0], x[2])) for text, runs in found.items()}


def _suspects(cut: Words, length: int, repeats: int) -> list[tuple[int, int]]:
    """Disjoint ranges of words, each in one text, that together contain every run.

    In a run every few words come again one period later, up to the last period. So a run needs an
    unbroken row of such places, none with a gap longer than the row allows for a period.
    """
    width = max(1, min(3, length // 2))
    hashes, at = windows(cut, width)
    if not len(at):
        return []
    bits = np.uint64(len(at)).item().bit_length()
    low = np.uint64((1 << bits) - 1)
    by_text = hashes + cut.text_of(at).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    ordered = np.sort((by_text & ~low) | np.arange(len(at), dtype=np.uint64))
    same = (ordered[1:] ^ ordered[:-1]) <= low
    here, later = (ordered[:-1][same] & low).astype(np.int64), (ordered[1:][same] & low).astype(np.int64)
    gaps = np.zeros(len(at), np.int64)
    gaps[here] = later - here
    places = np.flatnonzero(gaps)
    while len(places):
        breaks = np.flatnonzero((np.diff(at[places]) > 1) | (np.diff(cut.text_of(at[places])) > 0)) + 1
        starts, ends = np.concatenate([[0], breaks]), np.concatenate([breaks, [len(places)]])
        sizes = ends - starts
        most = (sizes + width - 1) // (repeats - 1) * (sizes > length - 1 - width)
        stay = gaps[places] <= np.repeat(most, sizes)
        if stay.all():
            break
        places = places[stay]
    else:
        return []
    begin, end = at[places[starts]], np.minimum(at[places[ends - 1]] + width + most, cut.first[cut.text_of(at[places[starts]]) + 1])
    ranges: list[tuple[int, int]] = []
    for a, b in zip(begin.tolist(), end.tolist(), strict=True):
        if ranges and a < ranges[-1][1]:
            ranges[-1] = ranges[-1][0], max(b, ranges[-1][1])
        else:
            ranges.append((a, b))
    return ranges


def runs_of(sequence: list) -> list[tuple[int, int, int]]:
    """All runs of at least two periods: start, length and smallest period."""
    links, lengths, prefixes = _automaton(sequence)
    heads = _heavy_paths(links, lengths)
    # Per heavy path, from its deep end up: segments as the length of their deepest string and where it ended last.
    paths: dict[int, list[tuple[int, int]]] = {}
    runs, reached = [], {}
    for i, state in enumerate(prefixes):
        while state:
            head, size = heads[state], lengths[state]
            path = paths.setdefault(head, [])
            squares = []
            while path and path[-1][0] <= size:
                squares.append(path.pop())
            if path and (not squares or squares[-1][0] < size):
                squares.append((size, path[-1][1]))
            path.append((size, i))
            for common, end in squares:
                period = i - end
                if period <= common and reached.get(period, -1) < i:
                    start, stop = _extend(sequence, i - common - period + 1, i + 1, period)
                    runs.append((start, stop - start, period))
                    reached[period] = stop - 1
            state = links[head]
    return runs


def _extend(sequence: list, start: int, stop: int, period: int) -> tuple[int, int]:
    """The longest stretch around start to stop in which `period` still holds."""
    while start and sequence[start - 1] == sequence[start - 1 + period]:
        start -= 1
    while stop < len(sequence) and sequence[stop] == sequence[stop - period]:
        stop += 1
    return start, stop


def _automaton(sequence: list) -> tuple[list[int], list[int], list[int]]:
    """Suffix automaton: each state's suffix link and longest string, and the state of every prefix."""
    moves, links, lengths, prefixes = [{}], [-1], [0], []
    last = 0
    for symbol in sequence:
        state = len(links)
        moves.append({})
        links.append(0)
        lengths.append(lengths[last] + 1)
        at = last
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = state
            at = links[at]
        if at >= 0:
            target = moves[at][symbol]
            if lengths[target] > lengths[at] + 1:
                split = len(links)
                moves.append(dict(moves[target]))
                links.append(links[target])
                lengths.append(lengths[at] + 1)
                while at >= 0 and moves[at].get(symbol) == target:
                    moves[at][symbol] = split
                    at = links[at]
                links[target] = split
                target = split
            links[state] = target
        prefixes.append(state)
        last = state
    return links, lengths, prefixes


def _heavy_paths(links: list[int], lengths: list[int]) -> list[int]:
    """The top of each state's heavy path in the tree of suffix links."""
    order = np.argsort(lengths, kind="stable").tolist()
    sizes, heavy, heads = [1] * len(links), [0] * len(links), [0] * len(links)
    for state in reversed(order[1:]):
        above = links[state]
        sizes[above] += sizes[state]
        if not heavy[above] or sizes[state] > sizes[heavy[above]]:
            heavy[above] = state
    for state in order[1:]:
        above = links[state]
        heads[state] = heads[above] if above and heavy[above] == state else state
    return heads
