"""Find and remove passages of benchmark items in training documents.

Texts are normalised to their letter and digit words. Every window of `width` words of an item goes
into a hash table that is broadcast; an item with fewer words is one window. A task hashes all
windows of its documents, looks them up and compares the words themselves before it counts a hit.

The broadcast table holds at most `block_bytes` of item texts. A larger benchmark is taken in blocks
of that size, each compared with all documents, so its size never bounds the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.exchange import runs
from candlewick.llm.words import NON_ALPHANUMERIC, Words, slices, windows, words

WIDTH = 10
BLOCK_BYTES = 16_000_000

_LEAKS = "struct<n_words:long,hits:array<struct<start:int,end:int>>,items:array<string>>"


class Passages(NamedTuple):
    """Windows of one length: sorted hashes, and for each the words and the items that hold them."""

    width: int
    hashes: np.ndarray
    texts: list[bytes]
    items: list[list[str]]


def find_leaks(docs: DataFrame, items: DataFrame, width: int = WIDTH, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Documents with a column `leaks`: n_words, hits and items.

    hits are disjoint runs of word positions (end exclusive) inside benchmark windows; items lists the
    item_ids, as strings and sorted, whose windows occur. A null or empty text has no words, and
    an item without words matches nothing. Items without item_id count as hits but are not listed.
    An existing column `leaks` is replaced; all other columns and repeated rows stay as they are.
    """
    found = [_leaks_in(_passages(block, width))(F.col("text").cast("string")) for block in _blocks(items, block_bytes)]
    return docs.withColumn("leaks", reduce(_merged, found or [_leaks_in([])(F.col("text").cast("string"))]))


def without_leaking_documents(docs: DataFrame, items: DataFrame, width: int = WIDTH) -> DataFrame:
    """The documents in which no benchmark window occurs, with their own columns."""
    return find_leaks(docs, items, width).where(F.size("leaks.hits") == 0).select(*docs.columns)


def _blocks(items: DataFrame, block_bytes: int) -> Iterator[list[tuple[str | None, str]]]:
    block, held = [], 0
    for row in items.select(F.col("item_id").cast("string"), "text").where("text is not null").toLocalIterator():
        block.append((row[0], row[1]))
        held += len(row[1])
        if held >= block_bytes:
            yield block
            block, held = [], 0
    if block:
        yield block


def _merged(a: Column, b: Column) -> Column:
    """What two blocks of items hit together."""
    positions = F.flatten(F.transform(F.concat(a.hits, b.hits), lambda h: F.sequence(h.start, h.end - 1)))
    return F.struct(
        a.n_words.alias("n_words"),
        F.transform(F.array_sort(F.array_distinct(positions)), lambda p: F.struct(p.alias("start"), (p + 1).alias("end"))).alias("hits"),
        F.array_sort(F.array_union(a["items"], b["items"])).alias("items"),
    )


def _normal_words(column: pa.Array) -> Words:
    return words(column, NON_ALPHANUMERIC, fold_case=True)


def _window_text(found: Words, at: int, width: int) -> bytes:
    pairs = zip(found.starts[at : at + width].tolist(), found.ends[at : at + width].tolist(), strict=True)
    return b" ".join(found.data[a:b].tobytes() for a, b in pairs).lower()


def _passages(items: list[tuple[str | None, str]], width: int) -> list[Passages]:
    found = _normal_words(pa.array([text for _, text in items]))
    n_words = np.diff(found.first)
    by_width = []
    for size in np.unique(np.minimum(n_words[n_words > 0], width)).tolist():
        hashes, at = windows(found, size)
        of = found.text_of(at)
        mine = np.minimum(n_words[of], width) == size
        hashes, at, of = hashes[mine], at[mine], of[mine]
        known: dict[tuple[int, bytes], set[str]] = {}
        for h, a, i in zip(hashes.tolist(), at.tolist(), of.tolist(), strict=True):
            known.setdefault((h, _window_text(found, a, size)), set()).update([items[i][0]] if items[i][0] is not None else [])
        keys = sorted(known)
        by_width.append(Passages(size, np.array([h for h, _ in keys], np.uint64), [t for _, t in keys], [sorted(known[k]) for k in keys]))
    return by_width


def _leaks_in(passages: list[Passages]):
    @F.arrow_udf(_LEAKS)
    def leaks(text: pa.Array) -> pa.Array:
        parts = [_scan(text[a:b], passages) for a, b in slices(text)]
        kind = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), ("items", pa.list_(pa.string()))])
        return pa.concat_arrays([pa.array(p, kind) for p in parts]) if parts else pa.array([], kind)

    return leaks


def _scan(text: pa.Array, passages: list[Passages]) -> list[dict]:
    found = _normal_words(text)
    out = [{"n_words": n, "hits": [], "items": []} for n in np.diff(found.first).tolist()]
    hit = np.zeros(len(found.hashes), bool)
    items: dict[int, set[str]] = {}
    for known in passages:
        for at, entry in _hits(found, known):
            hit[at : at + known.width] = True
            items.setdefault(int(found.text_of(at)), set()).update(known.items[entry])
    for i, names in items.items():
        a, b = found.first[i], found.first[i + 1]
        starts, ends = runs(hit[a:b])
        out[i] |= {"hits": [{"start": s, "end": e} for s, e in zip(starts.tolist(), ends.tolist(), strict=True) if hit[a + s]], "items": sorted(names)}
    return out


def _hits(found: Words, known: Passages) -> Iterator[tuple[int, int]]:
    """(first word, entry) of every window whose words equal a known window's."""
    hashes, at = windows(found, known.width)
    coarse = np.zeros(1 << 16, bool)
    coarse[known.hashes >> np.uint64(48)] = True
    maybe = np.flatnonzero(coarse[hashes >> np.uint64(48)])
    first = np.searchsorted(known.hashes, hashes[maybe])
    for w, entry in zip(maybe.tolist(), first.tolist(), strict=True):
        while entry < len(known.hashes) and known.hashes[entry] == hashes[w]:
            if _window_text(found, at[w], known.width) == known.texts[entry]:
                yield int(at[w]), entry
            entry += 1
