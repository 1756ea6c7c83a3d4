"""Group documents whose sets of word shingles have a high Jaccard similarity.

Signatures follow PartEnum. Two sets with similarity of at least s differ in few elements for their
size. If the domain of shingles is cut into more parts than that, some part holds the same elements
in both sets, and its hash is a signature that they share. Sizes are banded by powers of two; sets
near the next band sign for it, too. Of its parts a set signs the fullest ones only: as many as can
differ, plus one. Both sets rank parts alike, so the fullest part that they share is signed by both.
There are some parts to spare, so that sets hardly ever have to sign empty parts, which unrelated sets
share. In the smallest sets each element is a part, and all subsets that leave out at most one are
signed: two such sets are similar only if they are equal after that.

1. Equal sets become one class, so copies are never compared.
2. Tasks that own a range of signatures link each signature's documents to the smallest doc_id
   among them, their pivot. Two similar documents therefore meet under a common pivot.
3. The documents of a pivot are compared exactly. Once linked, documents aren't compared with each
   other again. A pivot with many documents is dealt out in pairs of blocks.
4. Links between classes become connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.components import components
from candlewick.llm.exchange import HELD, partitions, range_rows, runs, unplanes
from candlewick.llm.words import mix, slices, windows, words
from candlewick.session import checkpoint_root

WIDTH = 5
PERCENT = 80
#: Parts beyond those that can differ, at least.
SPARE = 5
#: Larger sets have about one signature for two shingles or fewer; the smallest up to 1.5 for each.
SHINGLES_PER_SIGNATURE = 2
#: Shingles of one block of a pivot's documents; a task holds two blocks (64 MB).
BLOCK = 4_000_000


def similar_documents(docs: DataFrame, percent: int = PERCENT, width: int = WIDTH) -> DataFrame:
    """For each document: doc_id, n_shingles and component_id.

    A document's set holds its distinct runs of `width` words (lower-cased A-Z); with fewer words,
    the whole text is one. Documents link if 100 * intersection >= percent * union. component_id is
    the smallest doc_id that can be reached over links. Null or empty texts have no shingles and
    stand alone. Repeated rows are returned as often as they come. Rows without doc_id link with
    nothing and have no component_id. Other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sets = docs.select("doc_id", _set_of(width)("text").alias("set")).select("doc_id", "set.*").checkpoint()
    classes = sets.where("doc_id is not null and n_shingles > 0").groupBy("content", "n_shingles").agg(F.min("doc_id").alias("class_id")).checkpoint()
    of_class = sets.where("n_shingles > 0").join(classes, ["content", "n_shingles"]).select("doc_id", "n_shingles", "class_id").checkpoint()
    copies = of_class.where("doc_id <> class_id").select("doc_id").distinct()
    different = docs.where("doc_id is not null").join(copies, "doc_id", "left_anti")
    elements = classes.agg(F.sum("n_shingles")).first()[0] or 0
    parts = partitions(spark, elements // SHINGLES_PER_SIGNATURE)
    signed = different.mapInArrow(_signatures(percent, width, parts), "part int, keys binary, owners binary")
    near = signed.repartitionById(parts, "part").mapInArrow(_pivots, "pivot long, doc_id long").distinct().checkpoint()
    links = _compared(near, docs, of_class, percent, width)
    joined = components(links).select(F.col("node").alias("class_id"), "component")
    named = of_class.where("doc_id is not null").select("doc_id", "class_id").distinct().join(joined, "class_id", "left")
    named = named.select("doc_id", F.coalesce("component", "class_id").alias("component_id"))
    return sets.select("doc_id", "n_shingles").join(named, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame, percent: int = PERCENT, width: int = WIDTH) -> DataFrame:
    """The documents whose doc_id is the smallest of their group, with their own columns."""
    groups = similar_documents(docs, percent, width)
    gone = groups.where("component_id <> doc_id").select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")


def _compared(near: DataFrame, docs: DataFrame, of_class: DataFrame, percent: int, width: int) -> DataFrame:
    """The links that hold, enough of them to connect each component."""
    members = near.unionByName(near.select("pivot", F.col("pivot").alias("doc_id")).distinct())
    sizes = of_class.where("doc_id = class_id").select("doc_id", "n_shingles").distinct()
    blocks = members.join(sizes, "doc_id").groupBy("pivot").agg(F.ceil(F.sum("n_shingles") / BLOCK).cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), mine)))
    dealt = members.join(blocks, "pivot").select("pivot", "doc_id", mine.alias("mine"), other.alias("other"))
    dealt = dealt.select("pivot", "doc_id", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"))
    rows = dealt.join(docs, "doc_id").select("pivot", "low", "high", "doc_id", "text")
    together = rows.repartition("pivot", "low", "high").sortWithinPartitions("pivot", "low", "high")
    return together.mapInArrow(_links(percent, width), "a long, b long")


def _shingles(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted hashes."""
    for start, stop in slices(column):
        found = words(column[start:stop], fold_case=True)
        hashes, at = windows(found, width)
        edges = np.searchsorted(at, found.first).tolist()
        n_words = np.diff(found.first).tolist()
        for i, n in enumerate(n_words):
            if n >= width:
                mine = np.sort(hashes[edges[i] : edges[i + 1]])
                keep = np.empty(len(mine), bool)
                keep[0] = True
                np.not_equal(mine[1:], mine[:-1], out=keep[1:])
                yield mine[keep]
            else:
                yield _short(found.hashes[found.first[i] : found.first[i + 1]])


def _short(hashes: np.ndarray) -> np.ndarray:
    """A text of fewer words than a shingle has: all of it is the one shingle."""
    whole = np.uint64(len(hashes))
    for h in hashes:
        whole = mix(np.array([whole ^ h]))[0]
    return np.array([whole] if len(hashes) else [], np.uint64)


def _set_of(width: int):
    @F.arrow_udf("struct<n_shingles:long,content:binary>")
    def describe(text: pa.Array) -> pa.Array:
        sizes, contents = [], []
        for mine in _shingles(text, width):
            sizes.append(len(mine))
            contents.append(np.array([mine.sum(), mix(mine).sum()]).tobytes())
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(contents, pa.binary())], ["n_shingles", "content"])

    return describe


def signatures(mine: np.ndarray, percent: int) -> np.ndarray:
    """The PartEnum signatures of a set of sorted hashes."""
    size, signed = len(mine), []
    largest = size * 100 // percent
    if _is_small(size, percent):
        whole = mix(mine).sum()
        signed.append(mix(np.array([whole])))
        if 100 * (size - 1) >= percent * size:
            signed.append(mix(whole - mix(mine)))
    if _is_small(largest, percent):
        return np.concatenate(signed)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(mix(mine), out=sums[1:])
    for band in {size.bit_length(), largest.bit_length()}:
        top = (1 << band) - 1
        differ = 2 * top * (100 - percent) // (100 + percent)
        parts = max(6 * differ // 5 + 1, differ + SPARE)
        differ = (size + min(largest, top)) * (100 - percent) // (100 + percent)
        part = ((mine >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        ends = np.searchsorted(part, np.arange(1, parts + 1, dtype=np.uint64))
        starts = np.concatenate([[0], ends[:-1]])
        content = mix((sums[ends] - sums[starts]) ^ mix(np.arange(parts, dtype=np.uint64) + np.uint64(band << 40)))
        rank = ((size - (ends - starts)).astype(np.uint64) << np.uint64(40)) | (content >> np.uint64(24))
        signed.append(content[np.argpartition(rank, differ)[: differ + 1]])
    return np.concatenate(signed)


def _is_small(size: int, percent: int) -> bool:
    """Whether similar sets of up to this size are equal once each leaves out at most one element."""
    return (size - 1) * (100 - percent) < 100 + percent


def _signatures(percent: int, width: int, parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, owners, held = [], [], 0
        for batch in batches:
            for doc_id, mine in zip(batch.column("doc_id").to_numpy().tolist(), _shingles(batch.column("text"), width), strict=True):
                if not len(mine):
                    continue
                keys.append(signatures(mine, percent))
                owners.append(np.full(len(keys[-1]), doc_id))
                held += len(keys[-1])
                if held >= HELD:
                    yield _hand_on(keys, owners, parts)
                    keys, owners, held = [], [], 0
        if held:
            yield _hand_on(keys, owners, parts)

    return run


def _hand_on(keys: list[np.ndarray], owners: list[np.ndarray], parts: int) -> pa.RecordBatch:
    keys, owners = np.concatenate(keys), np.concatenate(owners)
    order = np.argsort(keys)
    rows = list(range_rows(keys[order], owners[order], parts))
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary()), pa.array([r[2] for r in rows], pa.binary())], ["part", "keys", "owners"])


def _pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each signature's documents with the smallest of them."""
    keys, owners = [], []
    for batch in batches:
        keys.append(unplanes(batch.column("keys"), np.uint64))
        owners.append(unplanes(batch.column("owners"), np.int64))
    if keys:
        keys, owners = np.concatenate(keys), np.concatenate(owners)
        order = np.argsort(keys)
        keys, owners = keys[order], owners[order]
        starts, ends = runs(keys)
        pivots = np.repeat(np.minimum.reduceat(owners, starts), ends - starts)
        other = owners != pivots
        pairs = np.unique(np.stack([pivots[other], owners[other]]), axis=1) if other.any() else np.empty((2, 0), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["pivot", "doc_id"])


def _links(percent: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids, sets = None, [], []
        for batch in batches:
            a, b = [], []
            keys = zip(*(batch.column(c).to_pylist() for c in ("pivot", "low", "high")), strict=True)
            for key, doc_id, mine in zip(keys, batch.column("doc_id").to_pylist(), _shingles(batch.column("text"), width), strict=True):
                if key != group:
                    _connect(ids, sets, percent, a, b)
                    group, ids, sets = key, [], []
                ids.append(doc_id)
                sets.append(mine)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
        a, b = [], []
        _connect(ids, sets, percent, a, b)
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return run


def _connect(ids: list[int], sets: list[np.ndarray], percent: int, a: list[int], b: list[int]) -> None:
    """Append links that connect whatever similar sets connect. Each set is compared only with those not yet reached."""
    sizes = np.array([len(s) for s in sets])
    left = np.arange(len(sets))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            fits = (100 * np.minimum(sizes[left], sizes[one]) >= percent * np.maximum(sizes[left], sizes[one]))
            near = left[fits]
            if not len(near):
                continue
            lengths = sizes[near]
            elements = np.concatenate([sets[i] for i in near])
            place = np.minimum(np.searchsorted(sets[one], elements), sizes[one] - 1)
            shared = np.add.reduceat((sets[one][place] == elements).astype(np.int64), np.cumsum(lengths) - lengths)
            similar = near[100 * shared >= percent * (lengths + sizes[one] - shared)]
            a += [ids[one]] * len(similar)
            b += [ids[i] for i in similar]
            reached += similar.tolist()
            left = left[~np.isin(left, similar)]
