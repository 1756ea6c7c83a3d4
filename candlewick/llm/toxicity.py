"""Score documents for toxicity with class-conditional Kneser-Ney models.

Each class (toxic, ordinary) has a model of words. As in Kneser-Ney smoothing, a word counts once
for each different word before it, so copied texts add nothing; a discount is taken from every count
and the mass so freed goes to backoff counts that both classes share, which leaves rare words
without a vote. A word's evidence is the difference of its log-likelihoods. A document is judged by
its length-normalised evidence, over the whole text and over its most toxic passages.

Words are hashed into 2 ** SLOTS slots, so the model that is broadcast has a fixed size (16 MB),
while the counts behind it come from all labelled documents. A logistic curve turns the evidence
into a score. It is fitted on at most FITTED documents, each judged by a model that hasn't seen it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.exchange import HELD, partitions, range_rows, runs, unplanes
from candlewick.llm.words import NON_ALPHANUMERIC, mix, slices, words

SLOTS = 22
DISCOUNT = 0.75
#: What a slot without words counts in the shared counts.
UNSEEN = 0.01
#: Words in a passage, besides the whole text.
PASSAGES = (1, 4, 16)
FITTED = 20_000
THRESHOLD = 0.7
#: Labels up to this number are broadcast to the documents (48 MB); more are joined by a shuffle.
BROADCAST = 2_000_000


class Model(NamedTuple):
    evidence: np.ndarray
    weights: np.ndarray


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents with a column `toxicity` from 0 to 1.

    labels has doc_id and toxic (0 or 1); rows with nulls are ignored, and a doc_id with both labels
    is toxic. Null and empty texts get the score of a text without evidence. Without labels of both
    classes, or without texts for them, every score is the share of toxic labels. An existing column toxicity is replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(docs, labels))

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        known = model.value
        found = [_curve(evidence_of(text[a:b], known.evidence), known.weights) for a, b in slices(text)]
        return pa.array(np.concatenate([np.empty(0), *found]))

    return docs.withColumn("toxicity", score(F.col("text").cast("string")))


def without_toxic_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents with a score below the threshold, with their own columns."""
    return score_toxicity(docs, labels).where(F.col("toxicity") < threshold).select(*docs.columns)


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Count all labelled documents in two halves, and judge each half by the other's counts to fit the curve."""
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    shares = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    total = sum(shares.values())
    share = min(max(shares.get(1, 0) / max(total, 1), 1e-9), 1 - 1e-9)
    undecided = Model(np.zeros(1 << SLOTS, np.float32), np.array([*[0.0] * (len(PASSAGES) + 1), np.log(share / (1 - share))]))
    if len(shares) < 2:
        return undecided
    if total <= BROADCAST:
        labels = F.broadcast(labels)
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2)).cast("int")
    learned = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(labels, "doc_id").select("doc_id", "text", "toxic", half.alias("half"))
    counts = _contexts(learned)
    halves = [_evidence(counts[1, 0], counts[1, 1]), _evidence(counts[0, 0], counts[0, 1])]
    evidence = docs.sparkSession.sparkContext.broadcast(halves)

    @F.arrow_udf("array<double>")
    def judge(text: pa.Array, halves: pa.Array) -> pa.Array:
        found = np.concatenate([np.empty((0, len(PASSAGES) + 1)), *(np.where((halves[a:b].to_numpy() == 0)[:, None], *(evidence_of(text[a:b], e) for e in evidence.value)) for a, b in slices(text))])
        return pa.array(list(found), pa.list_(pa.float64()))

    chosen = learned.where(F.pmod(F.xxhash64(F.lit("fit"), "doc_id"), F.lit(1 << 30)) < int(min(1.0, FITTED / total) * (1 << 30)))
    rows = chosen.select("toxic", judge("text", "half").alias("evidence")).limit(2 * FITTED).collect()
    if not rows:
        return undecided
    weights = _fit_curve(np.array([r.evidence for r in rows]), np.array([r.toxic for r in rows]))
    return Model(_evidence(counts[0, 0] + counts[1, 0], counts[0, 1] + counts[1, 1]), weights)


def evidence_of(text: pa.Array, evidence: np.ndarray) -> np.ndarray:
    """For each text: mean evidence per word over the whole text, and over its most toxic passage of each length."""
    found = words(text, NON_ALPHANUMERIC, fold_case=True)
    first, count = found.first, len(found.hashes)
    out = np.zeros((len(text), len(PASSAGES) + 1))
    some = np.diff(first) > 0
    if count:
        sums = np.concatenate([[0.0], np.cumsum(evidence[_slot(found.hashes)], dtype=np.float64)])
        out[some, 0] = ((sums[first[1:]] - sums[first[:-1]]) / np.maximum(np.diff(first), 1))[some]
        at = np.arange(count)
        end = np.repeat(first[1:], np.diff(first))
        for column, length in enumerate(PASSAGES, 1):
            passage = (sums[np.minimum(at + length, end)] - sums[at]) / length
            out[some, column] = np.maximum.reduceat(passage, first[:-1][some])
    return out


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOTS)).astype(np.int64)


def _contexts(learned: DataFrame) -> np.ndarray:
    """For each half, class and slot: how many different words stand before its words. Fixed size."""
    parts = partitions(learned.sparkSession)
    seen = learned.mapInArrow(_pairs(parts), "part int, keys binary, owners binary")
    counted = seen.repartitionById(parts, "part").mapInArrow(_count_pairs, "slots binary, counts binary")
    counts = np.zeros((4, 1 << SLOTS), np.float32)
    for row in counted.toLocalIterator():
        slots, found = np.frombuffer(row.slots, np.int32), np.frombuffer(row.counts, np.int32).reshape(4, -1)
        counts[:, slots] += found
    return counts.reshape(2, 2, -1)


def _pairs(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, owners, held = [], [], 0
        for batch in batches:
            text = batch.column("text")
            owner = batch.column("half").to_numpy().astype(np.int64) * 2 + batch.column("toxic").to_numpy()
            for a, b in slices(text):
                found = words(text[a:b], NON_ALPHANUMERIC, fold_case=True)
                before = np.concatenate([np.zeros(1, np.uint64), found.hashes[:-1]])[: len(found.hashes)]
                before[found.first[:-1][np.diff(found.first) > 0]] = 0
                low = np.uint64(64 - SLOTS)
                keys.append((found.hashes >> low << low) | (mix(found.hashes ^ mix(before + np.uint64(1))) >> np.uint64(SLOTS)))
                owners.append(np.repeat(owner[a:b], np.diff(found.first)))
                held += len(keys[-1])
                if held >= HELD:
                    yield _hand_on(keys, owners, parts)
                    keys, owners, held = [], [], 0
        if held:
            yield _hand_on(keys, owners, parts)

    return run


def _distinct(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((owners, keys))
    keys, owners = keys[order], owners[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])
    return keys[new], owners[new]


def _hand_on(keys: list[np.ndarray], owners: list[np.ndarray], parts: int) -> pa.RecordBatch:
    rows = list(range_rows(*_distinct(np.concatenate(keys), np.concatenate(owners)), parts))
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary()), pa.array([r[2] for r in rows], pa.binary())], ["part", "keys", "owners"])


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for batch in batches:
        keys.append(unplanes(batch.column("keys"), np.uint64))
        owners.append(unplanes(batch.column("owners"), np.int64))
    keys, owners = _distinct(np.concatenate(keys), np.concatenate(owners))
    slots = _slot(keys)
    starts, ends = runs(slots)
    of_run = np.repeat(np.arange(len(starts)), ends - starts)
    counts = np.zeros((4, len(starts)), np.int32)
    np.add.at(counts, (owners, of_run), 1)
    yield pa.RecordBatch.from_arrays([pa.array([slots[starts].astype(np.int32).tobytes()], pa.binary()), pa.array([counts.tobytes()], pa.binary())], ["slots", "counts"])


def _evidence(ordinary: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """log P(word | toxic) - log P(word | ordinary) for each slot."""
    shared = ordinary + toxic + np.float32(UNSEEN)
    shared /= shared.sum(dtype=np.float64)
    logs = []
    for counts in (toxic, ordinary):
        total = max(float(counts.sum(dtype=np.float64)), 1.0)
        kept = np.maximum(counts - np.float32(DISCOUNT), 0)
        logs.append(np.log((kept + np.float32(max(total - kept.sum(dtype=np.float64), 1e-3)) * shared) / np.float32(total)))
    return logs[0] - logs[1]


def _curve(evidence: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(evidence @ weights[:-1] + weights[-1], -30, 30)))


def _fit_curve(evidence: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, with a light ridge on standardised evidence."""
    mean, spread = evidence.mean(0), evidence.std(0) + 1e-9
    x = np.column_stack([(evidence - mean) / spread, np.ones(len(evidence))])
    ridge = np.diag([0.1] * evidence.shape[1] + [1e-6])
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        weights -= np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, x.T @ (p - toxic) + ridge @ weights)
    scaled = weights[:-1] / spread
    return np.append(scaled, weights[-1] - mean @ scaled)
