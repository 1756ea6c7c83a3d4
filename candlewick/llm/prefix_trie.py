"""A trie of conversations that share their first turns, without building the conversations' texts.

Chat logs hold many conversations that are branches of one another: somebody goes back to a turn and
continues differently. Training on each in full counts the shared turns again every time. The trie has
one node for each distinct sequence of first turns, so it tells what is shared, by whom, and what could
be saved by storing it once.

A branch is the head of a base conversation and a suffix of its own. Sequences are compared by
fingerprints that form a monoid: a sequence of k turns with terms t1, t2, ... has the fingerprint
t1 + t2 B + ... modulo a prime, kept with k. That of a base's head and a suffix follows from the prefixes
stored for the two conversations; no text is put together. Groups of equal fingerprints are then checked
turn by turn against the stored texts, and should two different texts ever share a fingerprint, all is
done again with other terms.

A conversation that isn't the smallest in some node is so in every node above it. So three numbers
for each conversation, how deep that goes, the bytes up to there and the smallest member there, give every
sum over a subtree as a plain sum over a node's members, however deep the trie is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.session import work_dir

#: The primes that fingerprints are taken modulo; products of two remainders fit 64 bits.
PRIMES = (2147483647, 2147483629, 2147483587)
BASE = 1_000_003

_LANES = range(len(PRIMES))
_PRINTS = [f"print_{i}" for i in _LANES]
_NODE = ["depth", *_PRINTS]


def prefix_trie(turns: DataFrame, branches: DataFrame) -> DataFrame:
    """One row per node, the textless root included.

    `turns` has conv_id, turn, role and text. A conversation's turns are ordered by turn (null first),
    then by role and text; null roles and texts are empty, and repeated rows are turns of their own.
    `branches` has conv_id, base_id and head: the conversation consists of the first `head` turns of the
    base (all if it has fewer, none if it is absent) and its own turns after its first `head`. All
    others are as they stand. Rows without conv_id are left out; other columns are ignored.

    Returns conv_id (the smallest member), depth, parent_conv_id (null for the root), n_convs (members),
    n_children, n_leaves (childless nodes in its subtree), saved_bytes (over its subtree, each node's last
    text for every member but one) and ends_sha256 (the hash of the ids, in order and comma-joined, of
    conversations that end at the node). Without conversations there are no nodes.
    """
    for seed in range(100):
        stored = _stored_turns(turns, seed)
        members = _stored(_members(stored, _branches(stored, branches)), "trie-members")
        if _equal_texts(members, stored):
            return _nodes(members)
    raise RuntimeError("every choice of terms gave two texts the same fingerprint")


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _stored_turns(turns: DataFrame, seed: int) -> DataFrame:
    """Every turn with its place in its conversation, and the fingerprint and bytes up to it.

    Turns are dealt by ranges of conversation and turn, so that a conversation of any length may lie in
    many partitions. What its earlier partitions hold is added afterwards.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", text("role"), text("text"))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"]
    terms = [F.pmod(F.xxhash64(F.lit(seed * len(PRIMES) + i), "role", "text"), F.lit(p)).alias(f"print_{i}") for i, p in enumerate(PRIMES)]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = ordered.select("conv_id", "role", "text", F.octet_length("text").cast("long").alias("bytes"), *terms)
    kind = "conv_id long, role string, text string, last long, bytes long, " + ", ".join(f"{x} long" for x in _PRINTS)
    local = _stored(ordered.mapInArrow(_running, f"{kind}, place long, part int"), "trie-turns")

    edges = local.groupBy("part").agg(F.min("conv_id").alias("a"), F.max("conv_id").alias("b")).collect()
    split = {x for r in edges for x in {r.a, r.b}}
    split = [x for x in split if sum(r.a <= x <= r.b for r in edges) > 1]
    sums = ["place", "bytes", *_PRINTS]
    if not split:
        return local.drop("part")
    pieces = local.where(F.col("conv_id").isin(split)).groupBy("conv_id", "part").agg(F.max(F.struct(*sums)).alias("all")).select("conv_id", "part", "all.*")
    carried, before = [], {}
    for piece in sorted(pieces.collect()):
        place, size, prints = before.get(piece.conv_id, (0, 0, (0,) * len(PRIMES)))
        powers = [pow(BASE, place, p) for p in PRIMES]
        carried.append((piece.conv_id, piece.part, place, size, *prints, *powers))
        prints = tuple((a + w * piece[x]) % p for a, w, x, p in zip(prints, powers, _PRINTS, PRIMES, strict=True))
        before[piece.conv_id] = place + piece.place, size + piece.bytes, prints
    names = [*(f"{x}_before" for x in sums), *(f"power_{i}" for i in _LANES)]
    carry = local.sparkSession.createDataFrame(carried, "conv_id long, part int, " + ", ".join(f"{x} long" for x in names))
    zero = {x: 1 if x.startswith("power") else 0 for x in names}
    joined = local.join(F.broadcast(carry), ["conv_id", "part"], "left").fillna(zero)
    whole = {x: F.col(x) + F.col(f"{x}_before") for x in ("place", "bytes")}
    whole |= {x: (F.col(f"{x}_before") + F.col(f"power_{i}") * F.col(x)) % PRIMES[i] for i, x in enumerate(_PRINTS)}
    return joined.withColumns(whole).drop(*names, "part")


def _running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn terms and sizes into sums since the conversation's first row in this partition."""
    from pyspark import TaskContext

    part = TaskContext.get().partitionId()
    last, carry = None, np.zeros(2 + len(PRIMES), np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column("conv_id").to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
        sizes = np.diff([*starts, len(ids)])
        goes_on = sizes[0] if ids[0] == last else 0
        place = np.arange(1, len(ids) + 1) - np.repeat(starts, sizes)
        place[:goes_on] += carry[0]

        def since_start(values: np.ndarray, before: int) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(values)])
            sums = sums[1:] - np.repeat(sums[starts], sizes)
            sums[:goes_on] += before
            return sums

        total = since_start(batch.column("bytes").to_numpy(), carry[1])
        prints = [since_start(batch.column(x).to_numpy() * _power(place - 1, p) % p, carry[2 + i]) % p for i, (x, p) in enumerate(zip(_PRINTS, PRIMES, strict=True))]
        last, carry = ids[-1], np.array([place[-1], total[-1], *(x[-1] for x in prints)])
        columns = [batch.column("conv_id"), batch.column("role"), batch.column("text"), batch.column("bytes"), *map(pa.array, (total, *prints, place, np.full(len(ids), part, np.int32)))]
        yield pa.RecordBatch.from_arrays(columns, ["conv_id", "role", "text", "last", "bytes", *_PRINTS, "place", "part"])


def _power(exponents: np.ndarray, prime: int) -> np.ndarray:
    """BASE to each exponent modulo the prime."""
    result, square = np.ones(len(exponents), np.int64), BASE
    rest = exponents.copy()
    while rest.any():
        result = np.where(rest & 1, result * square % prime, result)
        square = square * square % prime
        rest >>= 1
    return result


def _branches(stored: DataFrame, branches: DataFrame) -> DataFrame:
    """Every conversation: its base, how many turns it takes from there and leaves out of its own, and its length."""
    sizes = stored.groupBy("conv_id").agg(F.max("place").alias("own"))
    given = branches.where("conv_id <> base_id and head > 0").select(F.col("conv_id").cast("long"), F.col("base_id").cast("long"), F.col("head").cast("long"))
    base_sizes = sizes.select(F.col("conv_id").alias("base_id"), F.col("own").alias("base_size"))
    found = sizes.join(given, "conv_id", "left").join(base_sizes, "base_id", "left")
    found = found.select("conv_id", "base_id", "own", F.coalesce("head", F.lit(0)).alias("head"), F.least(F.coalesce("head", F.lit(0)), F.coalesce("base_size", F.lit(0))).alias("taken"))
    return found.withColumn("size", F.col("taken") + F.greatest(F.col("own") - F.col("head"), F.lit(0)))


def _members(stored: DataFrame, convs: DataFrame) -> DataFrame:
    """Each conversation's place in each node below the root: one row per turn that it has once branched.

    turn_of and place name the stored turn that is the node's last, last its size, bytes the size up to it
    and size the conversation's number of turns. A conversation without turns gets one row of depth 0.
    """
    turns = stored.drop("role", "text").withColumnRenamed("conv_id", "turn_of")
    heads = convs.where("taken > 0").join(turns, (F.col("turn_of") == F.col("base_id")) & (F.col("place") <= F.col("taken")))
    columns = ["conv_id", "size", "turn_of", "place", "last", "depth", "bytes", *_PRINTS]
    heads = heads.withColumn("depth", F.col("place")).select(*columns)

    def prefix(name: str, conv: str, place: str) -> DataFrame:
        """What is stored up to one place of a conversation, as columns that begin with `name`."""
        return turns.select(F.col("turn_of").alias(conv), F.col("place").alias(place), *[F.col(x).alias(f"{name}_{x}") for x in ("bytes", *_PRINTS)])

    tails = convs.where("own > head").join(prefix("base", "base_id", "taken"), ["base_id", "taken"], "left")
    tails = tails.join(prefix("skipped", "conv_id", "head"), ["conv_id", "head"], "left")
    tails = tails.fillna(0, [c for c in tails.columns if c.startswith(("base_bytes", "base_print", "skipped"))])
    tails = tails.join(turns, (F.col("turn_of") == F.col("conv_id")) & (F.col("place") > F.col("head")))
    moved = {
        "depth": F.col("place") - F.col("head") + F.col("taken"),
        "bytes": F.col("base_bytes") + F.col("bytes") - F.col("skipped_bytes"),
        **{f"print_{i}": _after_base(i, p) for i, p in enumerate(PRIMES)},
    }
    turnless = convs.where("size = 0").withColumns({c: F.lit(0).cast("long") for c in columns[2:]})
    return heads.unionByName(tails.withColumns(moved).select(*columns)).unionByName(turnless.select(*columns))


def _after_base(i: int, prime: int) -> Column:
    """Fingerprint of the base's head followed by the conversation's own turns from its `head` on."""
    own = F.pmod(F.col(f"print_{i}") - F.col(f"skipped_print_{i}"), F.lit(prime))
    back = pow(BASE, -1, prime)
    earlier = F.sequence(F.lit(1).cast("long"), F.col("head") - F.col("taken"))
    shift = F.aggregate(earlier, F.lit(1).cast("long"), lambda x, _: x * F.lit(back).cast("long") % prime)
    return (F.col(f"base_print_{i}") + F.when(F.col("head") > F.col("taken"), own * shift % prime).otherwise(own)) % prime


def _equal_texts(members: DataFrame, stored: DataFrame) -> bool:
    """Whether all last turns of each node are the same text by the same role.

    That suffices for whole sequences: with equal last turns, equal fingerprints have equal ones above.
    """
    differ = lambda *names: F.expr(" or ".join(f"min({x}) <> max({x})" for x in names)).alias("differ")
    several = members.where("depth > 0").groupBy(*_NODE).agg(differ("turn_of", "place")).where("differ").select(*_NODE)
    refs = members.join(several, _NODE, "left_semi").select(*_NODE, "turn_of", "place").distinct()
    texts = refs.join(stored.select(F.col("conv_id").alias("turn_of"), "place", "role", "text"), ["turn_of", "place"])
    return texts.groupBy(*_NODE).agg(differ("role", "text")).where("differ").isEmpty()


def _nodes(members: DataFrame) -> DataFrame:
    root = members.agg(F.min("conv_id")).first()[0]
    below = members.where("depth > 0")
    firsts = below.groupBy(*_NODE).agg(F.min("conv_id").alias("first"), F.max("size").alias("deepest"))

    # Per conversation: down to where smaller ones share its turns, and whether it alone stands for its leaf.
    shared = F.col("first") < F.col("conv_id")
    down_to = lambda x, default: F.coalesce(F.max(F.when(shared, F.col(x))), F.lit(default).cast("long"))
    convs = below.join(firsts, _NODE).groupBy("conv_id").agg(
        down_to("depth", 0).alias("shared_depth"),
        down_to("bytes", 0).alias("shared_bytes"),
        down_to("first", root).alias("sharer"),
        F.bool_or(~shared & (F.col("deepest") == F.col("depth"))).alias("leaf"),
    )
    convs = _stored(convs, "trie-conversations")

    smallest = F.col("depth") > F.col("shared_depth")
    parent = F.when(F.col("depth") == F.col("shared_depth") + 1, F.col("sharer")).otherwise(F.col("conv_id"))
    saved = F.when(~smallest, F.col("shared_bytes") - F.col("bytes") + F.col("last")).otherwise(0)
    nodes = below.join(convs, "conv_id").groupBy(*_NODE).agg(
        F.min("conv_id").alias("conv_id"),
        F.max(F.when(smallest, parent)).alias("parent_conv_id"),
        F.count("*").alias("n_convs"),
        F.count_if((F.col("size") > F.col("depth")) & (F.col("shared_depth") <= F.col("depth"))).alias("n_children"),
        F.count_if("leaf").alias("n_leaves"),
        F.sum(saved).alias("saved_bytes"),
    )
    turnless = members.where("depth = 0").count()
    top = convs.agg(
        F.lit(root).cast("long").alias("conv_id"),
        F.lit(None).cast("long").alias("parent_conv_id"),
        (F.count("*") + turnless).alias("n_convs"),
        F.count_if(F.col("shared_depth") == 0).alias("n_children"),
        F.greatest(F.count_if("leaf"), F.lit(1)).alias("n_leaves"),
        F.coalesce(F.sum("shared_bytes"), F.lit(0)).alias("saved_bytes"),
    ).where("n_convs > 0")
    top = top.withColumns({c: F.lit(0).cast("long") for c in _NODE})

    ends = members.where("depth = size").select(*_NODE, "conv_id").repartition(*_NODE).sortWithinPartitions(*_NODE, "conv_id")
    ends = ends.mapInArrow(_digests, ", ".join(f"{c} long" for c in _NODE) + ", ends_sha256 string")
    all_nodes = nodes.unionByName(top).join(ends, _NODE, "left")
    return all_nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash over the ids of each node, taken up as they come: only one batch is held at a time."""
    node, digest = None, None
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy() for c in _NODE], 1)
        ids = batch.column("conv_id").cast(pa.string()).to_pylist()
        starts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(1)]))[: len(ids)]
        done = []
        for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(ids)], strict=True):
            key = tuple(keys[a].tolist())
            if key == node:
                digest.update(b",")
            else:
                if digest:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256()
            digest.update(",".join(ids[a:b]).encode())
        yield _digest_rows(done)
    if digest:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * (len(_NODE) + 1)
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, [*[pa.int64()] * len(_NODE), pa.string()], strict=True)], [*_NODE, "ends_sha256"])
