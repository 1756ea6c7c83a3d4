"""The trie of conversations against one that builds every conversation in full."""

import hashlib
import random
from collections import defaultdict

import pytest

from candlewick.llm import prefix_trie as T

TURNS = "conv_id long, turn int, role string, text string, depth string, place int"


def built_in_full(turns, branches):
    own = defaultdict(list)
    for conv, turn, role, text in sorted(((c, t, r or "", x or "") for c, t, r, x, *_ in turns if c is not None), key=lambda x: (x[0], x[1] is not None, x[1] or 0, x[2].encode(), x[3].encode())):
        own[conv].append((role, text))
    bases = {c: (b, h) for c, b, h in branches}
    members = defaultdict(list)
    whole = {}
    for c in own:
        b, h = bases.get(c, (c, 0))
        whole[c] = own.get(b, [])[:h] + own[c][h:]
        for d in range(len(whole[c]) + 1):
            members[tuple(whole[c][:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, convs in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(convs) - 1) * len(node[-1][1].encode() if node else b"")
    rows = []
    for node, convs in members.items():
        ends = ",".join(map(str, sorted(c for c in convs if len(whole[c]) == len(node))))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def made_up_turns(seed, count, longest):
    """Made-up chats with few different texts, so that many share their beginnings."""
    draw = random.Random(seed)
    turns = []
    for conv in range(0, count):
        for turn in range(draw.randint(0, longest)):
            text = draw.choice(["yes", "no", "", None, "été", "why?"]) if turn > 2 else draw.choice(["hi", "hello"])
            turns.append((conv, draw.choice([turn, turn, None]), draw.choice(["user", None]), text, "x", 1))
    branches = [(c, c - c % 5, draw.randrange(9)) for c in range(count)]
    return turns, branches


@pytest.mark.parametrize("seed, count, longest", [(1, 60, 12), (2, 200, 6), (3, 7, 900)])
def test_nodes_equal_those_of_conversations_built_in_full(spark, seed, count, longest):
    turns, branches = made_up_turns(seed, count, longest)
    rows = spark.createDataFrame([*turns, *turns[:9], (None, 1, "user", "lost", "x", 1)], TURNS).repartition(3)
    got = T.prefix_trie(rows, spark.createDataFrame(branches, "conv_id long, base_id long, head int"))
    assert got.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]
    assert sorted(map(tuple, got.collect()), key=str) == built_in_full([*turns, *turns[:9]], branches)


def test_a_base_may_be_missing_or_shorter_than_the_head(spark):
    turns = [(1, 0, "user", "a", "", 0), (1, 1, "user", "b", "", 0), (2, 0, "user", "a", "", 0), (2, 1, "user", "x", "", 0), (2, 2, "user", "y", "", 0), (3, 0, "user", "q", "", 0)]
    branches = [(1, 9, 1), (2, 1, 2), (3, 9, 4)]
    got = T.prefix_trie(spark.createDataFrame(turns, TURNS), spark.createDataFrame(branches, "conv_id long, base_id long, head int"))
    assert sorted(map(tuple, got.collect()), key=str) == built_in_full(turns, branches)


def test_no_conversations_and_only_turnless_ones(spark):
    branches = spark.createDataFrame([(1, 9, 3)], "conv_id long, base_id long, head int")
    turns = spark.createDataFrame([(1, 0, "user", "a", "", 0)], TURNS)
    assert T.prefix_trie(turns.limit(0), branches).count() == 0
    assert [tuple(r) for r in T.prefix_trie(turns, branches).collect()] == [(1, 0, None, 1, 0, 1, 0, hashlib.sha256(b"1").hexdigest())]


def test_different_texts_with_equal_fingerprints_are_found(spark, monkeypatch):
    """Three remainders modulo 2 can't tell twenty texts apart, so the check must object."""
    monkeypatch.setattr(T, "PRIMES", (2, 2, 2))
    rows = spark.createDataFrame([(i, 0, "user", f"text {i}", "", 0) for i in range(20)], TURNS)
    stored = T._stored_turns(rows, 0)
    members = T._members(stored, T._branches(stored, spark.createDataFrame([], "conv_id long, base_id long, head int")))
    assert not T._equal_texts(members, stored)
