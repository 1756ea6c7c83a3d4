"""Periodic runs against a version that tries every period at every place."""

import random

import pytest

from candlewick.llm.periodic_runs import find_runs, runs_of


def all_runs(words, length=2, repeats=2):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            stop = start + period
            while stop < len(words) and words[stop] == words[stop - period]:
                stop += 1
            if stop - start >= max(length, repeats * period):
                found.setdefault((start, stop - start), period)
            start = max(start + 1, stop - period + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda x: (x[0], x[2]))


@pytest.mark.parametrize("symbols", [1, 2, 3, 6])
def test_runs_equal_all_periods_tried(symbols):
    draw = random.Random(symbols)
    for size in [0, 1, 2, 3, 7, 20, 60, 150]:
        for _ in range(30):
            words = [draw.randrange(symbols) for _ in range(size)]
            if size > 20:
                words[10:40] = (words[10 : 10 + draw.randint(1, 9)] * 30)[:30]
            assert sorted(runs_of(words), key=lambda x: (x[0], x[2])) == all_runs(words)


def test_documents_keep_the_first_period_of_each_run(spark):
    draw = random.Random(5)
    texts = [None, "", " \n", "a", "a a a a a", "a a a a a a", "x" + " y z" * 4 + " end", "é é\té é é  é é", "a\vb\fa b a b a b a b"]
    for size in range(40, 400, 9):
        words = [f"w{draw.randrange(8)}" for _ in range(size)]
        at, period = draw.randrange(size), draw.randint(1, 12)
        words[at:] = (words[at : at + period] * size)[: size - at]
        texts.append(" ".join(words))
    texts += [" ".join(f"n{i}" for i in range(9_000)) + " la" * 20_000, texts[-1]]
    rows = [(i if i != 4 else None, t, 1, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int, found string")
    for row in find_runs(docs.repartition(3)).collect():
        words = (texts[4 if row.doc_id is None else row.doc_id] or "").split()
        runs = [(9_000, 20_000, 1)] if len(words) > 20_000 else all_runs(words, 6, 4)
        assert [tuple(x) for x in row.runs] == runs and row.n_words == len(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert find_runs(docs.limit(0)).count() == 0 and find_runs(docs).count() == len(texts)
