"""Repeated strings against a version that looks every string up in all earlier documents."""

import random

import pytest

from candlewick.llm import suffix_repeats as S


def looked_up(texts, width):
    """Texts as (doc_id, text), in any order: what is left, removed bytes and removed spans."""
    first = {}
    for i, text in texts:
        body = (text or "").encode()
        for k in range(len(body) - width + 1) if i is not None else ():
            string = body[k : k + width]
            first[string] = min(first.get(string, i), i)
    for i, text in texts:
        body = (text or "").encode()
        gone = [False] * len(body)
        for k in range(len(body) - width + 1) if i is not None else ():
            if first[body[k : k + width]] < i:
                gone[k : k + width] = [True] * width
        spans = sum(x and not (k and gone[k - 1]) for k, x in enumerate(gone))
        yield i, bytes(x for x, out in zip(body, gone, strict=True) if not out), len(body), sum(gone), spans


def made_up_texts(seed):
    """Copies, edited copies, shared passages, long uniform stretches and odd rows, made up for the test."""
    draw = random.Random(seed)
    prose = lambda n: " ".join("".join(draw.choice("aeiouéßnrst") for _ in range(draw.randint(1, 8))) for _ in range(n))
    passages = [prose(n) for n in (9, 12, 14, 30)]
    texts = []
    for i in range(250):
        kind = draw.randrange(6)
        if kind == 0 or not i:
            text = prose(draw.randint(0, 60))
        elif kind == 1:
            text = draw.choice(texts)[1] or ""
        elif kind in (2, 3):
            text = list(draw.choice(texts)[1] or "")
            for _ in range(draw.randint(1, 4)):
                at = draw.randint(0, len(text))
                text[at : at + draw.randint(0, 3)] = draw.choice(["x", "yz", ""])
            text = "".join(text)
        elif kind == 4:
            text = prose(draw.randint(0, 9)) + draw.choice(passages) + prose(draw.randint(0, 9)) + draw.choice(passages)
        else:
            text = draw.choice("ab") * draw.randint(40, 130) + draw.choice(["", prose(3)])
        texts.append((i, text))
    draw.shuffle(texts)
    return [*texts, (None, texts[0][1]), (None, None), (300, None), (301, ""), (302, texts[3][1]), (302, texts[3][1]), (-5, texts[4][1])]


@pytest.mark.parametrize("seed, width, piece", [(1, 50, 1 << 20), (2, 50, 97), (3, 17, 1 << 20)])
def test_strings_of_earlier_documents_are_cut(spark, seed, width, piece):
    texts = made_up_texts(seed)
    rows = spark.createDataFrame([(i, t, 1, b"x") for i, t in texts], "doc_id long, text string, part int, body binary").repartition(5)
    got = sorted((tuple(r[:1]) + (bytes(r.text), *r[2:]) for r in S.remove_repeated_strings(rows, width, piece).collect()), key=repr)
    assert got == sorted(looked_up(texts, width), key=repr)


def test_no_documents_and_only_short_ones(spark):
    rows = spark.createDataFrame([(1, "short"), (2, "short"), (3, None)], "doc_id long, text string")
    assert S.remove_repeated_strings(rows.limit(0)).count() == 0
    assert sorted(r.n_removed for r in S.remove_repeated_strings(rows).collect()) == [0, 0, 0]
