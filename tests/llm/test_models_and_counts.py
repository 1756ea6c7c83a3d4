"""Token counts after edits, toxicity on held-out labels, and verdicts on pages."""

import random

import numpy as np
import pyarrow as pa

from candlewick.llm import token_counts, toxicity, url_filter
from candlewick.llm.components import components
from candlewick.llm.tokens import Encoder


def test_edited_texts_are_counted_right(spark, tokenizer_dir):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    dice = random.Random(3)
    pieces = ["", " ", "a", "don't stop", "\n\n  x", "  é　", " 12345", "word " * 2000]
    rows = [(i, "".join(dice.choice(pieces[:7]) for _ in range(n)), [(dice.randrange(n + 2), dice.choice([0, 1, 9]), dice.choice(pieces)) for _ in range(5)]) for i, n in enumerate([0, 1, 5, 50, 900, 900])]
    rows += [(6, None, [(0, 0, "new")]), (7, "same", None), (8, "odd", [None, (None, None, None), (-5, 99, None)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<at:int,removed:int,inserted:string>>")
    done = {r.doc_id: r for r in token_counts.apply_edits(token_counts.count_tokens(docs, tokenizer_dir), tokenizer_dir).collect()}
    for i, text, edits in rows:
        for at, removed, inserted in (e for e in edits or [] if e):
            text, at = text or "", min(max(at or 0, 0), len(text or ""))
            text = text[:at] + (inserted or "") + text[at + (removed or 0) :]
        assert done[i].text == text
        assert done[i].n_tokens == len(tokenizer.encode(text or "", add_special_tokens=False).ids)
    assert done[7].n_encoded == 0
    assert token_counts.count_tokens(docs.limit(0), tokenizer_dir).count() == 0


def test_new_chunks_do_not_run_into_each_other(tokenizer_dir):
    """The texts are made up; they end in white space, begin with blank lines or hold the marker between documents."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    dice = random.Random(7)
    parts = ["\n", "\n\n", " ", "\t", "\u00a0", "\u3000", "<|endoftext|>", "<|endoftext", "Bar", "it's", "é", "12"]
    texts = ["Foo\n", "Foo\n\nBar", "a <|endoftext|>\n\nb<|endoftext|>", *("".join(dice.choices(parts, k=dice.randrange(9))) for _ in range(3000))]
    for batch in (texts[:3], texts):
        found = Encoder(tokenizer_dir).encode(pa.array(batch))
        for text, a, b in zip(batch, found.first[:-1], found.first[1:], strict=True):
            assert found.ids[a:b].tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_toxic_texts_are_told_apart(spark):
    """The insults are made up, and the labels of the judged texts are never seen."""
    dice = random.Random(5)
    plain = [f"word{i}" for i in range(300)]
    rows = []
    for i in range(900):
        text = dice.choices(plain, k=dice.randrange(5, 200))
        if i % 5 == 0:
            text[dice.randrange(len(text))] = dice.choice(["Grumblehead!", "snorkbrain", "fizzwit,"])
        rows.append((i, " ".join(text), int(i % 5 == 0)))
    rows += [(900, None, None), (901, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = docs.where("doc_id % 3 <> 1").select("doc_id", "toxic")
    judged = {r.doc_id: r for r in toxicity.score_toxicity(docs, labels).collect()}
    held_out = [r for i, r in judged.items() if i % 3 == 1 and i < 900]
    right = sum((r.toxicity >= toxicity.THRESHOLD) == bool(r.toxic) for r in held_out)
    assert right >= 0.97 * len(held_out)
    assert judged[900].toxicity == judged[901].toxicity < toxicity.THRESHOLD
    assert toxicity.without_toxic_documents(docs, labels).columns == docs.columns
    unlabelled = {r.toxicity for r in toxicity.score_toxicity(docs, labels.limit(0)).collect()}
    assert len(unlabelled) == 1 and unlabelled.pop() < 1e-6
    assert toxicity.score_toxicity(docs.limit(0), labels).count() == 0


def test_pages_follow_the_longest_rule_then_the_graph(spark):
    urls = {
        1: "http://A.Example.NET/en/1?x#y",
        2: "https://a.example.net/de/",
        3: "https://x.org/fr/2",
        4: "https://example.com/de/9",
        5: "https://friend.example.io/",
        6: "no scheme",
        7: None,
        8: "https://lonely.example.io?x",
    }
    html = {5: '<a href="https://bad.example.net/x">bad.example.net</a>'}
    urls[9] = "https://bad.example.net/x"
    pages = spark.createDataFrame([(i, u, html.get(i)) for i, u in urls.items()], "page_id long, url string, html string")
    found = {r.page_id: tuple(r)[1:] for r in url_filter.judge_pages(pages).collect()}
    assert found[1] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert found[2][2:] == ("net/", "block") and found[3][2:] == ("org/fr/", "allow") and found[4][2:] == ("example.com/de/", "block")
    assert found[5][2:] == (None, "block")
    assert found[6] == found[7] == ("", "", None, "allow")
    assert found[8] == ("lonely.example.io", "", None, "allow")
    assert url_filter.judge_pages(pages.limit(0)).count() == 0


def test_hosts_without_pages_pass_distrust_on(spark):
    """The pages are made up; neither spam.net nor ads.shady.example.com has a page here."""
    pages = [
        (1, "https://fan.example.io/", '<a href="https://spam.net/x">win</a>'),
        (2, "https://guest.example.org/", "see ads.shady.example.com"),
        (3, "https://shady.example.com/de/", None),
        (4, "https://calm.example.io/", "see quiet.example.org"),
    ]
    found = {r.page_id: r.verdict for r in url_filter.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {1: "block", 2: "block", 3: "block", 4: "allow"}


def test_a_host_is_judged_by_all_its_pages(spark):
    """The pages are made up: one host has a single odd link, another has hardly any other links, a third has a blocked section."""
    pages = [(i, f"https://paper.io/{i}", "see cdn.spam.net" if i == 7 else "see friend.io") for i in range(100)]
    pages += [(100 + i, f"https://farm.io/{i}", f"see shop{i}.spam.net") for i in range(20)]
    pages += [(200 + i, f"https://www.example.com/{'de' if i < 2 else 'en'}/{i}", None) for i in range(4)] + [(300, "https://bare.io/", None)]
    rows = [(*page, "a", "b", "c") for page in pages]
    found = url_filter.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string, host string, verdict string, _salt string"))
    assert found.columns == ["page_id", "host", "path", "rule", "verdict"]
    blocked = {r.page_id for r in found.where("verdict = 'block'").collect()}
    assert blocked == {*range(100, 120), 200, 201}


def test_host_scores_equal_plain_pagerank(spark):
    draw = np.random.default_rng(6)
    n = 30
    share = draw.random((n, n)) * (draw.random((n, n)) < 0.15)
    np.fill_diagonal(share, 0)
    share /= np.maximum(share.sum(1, keepdims=True), 1)
    good, bad = (draw.random((2, n)) * (draw.random((2, n)) < 0.2)).tolist()
    hosts = spark.createDataFrame([(f"h{i}", good[i], bad[i]) for i in range(n)], "host string, good double, bad double")
    shares = spark.createDataFrame([(f"h{a}", f"h{b}", float(share[a, b])) for a, b in zip(*share.nonzero(), strict=True)], "source string, target string, share double")
    found = {r.host: tuple(r)[1:] for r in url_filter.host_scores(hosts, shares).collect()}
    good, bad = np.array(good), np.array(bad)
    trust, rank, distrust = good, np.ones(n), np.zeros(n)
    for _ in range(url_filter.ROUNDS):
        trust, rank = 0.15 * good + 0.85 * trust @ share, 0.15 + 0.85 * rank @ share
        distrust = 0.85 * share @ (bad + (1 - bad) * distrust)
    assert np.allclose([found[f"h{i}"] for i in range(n)], np.column_stack([trust, rank, distrust]))


def test_long_chains_are_one_component(spark):
    links = spark.range(200).selectExpr("id + 1 as a", "id as b").union(spark.sql("select 500L as a, 400L as b"))
    found = {r.node: r.component for r in components(links).collect()}
    assert {found[i] for i in range(201)} == {0} and found[500] == found[400] == 400
