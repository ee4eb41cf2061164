"""Ranked search against scores worked out one document at a time."""

import re
from collections import Counter
from math import floor, log
from random import Random

import pytest

from panelwright.llm import lexical
from panelwright.llm.lexical import ranked_search, terms_of

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id long, text string, score string", "item_id long, text string, rank string"


def words(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, k=20):
    bags = [(d, Counter(words(t))) for d, t, _ in docs]
    n, total = sum(bool(b) for _, b in bags), sum(sum(b.values()) for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    out = set()
    for item, text, _ in items:
        scores = []
        for doc, bag in bags:
            m = 75 + 25 * sum(bag.values()) * n // max(total, 1)
            score = sum(floor(1000 * log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * bag[t] // (1000 * bag[t] + 12 * m))
                        for t in words(text) if bag[t])
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out |= {(item, i + 1, doc, -s) for i, (s, doc) in enumerate(sorted(scores)[:k])}
    return out


@pytest.mark.parametrize("vocabulary", [1 << 20, 60])
def test_ranks_match_plain_scores(spark, vocabulary):
    random = Random(3)
    vocab = ["the", "Ähre", "été", "x1", "A-B", "ÀB", "naïve", "日本", "row", "Tree", "_", " "] + [f"w{i}" for i in range(40)]

    def text(n):
        return random.choice((" ", ", ", "\n")).join(random.choices(vocab, [60 // (i + 1) + 1 for i in range(len(vocab))], k=n))

    docs = [(i, text(random.choice((1, 3, 8, 40))), "") for i in range(500)]
    docs += [(i, docs[7][1], "") for i in range(500, 800)]  # a large group of copies
    docs += [(900, None, ""), (901, "", ""), (902, "... !", ""), (None, docs[7][1], ""), (903, "the " * 5000, "")]
    items = [(i, text(6), "") for i in range(30)] + [(50, None, ""), (51, "unknownterm", ""), (52, docs[7][1], "")]
    got = ranked_search(spark.createDataFrame(docs, DOCS).repartition(5), spark.createDataFrame(items, ITEMS), vocabulary=vocabulary).collect()
    assert {tuple(r) for r in got} == plain_search(docs, items) and len(got) == len({(r.item_id, r["rank"]) for r in got})


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b", "")], DOCS), spark.createDataFrame([(1, "a", "")], ITEMS)
    for d, i in ((docs.limit(0), items), (docs, items.limit(0)), (docs.where("doc_id > 1"), items.limit(0))):
        assert ranked_search(d, i).collect() == []


def test_long_texts_are_cut_between_terms(monkeypatch):
    text = "ab, CD é1 " * 40 + "x" * 90 + " end"
    monkeypatch.setattr(lexical, "SLICE", 16)
    assert [t.decode() for some in terms_of(text) for t in some] == words(text)
    assert [t for some in terms_of("x" * 50) for t in some] == [b"x" * 50]
