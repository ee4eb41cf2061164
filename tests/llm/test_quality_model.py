"""The character model against a plain count of the same formula, on small made-up texts."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from panelwright.llm import quality


def slow_model(texts):
    """Interpolated modified Kneser-Ney over dictionaries: a function from n-gram to log probability."""
    n = quality.ORDER
    padded = ["\n" * (n - 1) + t for t in texts]
    counts = Counter(t[i:i + n] for t in padded for i in range(len(t) - n + 1))
    orders = []
    while n:
        of = Counter(counts.values())
        cuts = [0.5] * 3
        if all(of[i] for i in (1, 2, 3, 4)):
            y = of[1] / (of[1] + 2 * of[2])
            cuts = [i + 1 - (i + 2) * y * of[i + 2] / of[i + 1] for i in range(3)]
            cuts = [min(max(cut, 0.05), i + 0.95) for i, cut in enumerate(cuts)]
        sums = defaultdict(lambda: [0, 0])
        for gram, c in counts.items():
            sums[gram[:-1]][0] += c
            sums[gram[:-1]][1] += cuts[min(c, 3) - 1]
        orders.append((counts, cuts, dict(sums)))
        counts = Counter(gram[1:] for gram in counts)
        n -= 1

    def p(gram, at=0):
        if at == len(orders):
            return 1 / 0x110000
        counts, cuts, sums = orders[at]
        c = counts.get(gram, 0)
        every, freed = sums.get(gram[:-1], (1, 1))
        return (c - cuts[min(c, 3) - 1] if c else 0) / every + freed / every * p(gram[1:], at + 1)

    return lambda gram: math.log(p(gram))


@pytest.mark.parametrize("hot_bits", [2, 12])
def test_scores_match_a_plain_model_however_many_grams_executors_hold(spark, documents, monkeypatch, hot_bits):
    monkeypatch.setattr(quality, "HOT_BITS", hot_bits)
    monkeypatch.setattr(quality, "PLACE_BITS", 16)
    monkeypatch.setattr(quality, "PORTION", 300)
    rng = random.Random(3)
    texts = ["".join(rng.choice("aab cdé\n") for _ in range(rng.randrange(1, 200))) for _ in range(40)]
    texts += ["", None, "\U0001f600\0x", "a" * 3000, "zzzz", texts[0]]
    logp = slow_model([t for t in texts[:20]])
    trusted = spark.range(20).toDF("trusted_id")
    rows = quality.score_documents(documents([*((i, t) for i, t in enumerate(texts)), (45, texts[1])]), trusted).collect()
    assert len(rows) == len(texts) + 1
    want = defaultdict(list)
    for i, t in [*enumerate(texts), (45, texts[1])]:
        padded = "\n" * (quality.ORDER - 1) + (t or "")
        each = [-logp(padded[j:j + quality.ORDER]) for j in range(len(t or ""))]
        mean = sum(each) / len(each) if each else None
        want[i].append((mean, math.sqrt(sum((x - mean) ** 2 for x in each)) / len(each)) if each else (None, None))
    got = defaultdict(list)
    for r in rows:
        got[r.doc_id].append((r.mean, r.error))
    for i in want:
        for a, b in zip(sorted(got[i], key=str), sorted(want[i], key=str), strict=True):
            assert a == (b if b[0] is None else pytest.approx(b, abs=1e-4))


def test_executors_hold_nearly_all_grams_that_fit(spark, documents):
    rng = random.Random(5)
    docs = documents([(i, "".join(rng.choice("abcdefgh") for _ in range(400))) for i in range(200)])
    counts = quality.count_documents(docs, spark.range(100).toDF("trusted_id")).cache()
    keys, values = quality.frequent_grams(counts, quality.train(counts.where("n > 0").select("gram", "n")))
    held = (values < 0).sum()
    assert 0.95 * counts.count() < held <= counts.count() and len(keys) == 1 << quality.HOT_BITS


def test_next_characters_share_one(spark, documents):
    rng = random.Random(12)
    texts = documents([(i, "".join(rng.choice("abc ") for _ in range(80))) for i in range(20)])
    model = quality.train(quality.count_grams(texts))
    every = [c + x for c in ("abca", "zzab", "\n\n\n\n") for x in "abc "]
    rows = quality.log_probabilities(spark.createDataFrame([(g,) for g in every], "gram string"), model)
    sums = rows.groupBy(F.substring("gram", 1, 4)).agg(F.sum(F.exp("logp"))).collect()
    assert len(sums) == 3 and all(0.99 < r[1] <= 1 + 1e-9 for r in sums)


def test_good_texts_without_an_id_stay(spark, documents):
    docs = documents([(None, "good text"), (1, "more good text"), (2, None)])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert sorted(r.text for r in quality.good_documents(docs, labels).collect()) == ["good text", "more good text"]
