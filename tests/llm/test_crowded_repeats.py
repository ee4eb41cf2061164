"""Strings that many documents share, but that are too short to be repeats themselves."""

import random
from collections import Counter

from panelwright.llm import repeats


def test_windows_around_a_short_notice_are_dealt_evenly(spark, documents, monkeypatch):
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 1 << 14)
    rng = random.Random(15)

    def letters(n):
        return "".join(rng.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(n))

    notice, passage = letters(150), letters(60)
    texts = [letters(300) + notice + letters(300) for _ in range(400)]
    texts += [letters(300) + notice + passage + letters(300) for _ in range(2)]
    docs = documents(list(enumerate(texts)))
    table = spark.sparkContext.broadcast(repeats._repeated_digits(docs, 200))
    dealt = docs.select("doc_id", "text").mapInPandas(repeats._survivors(table, 200, 16), "bucket int, hashes binary, places binary")
    sizes = Counter()
    for row in dealt.where("bucket >= 0").collect():
        sizes[row.bucket] += len(row.hashes) // 8
    assert max(sizes.values()) < 0.15 * sum(sizes.values())
    removed = {r.doc_id: r.n_removed for r in repeats.remove_repeats(docs).collect()}
    assert all(removed[i] == 0 for i in range(400)) and removed[400] == removed[401] >= 210
