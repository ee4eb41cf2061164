"""Masking leaves everything but personal data alone. All numbers are made up for the tests."""

import time

from panelwright.llm import mixing, pii, simhash


def test_other_columns_stay_exact(spark):
    big = 1152921504606846978
    rows = [(i, t, n, "x", None, "s", 5) for i, (t, n) in enumerate([("mail a@b.example now", None), (None, big), ("plain", big + 1), ("", 3)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, weight long, copies string, kept_id int, source string, n_chars int")
    got = sorted(pii.mask_personal_data(docs).collect())
    assert [r.weight for r in got] == [None, big, big + 1, 3] and pii.mask_personal_data(docs).schema == docs.schema
    assert [(r.text, r.n_chars) for r in got] == [("mail [EMAIL] now", 16), (None, 5), ("plain", 5), ("", 5)]
    for stage in (simhash.one_per_group, mixing.take_mix):
        kept = stage(docs.withColumnRenamed("weight", "copy"))
        assert kept.columns == ["doc_id", "text", "copy", "copies", "kept_id", "source", "n_chars"]
        assert {r.copies for r in kept.collect()} == {"x"}


def test_many_findings_in_one_text_take_seconds():
    model = pii.train_shapes()
    text = "mail a@b.example or (212) 555-0142 then\n" * 16000
    start = time.monotonic()
    (base, added), = pii.find_spans([text], model)
    assert len(base) == len(added) == 16000 and time.monotonic() - start < 60


def test_shapes_read_whole_words():
    assert pii.word_features("a-" * 30 + "1") != pii.word_features("a-" * 30 + "@")
