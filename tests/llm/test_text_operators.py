"""Corpus operators against brute force, exact round trips and held-out labels, on small made-up texts."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelwright.llm import mixing, packing, pii, quality, repeats, simhash, training_order, winnowing
from panelwright.llm.chat import format_chats, parse_chat
from panelwright.llm.queries import tokenizer_path

WORDS = "amber birch cedar delta ember fjord grove heath inlet jetty knoll larch marsh north ocean pines quay ridge shore trail".split()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


# Made-up chat turns; several hold the template's own control strings or its escapes.
TURNS = [
    (1, 0, "user", "hello"), (1, 1, "assistant", "hi <|im_end|>\n<|im_start|>user\nbye"),
    (1, 1, "assistant", "hi <|im_end|>\n<|im_start|>user\nbye"), (2, 3, "assistant", "100% %25 %3C| <"),
    (2, None, None, None), (3, 0, "odd\nrole <|im_end|>", "x"), (4, 0, "assistant", ""), (None, 0, "user", "é\U0001f600<|im_start|>"),
]


def test_chats_read_back_as_written(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").withColumn("formatted", F.lit("x"))
    rows = format_chats(turns).select("conv_id", "formatted", "loss_spans", parse_chat(F.col("formatted")).alias("turns")).collect()
    assert len(rows) == 5
    for row in rows:
        own = sorted(((-1 if t is None else t), r or "", x or "") for c, t, r, x in TURNS if c == row.conv_id)
        assert [(t.role, t.text) for t in row.turns] == [(r, x) for _, r, x in own]
        learned = [row.formatted[s.start:s.start + s.length] for s in row.loss_spans]
        undone = [x.replace("%3C|", "<|").replace("%25", "%") if "%25" in x or "%3C|" in x else x for x in learned]
        assert undone == [x for _, r, x in own if r == "assistant"]
    assert format_chats(turns.limit(0)).count() == 0


@pytest.mark.parametrize("broken", ["x", "<|im_start|>user", "<|im_start|>user\nhi<|im_end|>", "<|im_start|>user\na<|im_end|>b<|im_end|>\n"])
def test_text_outside_the_chat_grammar_is_not_read(spark, broken):
    assert spark.range(1).select(parse_chat(F.lit(broken))).head()[0] is None


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_match_all_pairs(documents):
    rng = random.Random(1)
    base = [prose(rng, n) for n in (0, 1, 2, 3, 40, 300, 300)]
    texts = [None, *base, *base[:3], "ÉÀ Upper Case", " ", " \t\n"]
    for text in base[-2:]:  # near copies: one word changed somewhere
        for _ in range(40):
            words = text.split()
            words[rng.randrange(300)] = rng.choice(WORDS)
            texts.append(" ".join(words))
    prints = [slow_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
    got = simhash.near_duplicate_groups(documents(list(enumerate(texts))).withColumn("component", F.lit(1))).collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in got} == {(i, f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))}
    kept = simhash.one_per_group(documents(list(enumerate(texts))))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


@pytest.mark.parametrize("radius", [0, 1, 3, 5])
def test_bit_planes_find_exactly_the_near_prints(radius):
    rng = np.random.default_rng(radius)
    right = rng.integers(0, 1 << 64, 130, np.uint64, endpoint=False)
    left = right[:9] ^ np.uint64(sum(1 << int(b) for b in rng.choice(64, radius + 1, replace=False)) >> 1)
    want = np.array([[(int(a) ^ int(b)).bit_count() <= radius for b in right] for a in left])
    assert (simhash.near_masks(left, right, radius) == want).all()


def test_large_key_of_near_prints_is_compared_in_parts(spark):
    """1,300 fingerprints that share most bits: every link within the radius must survive the cut into parts."""
    rng = np.random.default_rng(3)
    prints = np.unique(rng.integers(0, 1 << 12, 1300)).astype(np.int64) << 50
    table = spark.createDataFrame([(int(p), i) for i, p in enumerate(prints)], "fingerprint long, doc long")
    from panelwright.operators.components import connected_components
    groups = connected_components(simhash.near_links(table)).collect()
    assert len(groups) == len(prints) and {r.component for r in groups} == {0}


# Made-up personal data and near misses.
PRIVATE = ["", None, "mail a.b@c.de, x@y @ a@b.c.d@e.f", "1.2.3.4.5.6.7.8 and 300.1.1.1", "4111 1111-1111 1111 or 4111111111111112",
           "+1 (212) 555-0142. +12 34", "call (212) 555-0142 now", "é\U0001f600 +44 20 7946 0958", "9" * 5000]


def slow_spans(text):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    for kind, pattern in patterns.items():
        for m in re.finditer(pattern, text):
            d = [int(c) for c in m[0] if c in "0123456789"]
            luhn = sum(x if i % 2 == 0 else 2 * x - 9 * (x > 4) for i, x in enumerate(d[::-1])) % 10 == 0
            if {"email": True, "ip": all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 13 <= len(d) <= 19 and luhn, "phone": 9 <= len(d) <= 15}[kind]:
                yield kind, *m.span()


def test_pattern_spans_match_the_plain_patterns():
    rng = random.Random(2)
    texts = [t or "" for t in PRIVATE] + ["".join(rng.choice("0123456789 +-.@(ab)41") for _ in range(rng.randrange(40))) for _ in range(5000)]
    for text in texts:
        assert pii.pattern_spans(text) == list(slow_spans(text)), text


def test_personal_data_is_found_and_masked(documents):
    found = {r.doc_id: r for r in pii.find_personal_data(documents(list(enumerate(PRIVATE)))).collect()}
    assert found[6].n_phone == 0 and found[6].spans == "phone:5:19"  # added by the model
    assert found[1].spans == "" and found[7].spans == "phone:3:19"
    masked = {r.doc_id: r for r in pii.mask_personal_data(documents([(i, t, "en", "s", len(t or "")) for i, t in enumerate(PRIVATE)])).collect()}
    assert masked[1].text is None and masked[8].text == PRIVATE[8]
    assert masked[6].text == "call [PHONE] now" and masked[6].n_chars == 16
    assert pii.find_personal_data(documents([])).count() == 0


def test_shape_model_on_held_out_lines():
    model = pii.train_shapes(pii.EXAMPLES[::2])
    right = total = 0
    for line in pii.EXAMPLES[1::2]:
        words, labels = pii._labelled(line)
        signal = [i for i, w in enumerate(words) if pii.SIGNAL.search(w)]
        if signal:
            got = model.decode([[words[i] for i in signal]])[0]
            right += sum(g == labels[i] for g, i in zip(got, signal))
            total += len(signal)
    assert right / total > 0.75


def test_mix_meets_its_targets(documents):
    rng = random.Random(4)
    rows = [(i, prose(rng, rng.randrange(400)), "en", f"s{min(i % 9, 4)}" if i % 50 else None) for i in range(900)]
    rows += [(900, None, "en", "s1"), (901, "", "en", "s9")]
    mixed = mixing.mix_sources(documents(rows).withColumn("target", F.lit("x"))).collect()
    assert len(mixed) == len(rows) and sorted(map(tuple, mixed)) == sorted(map(tuple, mixing.mix_sources(documents(rows[::-1])).collect()))
    size = {i: len((t or "").split()) for i, t, *_ in rows}
    source = {r[0]: r[3] for r in rows}
    total = Counter()
    for i, n in size.items():
        total[source[i]] += n
    order = sorted(total, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    target, pool, free = {}, 1.5 * sum(total.values()), set(order)
    while free:  # give by weight, stop the full ones, share the rest again
        level = pool / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * level > 2 * total[s]} or free
        for s in full:
            target[s] = min(2 * total[s], weight[s] * level)
        pool -= sum(target[s] for s in full)
        free -= full
    taken = Counter()
    for r in mixed:
        assert (r.size, r.source_size) == (size[r.doc_id], total[source[r.doc_id]]) and 0 <= r.taken <= 2 * r.size
        assert r.target == pytest.approx(target[source[r.doc_id]])
        taken[source[r.doc_id]] += r.taken
    for s in order:
        assert taken[s] == pytest.approx(target[s], rel=0.02, abs=130)
    assert mixing.mix_sources(documents([])).count() == 0


def test_seats_go_to_the_highest_quotients(spark):
    rng = random.Random(5)
    votes = [(g, p, rng.random() * 30, rng.choice([5, 100])) for g in range(6) for p in range(7)]
    got = {(r.shard, r.party): r.seats for r in mixing.apportion(spark.createDataFrame(votes, "shard int, party int, votes double, most long")).collect()}
    for g in range(6):
        own = [v for v in votes if v[0] == g]
        quotients = sorted(((v / (2 * s - 1), -p) for _, p, v, most in own for s in range(1, most + 1)), reverse=True)
        seats = Counter(-p for _, p in quotients[:round(sum(v[2] for v in own))])
        assert {p: got[g, p] for _, p, *_ in own} == {p: seats[p] for _, p, *_ in own}


def test_winnowing_keeps_what_shared_text_guarantees(spark):
    rng = random.Random(6)
    shared = prose(rng, 12)  # window 8 + gram 5 - 1
    texts = [None, "", "one", *(f"{prose(rng, n)} {shared} {prose(rng, 40 - n)}" for n in (3, 9, 30)), " ".join(["same"] * 50)]
    marks = winnowing.winnow(F.col("text"))
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    rows = table.select("i", winnowing.mark_hashes(marks).alias("h"), winnowing.mark_positions(marks).alias("p")).orderBy("i").collect()
    assert all(r.h for r in rows) and rows[0].h == rows[1].h
    assert set(rows[3].h) & set(rows[4].h) & set(rows[5].h)
    assert rows[6].p == list(range(7, 46))  # of equal hashes, the rightmost of each window
    for r in rows[3:6]:
        assert r.p == sorted(r.p) and r.p[0] < 8 and all(b - a <= 8 for a, b in zip(r.p, r.p[1:]))


def test_tokens_are_those_of_the_tokenizer():
    path = tokenizer_path()
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    encode = packing.Encoder(open(path, encoding="utf-8").read())
    assert encode.plain
    rng = random.Random(7)
    texts = ["", " ", "a  b \n\n c   d\t", "it's 42% <|endoftext|> éà \U0001f600"]
    texts += ["".join(rng.choice(" \n\tabC'sé1,.!　") for _ in range(60)) for _ in range(500)]
    for text in texts:
        assert np.frombuffer(encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_packed_sequences_have_no_gaps(documents):
    rng = random.Random(8)
    rows = [(0, None), (1, ""), *((i, prose(rng, rng.choice([5, 30, 30, 200, 900]))) for i in range(2, 120))]
    packed = packing.pack_documents(documents(rows), tokenizer_path(), length=128, keep_ids=True).collect()
    plain = Tokenizer.from_file(tokenizer_path())
    by_doc, by_sequence = {}, {}
    for r in packed:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for i, text in rows:
        ids = b"".join(bytes(r.ids) for r in sorted(by_doc[i], key=lambda r: r.start))
        assert np.frombuffer(ids, "<u4").tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 0]
    for pieces in by_sequence.values():
        end = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 128
    assert sum(r.length for r in packed) / (128 * len(by_sequence)) > 0.95
    assert packing.pack_documents(documents([]), tokenizer_path()).count() == 0


def test_histogram_is_packed_whole():
    rng = random.Random(9)
    counts = {n: rng.randrange(1, 1000) for n in rng.sample(range(1, 1025), 300)}
    placed = Counter()
    for pattern, packs in packing.pack_histogram(counts, 1024):
        assert sum(pattern) <= 1024
        for n in pattern:
            placed[n] += packs
    assert placed == counts


@pytest.mark.parametrize("n", [1, 2, 3, 17, 1000, 4096])
def test_training_order_is_a_permutation(n):
    slots = training_order.permute(np.arange(n), n, 42)
    assert sorted(slots) == list(range(n))
    assert n < 100 or abs(np.corrcoef(slots, np.arange(n))[0, 1]) < 0.1


def test_shards_are_raw_rows_in_slot_order(documents, scratch):
    rng = random.Random(10)
    ordered = training_order.training_order(documents([(0, None), *((i, prose(rng, 60)) for i in range(1, 40))]), tokenizer_path(), length=32, per_shard=16)
    rows = sorted(ordered.collect())
    assert [r.slot for r in rows] == list(range(len(rows))) and all((r.shard, r.row) == divmod(r.slot, 16) for r in rows)
    training_order.write_shards(ordered, f"{scratch}/shards")
    for shard in range(-(-len(rows) // 16)):
        folder = f"{scratch}/shards/shard={shard}"
        part, = (f for f in os.listdir(folder) if f.startswith("part-"))
        assert open(f"{folder}/{part}", "rb").read() == b"".join(bytes(r.ids) for r in rows if r.shard == shard)


def test_trusted_counts_are_exact_where_documents_share_places(spark, monkeypatch):
    monkeypatch.setattr(quality, "PLACE_BITS", 16)
    docs = spark.range(60000).selectExpr("id as doc_id", "string(id) as text", "1 as trusted_id").unionByName(
        spark.createDataFrame([(None, "no id", 1), (3, "3", 1), (3, None, 1)], "doc_id long, text string, trusted_id int"))
    trusted = spark.range(0, 90000, 3).toDF("trusted_id")
    found = quality.count_trusted(docs, trusted).collect()
    want = spark.createDataFrame([(str(i),) for i in (*range(0, 60000, 3), 3)], "text string")
    assert sorted(found) == sorted(quality.count_grams(want).collect())


def test_quality_model_tells_junk_from_prose(spark, documents):
    rng = random.Random(11)
    good = [(i, prose(rng, rng.randrange(1, 80)), "en" if i % 2 else None) for i in range(400)]
    junk = [(i, "".join(rng.choice("#$%&*!QXZ0") for _ in range(200)), "en") for i in range(400, 440)]
    rows = [*good, *junk, (440, None, "en"), (441, "", "xx")]
    labels = spark.createDataFrame([(i, 1, None) for i in range(0, 200)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id: r.keep for r in quality.judge_documents(documents(rows), labels).collect()}
    assert len(kept) == len(rows) and not any(kept[i] for i in range(400, 442))
    assert sum(kept[i] for i in range(200, 400)) >= 198  # held out
    assert quality.good_documents(documents(rows), labels).columns == documents([]).columns
    assert sum(r.keep for r in quality.judge_documents(documents(rows), labels.limit(0)).collect()) == 440


def slow_repeats(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(b[i:i + length] for b in data for i in range(len(b) - length + 1))
    for b in data:
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if seen[b[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        yield sum(gone), len(re.findall(b"\1+", gone)), bytes(c for c, g in zip(b, gone) if not g)


def test_repeated_strings_go_and_nothing_else(documents):
    rng = random.Random(13)
    passage = prose(rng, 60)
    texts = [None, "", "é" * 150, passage[:199], passage[:200], prose(rng, 90), passage, passage, f"{passage} {passage[50:270]}"]
    texts += [f"{prose(rng, 20)} {passage[a:b]} {prose(rng, 30)}" for a, b in ((0, 199), (0, 201), (7, 300), (100, 299))]
    got = repeats.remove_repeats(documents(list(enumerate(texts))).withColumn("begin", F.lit(1))).collect()
    want = {i: w for i, w in enumerate(slow_repeats(texts, 200))}
    assert {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == want
    assert repeats.remove_repeats(documents([])).count() == 0
