"""The conversation trie against one built turn by turn. All turns are made up for the test."""

import re
from hashlib import sha256
from random import Random

import pytest

from panelwright.llm.prefix_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, note string"


def plain_trie(talks):
    """``talks`` maps ids to lists of (role, text)."""
    members = {}
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = []
    for node, held in members.items():
        below = [n for n in members if n[:len(node)] == node]
        parents = {n[:-1] for n in members if n}
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        ends = ",".join(str(c) for c in sorted(held) if len(talks[c]) == len(node))
        rows.append((min(held), len(node), min(members[node[:-1]]) if node else None, len(held),
                     sum(len(n) == len(node) + 1 for n in below), sum(n not in parents for n in below), saved,
                     sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("portion", [6, 40, 1 << 17])
def test_nodes_match_a_plain_trie(spark, portion):
    random = Random(portion)
    talks = {}
    for c in range(120):
        talks[c * 3 - 30] = [(random.choice(("user", "assistant")), random.choice(("a b", "", "c d  e", "f")))
                             for _ in range(random.choice((1, 2, 3, 3, 4, 9)))]
    for c in range(400, 450):
        talks[c] = talks[0]  # a large group of copies
    for c in range(450, 470):
        talks[c] = talks[0] + [("user", "x y z")] * (c - 440)
    rows = [(c, t, r, x, "n") for c, turns in talks.items() for t, (r, x) in enumerate(turns)]
    talks |= {c: [] for c in range(900, 905)}
    silent = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    got = conversation_trie(spark.createDataFrame(rows, SCHEMA).repartition(4), silent, portion=portion).collect()
    assert sorted((tuple(r) for r in got), key=str) == plain_trie(talks)


def test_odd_turns(spark):
    rows = [(1, 2, "user", "b", ""), (1, None, None, None, ""), (1, 2, "user", "b", ""), (None, 1, "user", "lost", ""), (2, 0, "", "", "")]
    got = conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((tuple(r) for r in got), key=str) == plain_trie({1: [("", ""), ("user", "b"), ("user", "b")], 2: [("", "")]})
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    long = [(7, t, "user", f"turn {t} " * 50, "") for t in range(3000)]
    assert conversation_trie(spark.createDataFrame(long, SCHEMA)).count() == 3001
