"""The trie of conversation prefixes, built from sorted neighbours.

Conversations are sorted by their turns, so those that start alike stand together. Within a
portion of the sorted rows, the links between neighbours, each as deep as the turns they share, are
taken deepest first, and union-find joins what they link: every union makes a node where
conversations part. Only nodes that reach the edge of a portion can go on in the next one; these few
are merged over all portions afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwright.llm.mixing import WORD
from panelwright.llm.staging import stage_table

#: Turns of one portion, the root included; a longer conversation is a portion of its own.
PORTION = 1 << 17
KEY = 16
NODES = ("portion long, key binary, parent binary, depth long, low long, parent_low long, n long, children long, "
         "leaves long, shared long, before long, upto long, first boolean, last boolean, ends string")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``(conv_id, path, words)``: for the root and each turn, the key of its node and the words up to it.

    A key depends on all turns so far, so conversations share a key exactly as far as they share turns.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", role.alias("role"), F.md5(text).alias("mark"), F.regexp_count(text, F.lit(WORD)).alias("words"))
    listed = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    if conversations is not None:
        listed = conversations.select("conv_id").where("conv_id is not null").distinct().join(listed, "conv_id", "full")

    def chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            paths = []
            for said in batch["said"]:
                keys = [bytes(KEY)]
                for each in () if said is None else said:
                    keys.append(blake2b(keys[-1] + each.encode("utf-8", "surrogatepass"), digest_size=KEY).digest())
                paths.append(b"".join(keys))
            words = [np.cumsum([0, *(() if w is None else w)], dtype="<i8").tobytes() for w in batch["words"]]
            yield pd.DataFrame({"conv_id": batch["conv_id"], "path": paths, "words": words})

    said = F.transform("turns", lambda t: F.concat(t["mark"], t["role"]))
    return listed.select("conv_id", said.alias("said"), F.col("turns.words").alias("words")).mapInPandas(
        chain, "conv_id long, path binary, words binary")


def _shared(a: bytes, b: bytes) -> int:
    """How many turns two paths share. Keys cover all turns before, so bisection finds it."""
    low, high = 0, min(len(a), len(b)) // KEY
    while high - low > 1:
        at = (low + high) // 2
        low, high = (at, high) if a[at * KEY:at * KEY + KEY] == b[at * KEY:at * KEY + KEY] else (low, at)
    return low


def portion_nodes(ids: np.ndarray, paths: list[bytes], words: list[np.ndarray], portion: int) -> pd.DataFrame:
    """All nodes of the trie of these sorted conversations, one row each (see ``NODES``).

    ``first`` and ``last`` mark nodes that hold the first or last conversation. ``shared`` sums, over
    the links inside a node, the words up to where the two neighbours part.
    """
    m = len(ids)
    deep = [len(p) // KEY - 1 for p in paths]
    meet = [_shared(a, b) for a, b in zip(paths, paths[1:])]
    group = list(range(m))
    # of each group, kept at its first row: the depth of its top node so far and what is in it
    top, low, size, children, leaves, shared, ends = deep[:], ids.tolist(), [1] * m, [0] * m, [0] * m, [0] * m, [1] * m
    waiting: list[list[int]] = [[] for _ in range(m)]
    chains: list[tuple] = []
    above: list[int] = []

    def close(g: int, depth: int) -> None:
        """Write down the nodes of group ``g`` below ``depth``; they hold the same conversations."""
        for c in waiting[g]:
            above[c] = low[g]
        waiting[g] = [len(chains)]
        leaves[g] += not children[g]
        chains.append((g, depth, top[g], low[g], size[g], children[g], leaves[g], shared[g], ends[g]))
        above.append(0)
        top[g], children[g], ends[g] = depth, 1, 0

    def find(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    for link in sorted(range(m - 1), key=meet.__getitem__, reverse=True):
        depth, a, b = meet[link], find(link), link + 1
        for g in (a, b):
            if top[g] > depth:
                close(g, depth)
        group[b] = a
        low[a] = min(low[a], low[b])
        shared[a] += shared[b] + int(words[link][depth])
        for total in (size, children, leaves, ends):
            total[a] += total[b]
        if len(waiting[a]) < len(waiting[b]):
            waiting[a], waiting[b] = waiting[b], waiting[a]
        waiting[a] += waiting[b]
        waiting[b] = []
    close(0, -1)

    names = ["row", "over", "top", "low", "n", "children", "leaves", "shared", "ends"]
    chain = pd.DataFrame(chains, columns=names, dtype="int64").assign(above=above)
    out = chain.loc[chain.index.repeat(chain["top"] - chain["over"])].reset_index()
    out["depth"] = out["over"] + 1 + out.groupby("index").cumcount()
    inner, opening = out["depth"] < out["top"], out["depth"] == out["over"] + 1
    start = np.cumsum([0, *(d + 1 for d in deep)])
    at = start[out["row"]] + out["depth"].to_numpy()
    keys, counted = b"".join(paths), np.concatenate(words)
    rooted = out["depth"] == 0
    out["key"] = [keys[i * KEY:i * KEY + KEY] for i in at.tolist()]
    out["parent"] = [None if r else keys[i * KEY - KEY:i * KEY] for i, r in zip(at.tolist(), rooted)]
    out["upto"], out["before"] = counted[at], np.where(rooted, 0, counted[at - 1])
    out["parent_low"] = out["low"].where(~opening, out["above"]).astype("Int64").mask(rooted)
    out["first"], out["last"] = out["row"] == 0, out["row"] + out["n"] == m
    out["ends"] = [",".join(map(str, ids[r:r + e].tolist())) if e and not i else None for r, e, i in zip(out["row"], out["ends"], inner)]
    settled = out["ends"].notna() & ~out["first"] & ~out["last"]
    out.loc[settled, "ends"] = [sha256(e.encode()).hexdigest() for e in out.loc[settled, "ends"]]
    out.loc[inner, "children"] = 1
    return out.assign(portion=portion)[[c.split()[0] for c in NODES.split(", ")]]


def _forests(most_turns: int):
    """Cut a task's sorted conversations into portions and build each one's nodes."""

    def build(held: list[tuple], portion: int) -> pd.DataFrame:
        ids, paths, words = zip(*held)
        return portion_nodes(np.array(ids), list(paths), [np.frombuffer(w, "<i8") for w in words], portion)

    def forests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, turns, portion = [], 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            for row in zip(batch["conv_id"], batch["path"], batch["words"]):
                size = len(row[1]) // KEY
                if held and turns + size > most_turns:
                    yield build(held, portion)
                    held, turns, portion = [], 0, portion + 1
                held.append(row)
                turns += size
        if held:
            yield build(held, portion)

    return forests


def _hash_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One SHA-256 for each key from its lists in order, a part at a time."""
    key, running = None, None
    for batch in batches:
        for k, part in zip(batch["key"], batch["ends"]):
            if k == key:
                running.update(b"," + part.encode())
            else:
                if running:
                    yield pd.DataFrame({"ended": [key], "sha": [running.hexdigest()]})
                key, running = k, sha256(part.encode())
    if running:
        yield pd.DataFrame({"ended": [key], "sha": [running.hexdigest()]})


def _merged_edges(edges: DataFrame) -> DataFrame:
    """Nodes that reach the edge of a portion, merged over all portions.

    Where two portions meet, the nodes that both hold were counted twice: one child at each depth
    but the deepest, and one leaf if the earlier conversation ends there. The link between the
    two neighbours is also added to each node.
    """
    following = edges.select("portion").distinct().select(
        "portion", F.lead("portion").over(Window.orderBy("portion")).alias("next"))
    left = edges.where("last").join(following, "portion").select("next", "key", "depth", "upto", "before")
    ended = left.groupBy("next").agg(F.max("depth").alias("length"))
    right = edges.where("first").select(F.col("portion").alias("next"), "key")
    both = left.join(right, ["next", "key"])
    deepest = both.groupBy("next").agg(F.max("depth").alias("meet"), F.max("upto").alias("words"))
    counts = ["n", "children", "leaves", "shared"]
    again = both.join(deepest, "next").join(ended, "next").select(
        "key", F.lit(None).cast("binary").alias("parent"), "depth", F.lit(None).cast("long").alias("low"), "before",
        F.lit(0).alias("n"), (-(F.col("depth") < F.col("meet")).cast("int")).alias("children"),
        (-(F.col("meet") == F.col("length")).cast("int")).alias("leaves"), F.col("words").alias("shared"))
    return (edges.select("key", "parent", "depth", "low", "before", *counts).unionByName(again)
                 .groupBy("key", "depth", "before").agg(F.max("parent").alias("parent"), F.min("low").alias("low"),
                                                        *[F.sum(c).alias(c) for c in counts]))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, portion: int = PORTION) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    Returns a row for each node, from the root without turns at depth 0: ``conv_id``, the smallest
    conversation that begins so; ``depth``; ``parent_conv_id``, that of the node above (null for the
    root); ``n_convs``; ``n_children``; ``n_leaves``, nodes without children from here down;
    ``saved_tokens``, the words that sharing saves from here down, each node's last text being
    stored once instead of ``n_convs`` times; and ``ends_sha256``, the hash of the ascending,
    comma-joined ids of the conversations that end here.

    Turns run by ``turn`` (null first), then role and a hash of the text; repeated rows are
    repeated turns. Null roles and texts are empty, rows without a ``conv_id`` are left out.
    ``conversations`` (conv_id) may name further ones without turns, which end at the root. No
    conversations give no rows. A conversation's turns are put in order by one task, and
    ``portion`` bounds how many turns a task holds at a time.
    """
    paths = conversation_paths(turns, conversations)
    order = ["path", "conv_id"]
    nodes = stage_table(paths.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(_forests(portion), NODES), "trie_nodes")
    inside, edges = nodes.where("not first and not last"), nodes.where("first or last")
    merged = stage_table(_merged_edges(edges), "trie_edges")
    above = merged.select(F.col("key").alias("over"), F.col("low").alias("over_low"))
    lists = edges.where("ends is not null").select("key", "portion", "ends").repartition("key").sortWithinPartitions("key", "portion")
    ended = lists.mapInPandas(_hash_ends, "ended binary, sha string")
    # a node's parent may be open; portions look such parents up once, not each of their nodes
    opened = edges.select("portion", "key").join(above, F.col("key") == F.col("over")).select(
        F.col("portion").alias("of"), "over", "over_low")
    closed = inside.join(opened, (F.col("portion") == F.col("of")) & (F.col("parent") == F.col("over")), "left").select(
        "low", "depth", F.coalesce("over_low", "parent_low").alias("parent_low"), "n", "children", "leaves", "shared", "before", "ends")
    wide = (merged.join(above, F.col("parent") == F.col("over"), "left").join(ended, F.col("key") == F.col("ended"), "left")
                  .select("low", "depth", F.col("over_low").alias("parent_low"), "n", "children", "leaves", "shared", "before", F.col("sha").alias("ends")))
    long = {c: F.col(c).cast("long") for c in ("depth", "n", "children", "leaves")}
    return closed.unionByName(wide).select(
        F.col("low").alias("conv_id"), long["depth"].alias("depth"), F.col("parent_low").alias("parent_conv_id"),
        long["n"].alias("n_convs"), long["children"].alias("n_children"), long["leaves"].alias("n_leaves"),
        (F.col("shared") - (F.col("n") - 1) * F.col("before")).cast("long").alias("saved_tokens"),
        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
