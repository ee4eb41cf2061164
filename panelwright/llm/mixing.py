"""Mix document sources to target weights by Sainte-Laguë apportionment of equal blocks.

Documents are shuffled by a seeded hash into shards. Within a shard, each source's words are
cut into blocks of nearly equal size, and the shard's blocks are allocated to the sources by
highest quotients. A source's blocks are then chosen at seeded, evenly spread places, whole
passes first, so a document is taken as often as its source's target asks for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwright.llm.staging import stage_table

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Words to take from each source: ``(source, source_size, target)``.

    ``sizes`` has ``source`` and ``size``. Sources in code point order, null last, take the
    weights in turn and split ``share`` times all words. No target passes ``most`` times its
    source's size; what is over goes to the others by weight. Sorted by how soon a source
    fills up, the first sources are full and the rest share one level.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(ordered) - 1, F.lit(len(weights)))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1)
    cap = F.col("source_size") * float(most)
    filling = Window.orderBy(F.col("full_at"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = (by_source.withColumn("weight", weight).withColumn("cap", cap)
                     .withColumn("full_at", F.col("cap") / F.col("weight")))
    left = F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rows = rows.withColumn("level", left / open_weight)
    settled = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    return rows.select("source", "source_size", F.least("cap", F.coalesce(settled * F.col("weight"), "cap")).alias("target"))


def apportion(votes: DataFrame, group: str = "shard") -> DataFrame:
    """Sainte-Laguë seats within each group: adds ``seats`` to ``votes``.

    ``votes`` has the group, ``votes`` (seats wished for) and ``most`` (seats allowed). The
    group's seats, the rounded sum of its wishes, go to the highest quotients
    ``votes / (2 * seat - 1)``. A party's seats differ from its wish by at most the number of
    parties, and the seats wished for beyond what is allowed, so only quotients that near are
    ranked and the rest are settled.
    """
    parties = Window.partitionBy(group)
    beyond = F.ceil(F.sum(F.greatest(F.col("votes") - F.col("most"), F.lit(0.0))).over(parties))
    near = F.count("*").over(parties) + 1 + beyond
    wish = F.floor("votes")
    rows = (votes.withColumn("settled", F.least("most", F.greatest(F.lit(0), wish - near)))
                 .withColumn("reach", F.least("most", wish + near))
                 .withColumn("open", F.round(F.sum("votes").over(parties)).cast("long") - F.sum("settled").over(parties)))
    key = [group, "party"]
    seats = (rows.where("reach > settled")
                 .select(*key, "votes", "open", F.explode(F.sequence(F.col("settled") + 1, F.col("reach"))).alias("seat"))
                 .withColumn("rank", F.row_number().over(parties.orderBy((F.col("votes") / (2 * F.col("seat") - 1)).desc(), "party", "seat")))
                 .where("rank <= open").groupBy(*key).agg(F.count("*").alias("won")))
    return rows.join(seats, key, "left").withColumn("seats", F.col("settled") + F.coalesce("won", F.lit(0))).select(*votes.columns, "seats")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: int = 2,
                block: int = 64, shard_words: int = 1 << 17, seed: int = 42) -> DataFrame:
    """How many words of each document the mix takes.

    Returns ``doc_id``, ``size`` (words in the text), ``source_size``, ``target`` (its source's
    words to take), ``taken``, repeats counted, at most ``most`` times the size, and ``copies``,
    how often to take the document if it is taken whole or not at all. All choices
    come from hashes of ``doc_id`` and ``seed``, so reruns agree. Null and empty texts have size
    0 and nothing taken; documents without a source form a source of their own; repeated rows
    each count. Other columns of ``docs`` are not read.
    """
    sizes = stage_table(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "mix_sizes")
    targets = stage_table(source_targets(sizes, weights, share, most).withColumn(
        "shards", F.ceil(F.sum("source_size").over(Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)) / shard_words))
        .withColumn("party", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))), "mix_targets")
    draw = F.xxhash64("doc_id", F.lit(seed))
    dealt = (sizes.join(targets, sizes["source"].eqNullSafe(targets["source"]))
                  .select("doc_id", "size", "source_size", "target", "party", draw.alias("draw"),
                          F.pmod(draw, F.greatest("shards", F.lit(1))).alias("shard")))
    lots = dealt.groupBy("shard", "party").agg(
        F.sum("size").alias("words"), F.first("source_size").alias("source_size"), F.first("target").alias("target")).where("words > 0")
    blocks = F.greatest(F.lit(1), F.round(F.col("words") / block)).cast("long")
    quotas = apportion(lots.withColumn("blocks", blocks).select(
        "shard", "party", "words", "blocks", (F.col("blocks") * F.col("target") / F.col("source_size")).alias("votes"),
        (F.col("blocks") * most).alias("most"))).select("shard", "party", "words", "blocks", "seats")
    quotas = stage_table(quotas, "mix_quotas")
    along = Window.partitionBy("shard", "party").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = dealt.withColumn("until", F.sum("size").over(along)).join(quotas, ["shard", "party"], "left")
    taken, copies = _taken(seed)
    return placed.select("doc_id", "size", "source_size", "target", taken.alias("taken"), copies.alias("copies"))


def _taken(seed: int) -> tuple[Column, Column]:
    """Words taken, and whole copies, of a document that covers ``until - size`` to ``until`` of its lot.

    The lot's ``blocks`` cut its ``words`` evenly. Each is taken ``seats div blocks`` times, and
    the ``seats mod blocks`` left over fall on blocks evenly spread from a seeded start. Whole
    documents follow the block of their middle word.
    """
    words, blocks, extra = F.col("words"), F.col("blocks"), F.expr("seats % blocks")
    start = F.pmod(F.xxhash64("shard", "party", F.lit(seed)), F.col("blocks"))
    begin = F.col("until") - F.col("size")

    def chosen(j: Column) -> Column:
        return F.floor((j + start + 1) * extra / blocks) - F.floor((j + start) * extra / blocks)

    def inside(taken: Column, j: Column) -> Column:
        edges = F.floor(j * words / blocks), F.floor((j + 1) * words / blocks)
        shared = F.greatest(F.lit(0), F.least(F.col("until"), edges[1]) - F.greatest(begin, edges[0]))
        return (taken + chosen(j) * shared).cast("long")

    first = F.greatest(F.lit(0), F.floor(begin * blocks / words) - 1)
    last = F.least(blocks - 1, F.floor(F.col("until") * blocks / words) + 1)
    some = F.aggregate(F.sequence(first, last), F.lit(0).cast("long"), inside)
    middle = F.least(blocks - 1, F.floor((begin + F.col("size") / 2) * blocks / words))
    passes, empty = F.expr("seats div blocks"), F.col("size") == 0
    return (F.when(empty, 0).otherwise(passes * F.col("size") + some).cast("long"),
            F.when(empty, 0).otherwise(passes + chosen(middle)).cast("int"))


def take_mix(docs: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` that ``mix_sources`` takes, each as often as it takes the whole document.

    Columns stay as they are. Texts without words and rows without a ``doc_id`` are not taken.
    """
    copies = mix_sources(docs, **settings).where("copies > 0").groupBy(F.col("doc_id").alias("__taken")).agg(F.max("copies").alias("__copies"))
    repeated = docs.join(copies, F.col("doc_id") == F.col("__taken")).withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies")))
    return repeated.select(*[f"`{c}`" for c in docs.columns])
