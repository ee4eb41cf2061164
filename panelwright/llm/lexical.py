"""Ranked lexical search over bags of words.

Each document is reduced to its bag: how often it holds each word of the items that are searched.
Documents with equal bags and equal length weights score alike for every item, so they form a class
that is scored once. Only the classes that reach an item's best are expanded to their documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import floor, log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwright.llm.staging import stage_table, text_portions

#: ASCII letters are lowered and all other ASCII characters but digits separate terms.
TERM_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(128)).lower() + bytes(range(128, 256))
#: Bytes of a text cut into terms at a time.
SLICE = 1 << 24
#: Distinct terms of the items sent to the executors at a time; more items are searched in blocks.
VOCABULARY = 1 << 20
#: Scores held at a time while a task ranks classes.
SCORES = 1 << 22


def terms_of(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a whole text, in lists of bounded size: runs of ASCII letters and digits and of other characters."""
    left = (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES)
    at = 0
    while at < len(left):
        end = left.rfind(b" ", at, at + SLICE) if len(left) > at + SLICE else len(left)
        if end <= at:
            end = left.find(b" ", at + SLICE) % (len(left) + 1)  # not found: up to the end
        yield left[at:end].split()
        at = end + 1


def item_terms(items: DataFrame) -> DataFrame:
    """``(item_id, term, repeats)`` of ``items`` (item_id, text)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in text_portions(batches):
            for item, text in zip(batch["item_id"], batch["text"]):
                found = Counter(t for some in terms_of(text) for t in some)
                yield pd.DataFrame({"item_id": item, "term": list(found), "repeats": list(found.values())})

    return (items.where("item_id is not null").select("item_id", "text").mapInPandas(count, "item_id long, term binary, repeats long")
                 .groupBy("item_id", "term").agg(F.sum("repeats").alias("repeats")))


def document_bags(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """``(doc_id, n_terms, bag)``: all terms of a document, and (place in ``vocabulary``, count) pairs as 32-bit numbers."""
    known = docs.sparkSession.sparkContext.broadcast({t: i for i, t in enumerate(vocabulary)})

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place = known.value
        for batch in text_portions(batches):
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                total, held = 0, Counter()
                for some in terms_of(text):
                    total += len(some)
                    held.update(filter(None.__ne__, map(place.get, some)))
                rows.append((doc, total, np.array(sorted(held.items()), "<u4").tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_terms", "bag"]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(reduce, "doc_id long, n_terms long, bag binary")


def _document_counts(classes: DataFrame, size: int) -> np.ndarray:
    """In how many documents each term of the vocabulary occurs."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for bag, docs in zip(batch["bag"], batch["docs"]):
                total[np.frombuffer(bag, "<u4")[::2]] += docs
        found = np.flatnonzero(total)
        yield pd.DataFrame({"term": found, "docs": total[found]})

    found = classes.select("bag", "docs").mapInPandas(count, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).toPandas()
    out = np.zeros(size, np.int64)
    out[found["term"]] = found["docs"]
    return out


def best_classes(classes: DataFrame, postings: pd.DataFrame, weights: np.ndarray, k: int) -> DataFrame:
    """``(item, class_id, score)``: the ``k`` best classes of each item within each task.

    ``postings`` has ``term``, ``item`` (from 0) and ``repeats``, in order of ``term``. Equal scores
    go by the smaller ``class_id``.
    """
    n_items = int(postings["item"].max()) + 1
    starts = np.searchsorted(postings["term"], np.arange(len(weights) + 1))
    shared = classes.sparkSession.sparkContext.broadcast((starts, postings["item"].to_numpy(), postings["repeats"].to_numpy(), weights))
    height = max(1, SCORES // n_items)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        starts, items, repeats, weights = shared.value
        best = pd.DataFrame({"item": [], "class_id": [], "score": []}, dtype="int64")
        for batch in batches:
            for at in range(0, len(batch), height):
                rows = batch.iloc[at:at + height]
                total = np.zeros((len(rows), n_items), np.int64)
                for out, bag, m in zip(total, rows["bag"], rows["m"]):
                    term, tf = np.frombuffer(bag, "<u4").astype(np.int64).reshape(-1, 2).T
                    each = weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * m))
                    sizes = starts[term + 1] - starts[term]
                    post = np.arange(sizes.sum()) + np.repeat(starts[term] - np.cumsum(sizes) + sizes, sizes)
                    np.add.at(out, items[post], np.repeat(each, sizes) * repeats[post])
                row, item = np.nonzero(total)
                found = pd.DataFrame({"item": item, "class_id": rows["class_id"].to_numpy()[row], "score": total[row, item]})
                best = (pd.concat([best, found]).sort_values(["score", "class_id"], ascending=[False, True])
                          .groupby("item", sort=False).head(k))
        yield best

    return classes.select("class_id", "bag", "m").mapInPandas(score, "item long, class_id long, score long")


def _top(rows: DataFrame, k: int, by: str, *order: Column | str) -> DataFrame:
    """The first ``k`` rows of each value of ``by``, numbered in ``rank``."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(*order))).where(F.col("rank") <= k)


def _search_block(docs: DataFrame, terms: DataFrame, k: int) -> DataFrame:
    """Search the items of ``terms``, whose vocabulary every executor can hold."""
    spark = docs.sparkSession
    listed = terms.toPandas()
    vocabulary, listed["term"] = np.unique(listed["term"].to_numpy(object), return_inverse=True)
    item_ids, listed["item"] = np.unique(listed["item_id"], return_inverse=True)
    bags = stage_table(document_bags(docs, vocabulary.tolist()), "document_bags")
    holding, total = bags.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).head()
    if not len(listed) or not total:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    known = bags.where("length(bag) > 0").withColumn("m", F.expr(f"75 + (25 * n_terms * {holding}L) div {total}L"))
    classes = stage_table(known.groupBy("m", "bag").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("docs")), "bag_classes")
    weights = np.array([floor(1000 * log((2 * holding + 2) / (2 * int(df) + 1))) for df in _document_counts(classes, len(vocabulary))])
    found = best_classes(classes.where("class_id is not null"), listed.sort_values("term"), weights, k)
    chosen = stage_table(_top(found, k, "item", F.col("score").desc(), "class_id").drop("rank"), "best_classes")
    wanted = classes.join(chosen.select("class_id").distinct(), "class_id").select("class_id", "m", "bag")
    members = _top(known.where("doc_id is not null").join(wanted, ["m", "bag"]).select("class_id", "doc_id"), k, "class_id", "doc_id").drop("rank")
    names = spark.createDataFrame(pd.DataFrame({"item": range(len(item_ids)), "item_id": item_ids}), "item long, item_id long")
    ranked = _top(chosen.join(members, "class_id"), k, "item", F.col("score").desc(), "doc_id")
    return ranked.join(names, "item").select("item_id", "rank", "doc_id", "score")


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 20, vocabulary: int = VOCABULARY) -> DataFrame:
    """The ``k`` highest-scoring documents of ``docs`` (doc_id, text) for each of ``items`` (item_id, text).

    A term weighs more the fewer documents hold it, and counts for less in long documents. Scores
    are whole numbers, so they agree on every machine. Returns ``item_id``, ``rank`` from 1,
    ``doc_id`` and ``score`` above 0; equal scores rank by smaller ``doc_id``, and an item with
    fewer documents returns them all.

    Null texts hold no term. Documents without an id count in all statistics but are not
    returned, repeated rows are returned each, items without an id are left out, and items that share
    one are searched as one. Items whose terms exceed ``vocabulary`` are searched in blocks.
    """
    terms = stage_table(item_terms(items), "item_terms")
    blocks = -(-terms.count() // vocabulary) or 1
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = [_search_block(docs, terms.where(block == b), k) for b in range(blocks)]
    out = found[0]
    for more in found[1:]:
        out = out.unionAll(more)
    return out
