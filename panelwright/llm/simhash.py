"""SimHash near-duplicate groups, compared by bit planes.

A document's fingerprint has one bit per bit of a 64-bit hash: set when over half of the
hashes of its word shingles have it set. Documents whose fingerprints differ in at most
``radius`` bits are linked, and linked documents form groups.

Candidates come from cutting the fingerprint into ``pieces`` stretches: two fingerprints
within the radius agree on at least ``pieces - radius`` of them, so every pair within the
radius meets under one of the combinations of that many stretches. Equal fingerprints are
folded into one row first, which keeps large groups of copies out of the comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.llm.staging import stage_table
from panelwright.operators.components import connected_components

#: Fingerprints compared with one another at a time.
BLOCK = 1024
#: Hashes whose bits are counted at a time, which bounds memory for very long texts.
COUNTED = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text; 0 for a null text or one without words.

    ``A-Z`` are lowered, words are runs without ASCII white space, and a text shorter than
    a shingle counts as one shingle. Repeated shingles count each time.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, grams), repeat(42)), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), COUNTED):
        part = hashes[i:i + COUNTED].astype("<u8").view(np.uint8)
        ones += np.unpackbits(part, bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row, the fingerprint as a signed 64-bit number."""

    @F.pandas_udf("long")
    def signed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return docs.select("doc_id", signed("text").alias("fingerprint"))


def near_masks(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Which of ``right`` lie within ``radius`` bits of each of ``left``: a boolean matrix.

    ``right`` is turned into 64 bit planes, one machine word holding one bit of 64
    fingerprints. A carry-save counter per fingerprint, itself kept in bit planes, takes in
    one plane after the other; it starts so that it overflows at ``radius + 1``. The block is
    abandoned as soon as every counter has overflowed.
    """
    n = len(right)
    padded = np.zeros(-(-n // 64) * 64, np.uint64)
    padded[:n] = right
    bits = np.unpackbits(padded.astype("<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
    planes = np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    width = radius.bit_length()
    start = (1 << width) - 1 - radius
    shape = (len(left), planes.shape[1])
    count = [np.full(shape, full if start >> i & 1 else 0, np.uint64) for i in range(width)]
    over = np.zeros(shape, np.uint64)
    for b in range(64):
        own = np.where(left >> np.uint64(b) & np.uint64(1), full, np.uint64(0))
        carry = planes[b] ^ own[:, None]
        for digit in count:
            digit ^= carry
            carry &= ~digit
        over |= carry
        if b % 8 == 7 and (over == full).all():
            return np.zeros((len(left), n), bool)
    return np.unpackbits((~over).astype("<u8").view(np.uint8), axis=1, bitorder="little")[:, :n].astype(bool)


def _links(keys: np.ndarray, prints: np.ndarray, docs: np.ndarray, radius: int) -> pd.DataFrame:
    """Links that join what is near within one block: each row to the smallest document it reaches."""
    near = near_masks(prints, prints, radius)
    a, b = np.nonzero(np.triu(near, 1))
    low = docs.copy()
    while len(a):
        least = np.minimum(low[a], low[b])
        if (low[a] == least).all() and (low[b] == least).all():
            break
        np.minimum.at(low, a, least)
        np.minimum.at(low, b, least)
    linked = low != docs
    return pd.DataFrame({"a": docs[linked], "b": low[linked]})


def _block_links(radius: int):
    """Rows sorted by key come in; whole keys are gathered into blocks and compared."""

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            held = yield from _compared(held, radius, last=False)
        if held is not None:
            yield from _compared(held, radius, last=True)

    return links


def _compared(rows: pd.DataFrame, radius: int, last: bool):
    keys, prints, docs = (rows[c].to_numpy() for c in ("key", "fingerprint", "doc"))
    prints = prints.view(np.uint64)
    ends = np.r_[np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)] if len(keys) else np.zeros(1, int)
    stop = ends[-1] if last else ends[-2] if len(ends) > 1 else 0
    at = 0
    while at < stop:
        fits = ends[(ends > at) & (ends <= min(stop, at + BLOCK))]
        end = fits[-1] if len(fits) else ends[ends > at][0]
        if end - at > 1:
            yield _links(keys[at:end], prints[at:end], docs[at:end], radius)
        at = end
    return rows.iloc[at:].reset_index(drop=True)


def _stretches(pieces: int, agree: int) -> list[Column]:
    """A key for each combination of ``agree`` of the ``pieces`` stretches of the fingerprint."""
    cuts = [64 * i // pieces for i in range(pieces + 1)]
    masks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(cuts, cuts[1:])]
    chosen = [sum(c) for c in combinations(masks, agree)]
    signed = [m - (1 << 64) if m >> 63 else m for m in chosen]
    return [F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)]


def near_links(prints: DataFrame, radius: int = 3, pieces: int = 5) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``radius`` bits.

    ``prints`` has ``fingerprint`` and ``doc``, each fingerprint once. A key with over half a
    block of fingerprints is cut into parts, and each pair of its parts is a block of its
    own, so no task ever holds a whole large group.
    """
    keyed = prints.select("fingerprint", "doc", F.explode(F.array(*_stretches(pieces, pieces - radius))).alias("key"))
    half = BLOCK // 2
    large = (keyed.groupBy("key").count().where(F.col("count") > half)
                  .select("key", F.ceil(F.col("count") / (half * 3 // 4)).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("fingerprint", F.lit(7)), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                        lambda other: F.xxhash64("key", F.least(own, other), F.greatest(own, other)))
    spread = (keyed.join(large, "key", "left")
                   .select("fingerprint", "doc", F.explode(F.when(F.col("parts").isNull(), F.array("key")).otherwise(pairs)).alias("key")))
    return (spread.repartition("key").sortWithinPartitions("key")
                  .mapInPandas(_block_links(radius), "a long, b long"))


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, radius: int = 3, pieces: int = 5) -> DataFrame:
    """Fingerprint every document and group those linked by near fingerprints.

    Returns ``doc_id``, ``fingerprint`` (16 lowercase hex digits) and ``component_id``, the
    smallest ``doc_id`` reachable over links, itself included. Null and empty texts have the
    fingerprint zero and are linked like any other. Repeated rows stay repeated; other
    columns of ``docs`` are not read. Rows with a null ``doc_id`` take part with a null id
    and get the component of the other documents near them, if any.
    """
    every = stage_table(fingerprints(docs, shingle), "simhash")
    prints = stage_table(every.groupBy("fingerprint").agg(F.min("doc_id").alias("doc")), "simhash_distinct")
    groups = connected_components(near_links(prints.where("doc is not null"), radius, pieces))
    named = prints.join(groups, prints["doc"] == groups["node"], "left").select(
        F.col("fingerprint").alias("print"), F.coalesce("component", "doc").alias("component_id"))
    return every.join(named, every["fingerprint"] == named["print"]).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is the smallest of its near-duplicate group.

    Rows without a ``doc_id`` have no place in a group and are kept.
    """
    kept = (near_duplicate_groups(docs.where("doc_id is not null"), **settings)
            .where("doc_id = component_id").select(F.col("doc_id").alias("__kept_id")).distinct())
    return docs.join(kept, (docs["doc_id"] == kept["__kept_id"]), "left").where(
        F.col("__kept_id").isNotNull() | docs["doc_id"].isNull()).select(*[docs[c] for c in docs.columns])
