"""Remove every long byte string that occurs more than once, by a depth-limited radix sort of suffixes.

Only the first ``length`` bytes of a suffix matter: suffixes that agree on them are exactly the
repeated strings. They are ordered digit by digit, most significant first, and a suffix leaves
the sort as soon as it stands alone:

1. The first digit of a suffix is the smallest hash of the ``GRAM``-byte strings within its
   first ``length`` bytes. Neighbouring suffixes mostly share it, so few numbers tell which
   digits occur at one place only.
2. The rest are dealt to buckets by that digit, and sorted in their bucket by a 64-bit hash of
   all ``length`` bytes. Equal neighbours are repeats. Where very many suffixes share a first
   digit, as around a notice shorter than ``length``, that hash deals them to the buckets.

Whole copies of a text are found first and take part once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.llm.staging import bits_at, collect_bits, stage_table, text_portions

GRAM = 64
#: Size of the table of repeated first digits, as a power of two. A fuller table lets more
#: suffixes through to the second pass and changes no result.
FILTER_BITS = 26
#: Bytes of text for each bucket of the second pass, which bounds the memory of a bucket.
BUCKET_BYTES = 1 << 24

_random = np.random.default_rng(20240501)
_BYTES = _random.integers(0, 1 << 64, (2, 256), np.uint64, endpoint=False)
_BASES = [int(b) | 1 for b in _random.integers(1 << 62, 1 << 63, 2)]
_powers = [np.ones((2, 1), np.uint64), np.ones((2, 1), np.uint64)]


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of both bases and of their inverses modulo 2**64, at least ``n`` of each."""
    if _powers[0].shape[1] < n:
        n = 1 << n.bit_length()
        for i, bases in enumerate((_BASES, [pow(b, -1, 1 << 64) for b in _BASES])):
            table = np.ones((2, n), np.uint64)
            table[:, 1:] = np.array(bases, np.uint64)[:, None]
            _powers[i] = np.multiply.accumulate(table, axis=1)
    return _powers[0], _powers[1]


def rolling_hashes(data: np.ndarray, length: int, which: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from each position."""
    n = len(data)
    up, down = _power_table(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTES[which][data] * up[which, :n], out=sums[1:])
    return _mixed((sums[length:] - sums[:-length]) * down[which, :n - length + 1])


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """The least or greatest of each ``width`` values in a row."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def first_digits(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The first digit of each suffix with ``length`` bytes, and the digits of all places that give one."""
    grams = rolling_hashes(data, GRAM, 0)
    width = length - GRAM + 1
    digits = _sliding(grams, width, np.minimum)
    around = np.concatenate([np.zeros(width - 1, np.uint64), digits, np.zeros(width - 1, np.uint64)])
    return digits, grams[_sliding(around, width, np.maximum) == grams]


def _bytes_of(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def _repeated_digits(docs: DataFrame, length: int) -> tuple[np.ndarray, np.ndarray]:
    """A bit for each possible low end of a digit, set if a digit with it occurs at two places; and the crowded digits.

    A digit is crowded if its suffixes could fill a quarter of a bucket, so there are few.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in text_portions(batches):
            found = [first_digits(b, length)[1] for b in map(_bytes_of, batch["text"]) if len(b) >= length]
            if found:
                digits, n = np.unique(np.concatenate(found), return_counts=True)
                yield pd.DataFrame({"digit": digits.view(np.int64), "n": n})

    counts = docs.select("text").mapInPandas(count, "digit long, n long").groupBy("digit").agg(F.sum("n").alias("n"))
    repeated = stage_table(counts.where("n > 1"), "repeated_digits")
    slot = F.col("digit").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    crowded = repeated.where(F.col("n") * (length - GRAM + 1) > BUCKET_BYTES // 4).select("digit").toPandas()["digit"]
    return collect_bits(repeated.select(slot.alias("slot")), FILTER_BITS), crowded.to_numpy(np.int64).view(np.uint64)


def _runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of the stretches where ``mask`` is true."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def _pack(docs: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> bytes:
    return np.column_stack([docs, begins, ends]).astype("<i8").tobytes()


def _survivors(table, length: int, buckets: int):
    """Suffixes whose first digit is repeated, packed by bucket: their hashes, and where they start.

    What repeats within a batch is settled at once (bucket -1) and goes on only once, so a
    string with very many copies sends few of them to its bucket.
    """

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, crowded = table.value
        for batch in text_portions(batches):
            hashes, digits, places, docs = [], [], [], []
            for doc_id, data in zip(batch["doc_id"], map(_bytes_of, batch["text"])):
                if len(data) < length:
                    continue
                own, _ = first_digits(data, length)
                slot = own & np.uint64((1 << FILTER_BITS) - 1)
                at = np.flatnonzero(bits_at(known, slot))
                if len(at):
                    hashes.append(_mixed(rolling_hashes(data, length, 1)[at] + own[at]))
                    digits.append(own[at])
                    places.append(at)
                    docs.append(np.full(len(at), doc_id))
            if not hashes:
                continue
            h, digit, place, doc = map(np.concatenate, (hashes, digits, places, docs))
            order = np.argsort(h, kind="stable")
            same = h[order[1:]] == h[order[:-1]]
            again = np.zeros(len(h), bool)
            again[order[1:]] |= same
            again[order[:-1]] |= same
            copy = np.zeros(len(h), bool)
            copy[order[1:]] = same
            rows = [(-1, b"", _pack(*_stretches(doc[again], place[again])))] if again.any() else []
            bucket = np.where(np.isin(digit, crowded), h, digit >> np.uint64(FILTER_BITS)) % np.uint64(buckets)
            order = np.flatnonzero(~copy)
            order = order[np.argsort(bucket[order], kind="stable")]
            cuts = np.flatnonzero(np.diff(bucket[order], prepend=buckets, append=buckets).astype(bool))
            for a, b in zip(cuts, cuts[1:]):
                part = order[a:b]
                rows.append((int(bucket[part[0]]), h[part].astype("<u8").tobytes(), _pack(*_stretches(doc[part], place[part]))))
            yield pd.DataFrame(rows, columns=["bucket", "hashes", "places"])

    return deal


def _stretches(docs: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions in a row as (document, begin, end)."""
    new = np.flatnonzero(np.r_[True, (docs[1:] != docs[:-1]) | (places[1:] != places[:-1] + 1)]) if len(docs) else np.zeros(0, int)
    ends = np.r_[new[1:], len(docs)] if len(docs) else new
    return docs[new], places[new], places[ends - 1] + 1


def _equal_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sort each bucket's suffixes and return where the equal ones start, as (doc_id, begin, end)."""

    def settled(rows: list) -> pd.DataFrame:
        places = np.concatenate([np.frombuffer(r.places, "<i8").reshape(-1, 3) for r in rows])
        if rows[0].bucket >= 0:
            h = np.concatenate([np.frombuffer(r.hashes, "<u8") for r in rows])
            order = np.argsort(h)
            same = h[order[1:]] == h[order[:-1]]
            again = np.zeros(len(h), bool)
            again[order[1:]] |= same
            again[order[:-1]] |= same
            sizes = places[:, 2] - places[:, 1]
            inside = np.arange(len(h)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            places = np.column_stack(_stretches(np.repeat(places[:, 0], sizes)[again], (np.repeat(places[:, 1], sizes) + inside)[again]))
        return pd.DataFrame(places, columns=["doc_id", "begin", "end"])

    held: list = []
    for batch in batches:
        for row in batch.itertuples():
            if held and (row.bucket != held[0].bucket or row.bucket < 0):
                yield settled(held)
                held = []
            held.append(row)
    if held:
        yield settled(held)


def repeated_places(docs: DataFrame, length: int = 200) -> DataFrame:
    """``(doc_id, begin, end)``: every position where a string starts that also starts elsewhere.

    ``docs`` has ``doc_id``, each once, and ``text``. Positions count UTF-8 bytes.
    """
    spark = docs.sparkSession
    texts = stage_table(docs.select("doc_id", F.md5(F.coalesce("text", F.lit(""))).alias("key"),
                                    F.coalesce(F.octet_length("text"), F.lit(0)).alias("bytes")), "text_keys")
    groups = texts.where(F.col("bytes") >= length).groupBy("key").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = texts.join(groups, "key")
    total = texts.agg(F.sum("bytes")).head()[0] or 0
    table = spark.sparkContext.broadcast(_repeated_digits(docs, length))
    once = docs.join(copies.where("doc_id != first").select("doc_id"), "doc_id", "left_anti").select("doc_id", "text")
    dealt = once.mapInPandas(_survivors(table, length, 1 + total // BUCKET_BYTES), "bucket int, hashes binary, places binary")
    spread = F.when(F.col("bucket") < 0, F.xxhash64("places")).otherwise(F.col("bucket"))
    found = dealt.repartition(spread).sortWithinPartitions("bucket").mapInPandas(_equal_groups, "doc_id long, begin long, end long")
    return found.unionByName(copies.select("doc_id", F.lit(0).cast("long").alias("begin"), (F.col("bytes") - length + 1).cast("long").alias("end")))


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also starts anywhere else.

    ``docs`` has ``doc_id``, each once, and ``text``, taken as UTF-8 bytes (null: empty). Strings
    may overlap, lie in one document, and are judged on the input, so all copies go. Returns
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (stretches removed) and ``kept``, the
    remaining bytes. Further columns are not read.
    """
    places = repeated_places(docs, length).groupBy("doc_id").agg(F.collect_list("begin").alias("begins"), F.collect_list("end").alias("ends"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, begins, ends in zip(batch["doc_id"], batch["text"], batch["begins"], batch["ends"]):
                data = _bytes_of(text)
                gone = np.zeros(len(data) + 1, np.int64)
                if begins is not None:
                    np.add.at(gone, np.asarray(begins), 1)
                    np.add.at(gone, np.asarray(ends) + length - 1, -1)
                mask = np.cumsum(gone[:-1]) > 0
                rows.append((doc_id, len(data), int(mask.sum()), len(_runs(mask)[0]), data[~mask].tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.select("doc_id", "text").join(places, "doc_id", "left").mapInPandas(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def kept_digests(docs: DataFrame, length: int = 200) -> DataFrame:
    """``remove_repeats`` with the kept bytes as their SHA-256, ``kept_sha256``."""
    return remove_repeats(docs, length).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
