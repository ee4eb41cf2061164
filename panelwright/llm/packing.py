"""Pack tokenized documents into training sequences, shortest pack first over the length histogram.

Documents are tokenized and cut at multiples of the sequence length. Only the histogram of
piece lengths, which cannot outgrow the sequence length, is packed on its own: lengths are
placed longest first, each onto the shortest pack it fits, and packs of one make-up are counted
rather than listed. Pieces then find their place by their rank among pieces of their length.
"""

from __future__ import annotations

import json
import re
import zlib
from array import array
from collections.abc import Iterator, Mapping

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelwright.llm.staging import stage_table, text_portions

#: How byte-level vocabularies split text before merging bytes. The last part alone needs to look
#: ahead, and only where white space follows white space, so other texts take a faster pattern.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|"
SPLIT_RUNS = SPLIT + r"\s+(?!\S)|\s+"
SPLIT_SINGLE = SPLIT + r"\s"
RUNS = re.compile(r"\s\s")

_encoders: dict[str, Encoder] = {}


def _byte_ranks(vocabulary: Mapping[str, int], special: set[str]) -> dict[bytes, int]:
    """Vocabulary entries as bytes. Files write unprintable bytes as the characters from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    return {bytes(byte[c] for c in word): i for word, i in vocabulary.items() if word not in special}


class Encoder:
    """Token ids of texts, as little-endian 32-bit numbers, for the contents of a tokenizer file.

    Byte-level vocabularies whose merges are in order of their ids run through a faster encoder
    that gives the same ids. Strings of special tokens are ordinary text.
    """

    def __init__(self, spec: str):
        content = json.loads(spec)
        model, before = content["model"], content.get("pre_tokenizer") or {}
        merges = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model.get("merges", [])]
        merged = [model["vocab"].get(m, -1) for m in merges]
        self.plain = (before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
                      and not content.get("normalizer") and merged == sorted(merged))
        if self.plain:
            ranks = _byte_ranks(model["vocab"], {t["content"] for t in content.get("added_tokens", [])})
            self.single, self.runs = (tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
                                      for name, pattern in (("single", SPLIT_SINGLE), ("runs", SPLIT_RUNS)))
        else:
            self.tokenizer = Tokenizer.from_str(spec)
            self.tokenizer.encode_special_tokens = True

    @staticmethod
    def shared(spec: str) -> Encoder:
        """One encoder for each tokenizer and Python worker."""
        if spec not in _encoders:
            _encoders[spec] = Encoder(spec)
        return _encoders[spec]

    def __call__(self, text: str) -> bytes:
        if self.plain:
            ids = (self.runs if RUNS.search(text) else self.single)(text)
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return array("I", ids).tobytes()


def tokenize_pieces(docs: DataFrame, tokenizer: str, length: int = 1024, keep_ids: bool = False) -> DataFrame:
    """Tokenize whole texts and cut them into pieces of at most ``length`` ids.

    ``tokenizer`` is the path of a tokenizer file, read here and sent to the executors. Each
    document ends with id 0; a null text counts as empty. Returns ``doc_id``, ``start``,
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers), ``doc_tokens`` and,
    if asked for, ``ids`` in that form.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    size = 4 * length

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = Encoder.shared(spec.value)
        for batch in text_portions(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encode(text or "") + bytes(4)
                for at in range(0, len(ids), size):
                    piece = ids[at:at + size]
                    rows.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, *[piece] * keep_ids))
            yield pd.DataFrame(rows, columns=names)

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids binary" * keep_ids
    names = [c.split()[0] for c in schema.split(", ")]
    return docs.select("doc_id", "text").mapInPandas(cut, schema)


def pack_histogram(counts: Mapping[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths and how many packs follow each, shortest pack first.

    Lengths go longest first. Each goes onto the shortest packs as long as it fits there, and
    opens new packs for the rest; packs that got a length move to their new pattern together.
    """
    by_total: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for size in sorted(counts, reverse=True):
        left, grown = counts[size], []
        while left:
            total = min(by_total, default=capacity)
            if total + size > capacity:
                each = capacity // size
                grown += [((size,) * n, packs) for n, packs in ((each, left // each), (left % each, 1)) if n and packs]
                break
            pattern, packs = by_total[total].pop()
            used = min(packs, left)
            if used < packs:
                by_total[total].append((pattern, packs - used))
            if not by_total[total]:
                del by_total[total]
            grown.append(((*pattern, size), used))
            left -= used
        for pattern, packs in grown:
            by_total.setdefault(sum(pattern), []).append((pattern, packs))
    return [x for total in sorted(by_total) for x in by_total[total]]


def _places(patterns: list[tuple[tuple[int, ...], int]]) -> pd.DataFrame:
    """For each length, which ranks go to which sequences and offsets."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for pattern, packs in patterns:
        offset = 0
        for size in pattern:
            begin = taken.get(size, 0)
            rows.append((size, begin, begin + packs, sequence - begin, offset))
            taken[size] = begin + packs
            offset += size
        sequence += packs
    return pd.DataFrame(rows, columns=["length", "from_rank", "to_rank", "shift", "offset"], dtype="int64")


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Give each piece (``doc_id``, ``start``, ``length`` and more) a ``sequence_id`` and ``offset``.

    Pieces of one length are ranked in parts, about as many as each part has pieces, so a length
    that a third of all pieces have is still ranked by many tasks. The tables sent to every
    executor have a row for each length and for each length of each pattern, which depends on
    the capacity and not on the data.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    if not counts:
        return pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    parts = spark.createDataFrame(pd.DataFrame({"length": list(counts), "parts": [int(n ** 0.5) + 1 for n in counts.values()]}))
    places = spark.createDataFrame(_places(pack_histogram(counts, capacity)))
    dealt = pieces.join(F.broadcast(parts), "length").withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), "parts")).drop("parts")
    along = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (dealt.groupBy("length", "part").count()
                   .select("length", "part", F.coalesce(F.sum("count").over(along), F.lit(0)).alias("before")))
    own = Window.partitionBy("length", "part").orderBy("doc_id", "start")
    ranked = (dealt.withColumn("place", F.row_number().over(own)).join(before, ["length", "part"])
                   .withColumn("rank", F.col("before") + F.col("place") - 1))
    found = (ranked["length"] == places["length"]) & (ranked["rank"] >= places["from_rank"]) & (ranked["rank"] < places["to_rank"])
    return ranked.join(F.broadcast(places), found).select(
        *[ranked[c] for c in pieces.columns], (F.col("shift") + F.col("rank")).alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 1024, keep_ids: bool = False) -> DataFrame:
    """Tokenize, cut and pack ``docs`` (doc_id, text) into sequences of at most ``length`` ids.

    One row for each piece, as ``tokenize_pieces`` and ``pack_pieces`` give them. Every id lies in
    one piece and a sequence has no gaps; only its end may need padding. Repeated rows are packed
    each, and further columns are not read.
    """
    return pack_pieces(stage_table(tokenize_pieces(docs, tokenizer, length, keep_ids), "token_pieces"), length)
