"""Token sequences in training order, in shards of fixed stride.

Every sequence gets a global slot from a keyed permutation of ``0 .. n - 1``: a Feistel network
over the next power of four, walked along its cycle until it lands below ``n``. The order looks
random, needs no sort of the whole table and can be worked out again from the key. Slots fill
shards of equal size, and each row has the same number of bytes, so a reader finds slot ``s`` by
arithmetic and resumes anywhere.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwright.llm.packing import tokenize_pieces
from panelwright.llm.staging import stage_table


def permute(index: np.ndarray, n: int, key: int, rounds: int = 6) -> np.ndarray:
    """Where a keyed permutation of ``0 .. n - 1`` puts each index."""
    half = np.uint64(max(1, -(-(max(n, 2) - 1).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for i in range(rounds):
            mixed = (right + np.uint64((key * 2654435761 + i * 0x9E3779B97F4A7C15) % (1 << 64))) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ (mixed >> np.uint64(32) & mask)
        out[todo] = left << half | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def training_order(docs: DataFrame, tokenizer: str, length: int = 1024, per_shard: int = 8192, key: int = 42) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and put all sequences into training order.

    Each document is cut into sequences of ``length`` ids and its last one padded with id 0.
    Returns ``slot``, ``shard``, ``row`` (within the shard), ``doc_id``, ``start``, ``length`` (ids
    before padding) and ``ids``, ``length`` little-endian 32-bit numbers. Rows are dealt by shard
    and sorted by slot, so writing them keeps the order. A null text is a sequence of one id 0;
    repeated rows get a slot each; an empty table gives none.
    """
    pieces = tokenize_pieces(docs, tokenizer, length, keep_ids=True).select("doc_id", "start", "length", "ids")
    # Within a task, the generated ids count up from 0 in their lower 33 bits.
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    stored = stage_table(pieces.withColumns({"part": F.spark_partition_id(), "place": place}), "numbered_sequences")
    parts = stored.groupBy("part").count()
    along = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = stage_table(parts.select("part", F.coalesce(F.sum("count").over(along), F.lit(0)).alias("before")), "sequence_counts")
    n = stored.count()

    @F.pandas_udf("long")
    def slot(index: pd.Series) -> pd.Series:
        return pd.Series(permute(index.to_numpy(), n, key))

    placed = (stored.join(before, "part").withColumn("slot", slot(F.col("before") + F.col("place")))
                    .withColumn("shard", F.floor(F.col("slot") / per_shard)))
    return (placed.repartitionByRange("shard").sortWithinPartitions("shard", "slot")
                  .select("slot", "shard", (F.col("slot") % per_shard).alias("row"), "doc_id", "start", "length",
                          F.rpad("ids", F.lit(4 * length), F.lit(b"\0")).alias("ids")))


def write_shards(ordered: DataFrame, path: str) -> None:
    """Write the ids of ``training_order`` as raw binary files, one for each shard, under ``path``.

    ``<path>/shard=<number>/`` holds one file of rows of equal size without anything between
    them. Spark's text writer ends each row with the row's own last byte, which is 0 for any id
    below 2**24, so the files go to any store that Spark can write to and are committed whole.
    """
    rows = ordered.select("shard", F.expr("cast(substring(ids, 1, length(ids) - 1) as string)").alias("value"))
    rows.write.partitionBy("shard").option("lineSep", "\0").text(path)
