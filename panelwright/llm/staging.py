"""Intermediate tables of the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.session import job_folder

#: Bits of a collected table put together in one row.
CHUNK = 1 << 16


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a new folder under the cluster's shared folder and read it back.

    This cuts the lineage at a table every executor can read, so lost executors never force
    the expensive steps before it to run again, and later steps read only the columns they use.
    The folder stays until the shared folder's own expiry removes it.
    """
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_portions(batches: Iterator[pd.DataFrame], characters: int = 1 << 22) -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` in portions of about so many characters of ``text``, to bound a task's memory.

    A longer text is a portion of its own.
    """
    for batch in batches:
        portion = batch["text"].str.len().fillna(0).cumsum() // characters
        yield from (rows for _, rows in batch.groupby(portion.to_numpy(), sort=False))


def collect_bits(slots: DataFrame, bits: int) -> np.ndarray:
    """A table of ``2 ** bits`` bits as 64-bit words, set at the numbers in the column ``slot``.

    Its size is fixed by ``bits``, whatever the number of rows. Executors pack it in chunks.
    """

    @F.pandas_udf("binary")
    def packed(places: pd.Series) -> pd.Series:
        out = []
        for at in places:
            chunk = np.zeros(CHUNK, np.uint8)
            chunk[at] = 1
            out.append(np.packbits(chunk, bitorder="little").tobytes())
        return pd.Series(out)

    chunks = (slots.groupBy(F.floor(F.col("slot") / CHUNK).alias("chunk"))
                   .agg(F.collect_set((F.col("slot") % CHUNK).cast("int")).alias("bits")).select("chunk", packed("bits").alias("bits")))
    table = np.zeros((1 << bits) // 8, np.uint8)
    for row in chunks.toLocalIterator():
        table[row["chunk"] * CHUNK // 8:(row["chunk"] + 1) * CHUNK // 8] = np.frombuffer(row["bits"], np.uint8)
    return table.view("<u8")


def bits_at(table: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Whether each of the unsigned ``slots`` is set in a table of ``collect_bits``."""
    return (table[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)
