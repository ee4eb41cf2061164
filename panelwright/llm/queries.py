"""Corpus jobs over a folder of raw tables: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds ``documents``, ``embeddings``, ``benchmark`` and ``labels`` as ``<root>/<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from panelwright.llm import lexical, mixing, near_vectors, packing, pii, quality, repeats, simhash, training_order, vectors
from panelwright.sources.tables import read_table


def tokenizer_path() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document by SimHash."""
    return simhash.near_duplicate_groups(read_table(spark, root, "documents"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds personal data."""
    return pii.find_personal_data(read_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of weighted sources takes."""
    return mixing.mix_sources(read_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    return vectors.nearest_vectors(read_table(spark, root, "embeddings"))


def training_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as padded token sequences in training order."""
    return training_order.training_order(read_table(spark, root, "documents"), tokenizer_path())


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each tokenized document lies in densely packed sequences."""
    return packing.pack_documents(read_table(spark, root, "documents"), tokenizer_path())


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether to keep it."""
    return quality.judge_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without long strings that occur more than once."""
    return repeats.kept_digests(read_table(spark, root, "documents"))


def near_vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of every vector whose cosine with others is at least 0.9."""
    return near_vectors.near_vector_groups(read_table(spark, root, "embeddings"))


def ranked_search(spark: SparkSession, root: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return lexical.ranked_search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
