"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, root)``, where ``root`` holds the raw tables, and returns a
DataFrame. ``run`` writes what each stage returns to the cluster's shared folder and reads it
back for the next, so a lost executor or a stopped job never repeats finished stages' work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelwright.llm import mixing, packing, pii, quality, simhash
from panelwright.llm.queries import tokenizer_path
from panelwright.llm.staging import stage_table
from panelwright.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose text does not surprise a model of trusted text."""
    return quality.good_documents(docs, read_table(spark, root, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.one_per_group(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, personal data in their texts masked."""
    return pii.mask_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often, and as far, as the mix of sources takes them."""
    return mixing.take_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of all documents, each piece with its place in a training sequence."""
    return packing.pack_documents(docs, tokenizer_path(), keep_ids=True)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root`` and return the last one's result."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, root), name.replace(" ", "_"))
    return docs
