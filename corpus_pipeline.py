"""Prepare a text corpus for training: filter, deduplicate, mix and pack the ``documents`` table.

Each stage reads what the one before it wrote. ``run`` writes every stage's result to the cluster's shared folder, so
a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from alertlake.llm import compression_rules, exact_dedup, mixing, packing, queries, simhash
from alertlake.llm.storage import stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the word, line and compression rules."""
    return compression_rules.kept_documents(docs)


def exact_deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.unique_documents(docs)


def near_deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: SimHash over four-word shingles, at most four bits apart."""
    return simhash.distinct_documents(docs, words=4, distance=4)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Whole documents, repeated or left out so that the sources meet their target weights."""
    return mixing.mixed_documents(docs, mixing.weights_in_turn(queries.SOURCE_WEIGHTS))


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in training sequences."""
    return packing.pack(docs, queries.tokenizer_path(), queries.END_ID, queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_deduplication),
    ("near dedup", near_deduplication),
    ("source mixing", source_mixing),
    ("packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the packed sequences."""
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
