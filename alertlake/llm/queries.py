"""Corpus jobs over a folder of tables: each applies one operator to the whole ``documents`` table.

Every job has the signature ``job(spark, tables_dir)`` and returns one small row per document or piece: ids, counts,
verdicts and digests. The operators themselves return texts and token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.llm import (
    compression_classifier,
    compression_rules,
    exact_dedup,
    hyperminhash,
    language_model,
    license_scan,
    line_runs,
    mixing,
    packing,
    repeated_passages,
    simhash,
    whitening,
)
from alertlake.sources.tables import table_path

SOURCE_WEIGHTS = (5, 2, 1)
SEQUENCE_TOKENS = 2048
END_ID = 1


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def held_out(folds: int) -> Column:
    """Whether a document is kept out of training: every ``folds``-th one, by the checksum of its id."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(folds)) == 2


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is of good quality, learned from the labelled documents not held out."""
    docs = read_documents(spark, tables_dir)
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    known = labels.select("doc_id", (F.col("quality") == 1).alias("good"))
    scored = compression_classifier.score(docs, compression_classifier.fit(docs.where(~held_out(4)), known))
    return scored.select(
        "document.doc_id", "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    ).select("doc_id", held_out(4).alias("held_out"), "score", "predicted")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents with equal text and name the one of each group that stays."""
    found = exact_dedup.find_copies(read_documents(spark, tables_dir))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints can be linked through steps of at most four bits."""
    found = simhash.near_copies(read_documents(spark, tables_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokenize all documents and place their pieces in training sequences."""
    pieces = packing.pack(read_documents(spark, tables_dir), tokenizer_path(), END_ID, SEQUENCE_TOKENS)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def compression_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by its word and line counts and by how well it compresses."""
    return compression_rules.judge(read_documents(spark, tables_dir)).select("document.doc_id", *[n for n, _ in compression_rules.FIELDS])


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all sources to cyclic weights, at most two epochs each, to one and a half times the corpus."""
    docs = read_documents(spark, tables_dir)
    return mixing.mix(docs, mixing.weights_in_turn(SOURCE_WEIGHTS), share=1.5, max_epochs=2.0).select(
        "document.doc_id", "size", "source_size", "target", "taken"
    )


def shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop the lines that at least ten documents share."""
    cleaned = line_runs.drop_common_lines(read_documents(spark, tables_dir), min_docs=10, min_chars=1)
    return cleaned.select("document.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name the licence family of every paragraph that speaks of a licence."""
    return license_scan.scan(read_documents(spark, tables_dir), license_scan.train(spark))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by models learned from the documents not held out."""
    scored = language_model.score(read_documents(spark, tables_dir), ~held_out(7))
    return scored.select("document.doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score").select(
        "doc_id", held_out(7).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every byte covered by a 400-byte string that also starts anywhere else in the corpus."""
    cleaned = repeated_passages.remove_repeats(read_documents(spark, tables_dir), length=400)
    return cleaned.select("document.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project every embedding on the eight largest components of all embeddings, scaled to variance one."""
    found = whitening.whitened_rows(spark.read.parquet(table_path(tables_dir, "embeddings")))
    return found.select(
        "vec_id", "component", "n", F.col("deviation").try_cast("long").alias("deviation"), "whitened", "explained", "identity_error"
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share 85 percent or more of their five-word shingles."""
    return hyperminhash.near_copies(read_documents(spark, tables_dir), words=5, percent=85)
