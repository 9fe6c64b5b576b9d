"""Exact deduplication by merging sorted runs of text digests over a tree of exchanges.

Each partition sorts its digests into a run with one row per distinct text. Partitions then exchange runs in
rounds: in round k a partition sends every row to the partition whose number has, as its k-th digit, the k-th digit
of the text's home partition. It merges the runs it receives and keeps one row per text again. After the last
round each text has one row, in its home partition. A text with very many copies costs every partition one row per
round, so no task ever holds a whole group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlake.llm.storage import stored
from alertlake.llm.text import column, text_hash, without

# The most runs merged at once: the largest base of the digits by which partitions exchange rows.
FAN_IN = 8

# Rows are merged only if all of these agree: the digest, and as a check an independent hash and the size.
KEY = ["text_sha256", "check", "size"]


def find_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", fan_in: int = FAN_IN) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256 and text_hash.

    Texts are equal when they are identical after replacing each run of ASCII white space by one space; null counts
    as empty. Of equal texts the smallest id stays, nulls last. Rows repeated with the same id and text are the same
    document: each counts in ``group_size`` and all of them share one verdict.
    """
    raw = F.coalesce(column(text).cast("string"), F.lit(""))
    spaced = F.regexp_replace(raw, "[\\x09-\\x0D]", " ")
    plain = F.when(F.col("spaced").contains("  "), F.regexp_replace("spaced", " {2,}", " ")).otherwise(F.col("spaced"))
    rows = stored(
        docs.select(column(doc_id).alias("doc_id"), text_hash(text).alias("text_hash"), spaced.alias("spaced"))
        .select("doc_id", "text_hash", plain.alias("plain"))
        .select(
            "doc_id", "text_hash", F.sha2("plain", 256).alias("text_sha256"),
            F.xxhash64("plain").alias("check"), F.octet_length("plain").alias("size"),
        ),
        "exact_dedup",
    )
    groups = merge_runs(rows, fan_in).where("n > 1").select(*KEY, "keep_id", F.col("n").alias("group_size"))
    found = rows.join(groups, KEY, "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256", "text_hash",
    )


def unique_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of equal texts, with all its columns."""
    return without(docs, find_copies(docs, doc_id, text).where("not kept"), doc_id, text)


def merge_runs(rows: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """One row per distinct ``KEY`` of ``rows``: the key, its smallest doc_id as ``keep_id`` and its row count ``n``."""
    wanted = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rounds = 1
    while fan_in ** rounds < wanted:
        rounds += 1
    base = next(b for b in range(2, fan_in + 1) if b ** rounds >= wanted or b == fan_in)
    slots = base ** rounds
    home = F.pmod("check", F.lit(slots))
    runs = _merged(rows.select(
        F.pmod(F.spark_partition_id(), F.lit(slots)).cast("long").alias("slot"),
        *KEY, F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("n"),
    ))
    for step in (base ** k for k in range(rounds)):
        own, due = (F.floor(x / step) % base for x in (F.col("slot"), home))
        target = (F.col("slot") + (due - own) * step).cast("long")
        runs = runs.withColumn("slot", target)
        runs = _merged(runs.repartitionById(slots, F.col("slot").cast("int")))
    return runs.drop("slot")


def _merged(runs: DataFrame) -> DataFrame:
    """The runs of each partition merged into one sorted run with the smallest id and the row count of each key."""
    ordered = runs.sortWithinPartitions(*KEY, F.col("keep_id").asc_nulls_last())
    return ordered.mapInArrow(_collapse, runs.schema)


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce neighbours with one key to their first row, adding up ``n``; the last row waits for the next batch."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        new = np.zeros(batch.num_rows, bool)
        new[0] = True
        for name in KEY:
            values = batch.column(name)
            new[1:] |= pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
        firsts = np.flatnonzero(new)
        counts = np.add.reduceat(batch.column("n").to_numpy(), firsts)
        merged = batch.take(pa.array(firsts)).set_column(batch.schema.get_field_index("n"), batch.schema.field("n"), pa.array(counts))
        yield merged.slice(0, merged.num_rows - 1)
        held = merged.slice(merged.num_rows - 1)
    if held is not None:
        yield held
