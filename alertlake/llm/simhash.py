"""Near-duplicate texts by SimHash fingerprints that differ in a few bits.

Fingerprints of 64 bits are cut into so few segments that, of two fingerprints within the distance, one segment
differs by at most one bit. Each segment is indexed once for every bit left out, and fingerprints that share such a
variant meet and are compared in full. Only distinct fingerprints are indexed. A bucket gives links that connect
its members, never all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlake.llm.components import components
from alertlake.llm.storage import stored
from alertlake.llm.text import column, map_texts, text_hash, without

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

# Buckets up to this size are compared by shifting the sorted column against itself.
SMALL_BUCKET = 16


def fingerprints(docs: DataFrame, text: str = "text", carry: Sequence[str] = ("doc_id",), words: int = 4) -> DataFrame:
    """``document`` (the carried columns) and ``fingerprint``, the SimHash of the text's word shingles as a long.

    Words are cut at ASCII white space after lower-casing A-Z. A shorter text is one shingle; a text without words,
    or a null, has fingerprint zero. A shingle counts as often as it occurs.
    """

    def compute(texts: pa.Array) -> list:
        return [np.array([_fingerprint(t, words) for t in texts.to_pylist()], np.uint64).view(np.int64)]

    return map_texts(docs, text, carry, [("fingerprint", "long")], compute)


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 4, distance: int = 4) -> DataFrame:
    """One row per document: doc_id, fingerprint, component_id and text_hash.

    Documents whose fingerprints differ in at most ``distance`` bits are linked, and ``component_id`` is the smallest
    id that can be reached. Null ids are reached last: they name a component only if it has no other id.
    """
    keyed = docs.select(column(doc_id).alias("doc_id"), column(text).alias("text"), text_hash(text).alias("text_hash"))
    rows = stored(
        fingerprints(keyed, "text", ["doc_id", "text_hash"], words).select("document.*", "fingerprint"), "simhash"
    )
    prints = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash")
    roots = components(links(prints.select("fingerprint"), distance))
    rooted = prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint")
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked = roots.join(smallest, "root").select(F.col("node").alias("fingerprint"), "component_id")
    alone = prints.join(roots, prints.fingerprint == roots.node, "left_anti")
    found = linked.union(alone.select("fingerprint", "first_id"))
    return rows.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id", "text_hash")


def distinct_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 4, distance: int = 4) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id, with all its columns."""
    found = near_copies(docs, doc_id, text, words, distance)
    return without(docs, found.where(~F.col("doc_id").eqNullSafe(F.col("component_id"))), doc_id, text)


def links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links (a, b) between distinct ``fingerprint`` values that connect all values within ``distance`` bits.

    Chains of links join every such pair; not every pair has a link of its own.
    """
    variants = F.explode(F.array(*[F.struct(F.lit(bit).alias("bit"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("rest"))
                                   for bit, mask in _variants(distance)]))
    indexed = prints.select("fingerprint", variants.alias("v")).select("v.bit", "v.rest", "fingerprint")
    met = indexed.repartition("bit", "rest").sortWithinPartitions("bit", "rest")
    return met.mapInArrow(lambda batches: _bucket_links(batches, distance), "a long, b long").distinct()


def _variants(distance: int) -> list[tuple[int, int]]:
    """(left-out bit, mask of the other bits of its segment): with s segments, 2 * s > distance leaves one with at most one difference."""
    segments = distance // 2 + 1
    cuts = [64 * k // segments for k in range(segments + 1)]
    masks = []
    for low, high in zip(cuts, cuts[1:]):
        for bit in range(low, high):
            mask = ((1 << high) - (1 << low)) & ~(1 << bit)
            masks.append((bit, mask - (1 << 64) if mask >> 63 else mask))
    return masks


def _fingerprint(text: bytes, size: int) -> int:
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= size:
        return xxhash.xxh64_intdigest(joined, 42)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-size].tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, (ends[size - 1:] - 1).tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[k:k + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def _bucket_links(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Compare the fingerprints of each bucket; buckets arrive one after the other and may span batches."""
    held: list[np.ndarray] = []  # the last bucket so far: rows of bit, rest, fingerprint
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.stack([batch.column(i).to_numpy().astype(np.int64) for i in range(3)])
        if held and (held[-1][:2, -1] == rows[:2, -1]).all():
            held.append(rows)
            continue
        rows = np.concatenate([*held, rows], axis=1)
        cut = np.flatnonzero((rows[:2] != rows[:2, -1:]).any(axis=0))
        cut = cut[-1] + 1 if len(cut) else 0
        held = [rows[:, cut:]]
        yield _linked(rows[:, :cut], distance)
    if held:
        yield _linked(np.concatenate(held, axis=1), distance)


def _linked(rows: np.ndarray, distance: int) -> pa.RecordBatch:
    values = rows[2].view(np.uint64)
    new = np.ones(len(values), bool)
    new[1:] = (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)
    starts = np.flatnonzero(new)
    sizes = np.diff(np.append(starts, len(values)))
    bucket = np.repeat(np.where(sizes <= SMALL_BUCKET, np.arange(len(starts)), -1), sizes)
    found = [np.zeros((2, 0), np.uint64)]
    for shift in range(1, min(SMALL_BUCKET, len(values))):
        near = np.flatnonzero((bucket[shift:] == bucket[:-shift]) & (bucket[shift:] >= 0))
        if not len(near):
            break
        near = near[np.bitwise_count(values[near] ^ values[near + shift]) <= distance]
        found.append(np.stack([values[near], values[near + shift]]))
    for k in np.flatnonzero(sizes > SMALL_BUCKET):
        found.append(_spanning_links(values[starts[k]: starts[k] + sizes[k]], distance))
    pairs = np.concatenate(found, axis=1)
    return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in np.ascontiguousarray(pairs)], ["a", "b"])


def _spanning_links(values: np.ndarray, distance: int) -> np.ndarray:
    """Links of a search through one bucket: each value is reached once, so there are fewer links than values."""
    left, pairs = values, []
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            value = reached.pop()
            near = np.bitwise_count(left ^ value) <= distance
            if near.any():
                next_values = left[near]
                pairs.append(np.stack([np.full(len(next_values), value), next_values]))
                reached.extend(next_values)
                left = left[~near]
    return np.concatenate(pairs, axis=1) if pairs else np.zeros((2, 0), np.uint64)
