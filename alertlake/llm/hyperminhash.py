"""Near-duplicate texts by the Jaccard similarity of their word shingles, found with HyperMinHash sketches.

A sketch deals the hashes of a text's shingles over 512 buckets. Of the smallest hash in each bucket it keeps one byte:
the number of leading zeros and four bits of mantissa. An empty bucket borrows the byte of a filled one, in an order
that all sketches share, so two sketches agree in a bucket about as often as their sets are similar.

Eight buckets make a band, and sets that agree in a whole band are candidates. Of 64 bands, sets as similar as 0.85
miss all with a chance of 2 in a billion. The agreement of the full sketches, less what bytes of unrelated sets agree
by chance, tells which candidates are worth a comparison of the full shingle sets, which alone makes a link.

Only distinct sets are indexed, and comparisons are saved in steps that lose no link. First each set is compared with
the sets that lead most of its bands, and then with the likeliest set of another component in each band, which connects
large groups through a few links per set. At last all candidates that are still in different components are compared.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertlake.llm.components import components
from alertlake.llm.storage import stored
from alertlake.llm.text import column, map_texts

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

BUCKETS, BAND = 512, 8
BANDS = BUCKETS // BAND
MOST_ZEROS, MANTISSA = 14, 16

# Leaders that a set is compared with in the first step.
LEADERS = 3

# Sets of one band that are compared in one task; a larger band is dealt over several.
BAND_PART = 2048

# A sketch's estimate is off by more than this many standard deviations about once in three million comparisons.
DEVIATIONS = 5


def preferences() -> np.ndarray:
    """For each bucket, in which order it borrows from the others: the lowest number first."""
    return np.random.default_rng(BUCKETS).random((BUCKETS, BUCKETS), np.float32)


def shingles(text: bytes, size: int) -> set[bytes]:
    """The distinct word shingles of a text after lower-casing A-Z; a shorter text is one shingle, an empty one has none."""
    words = text.translate(LOWER).split()
    return {b" ".join(words[i: i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def sketch(hashes: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The bytes of all buckets for a sorted array of distinct 64-bit hashes; ``order``: the ``preferences``."""
    bucket, rest = hashes >> np.uint64(55), hashes << np.uint64(9)
    full, firsts = np.unique(bucket, return_index=True)
    part, power = np.frexp(rest[firsts].astype(float))
    zeros = np.minimum(64 - power, MOST_ZEROS)
    registers = np.zeros(BUCKETS, np.uint8)
    registers[full] = 1 + zeros * MANTISSA + np.minimum((np.maximum(part, 0.5) * 2 - 1) * MANTISSA, MANTISSA - 1).astype(int)
    empty = np.flatnonzero(registers == 0)
    if len(empty):
        registers[empty] = registers[full[order[np.ix_(empty, full)].argmin(axis=1)]]
    return registers


def agreement_by_chance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How often a bucket's bytes agree for unrelated sets of these sizes."""
    low = np.arange(MANTISSA) / MANTISSA
    edges = np.concatenate([low * 2.0**-MOST_ZEROS, *[(1 + low) * 2.0 ** -(z + 1) for z in reversed(range(MOST_ZEROS))], [1.0]])

    def shares(sizes: np.ndarray) -> np.ndarray:
        beyond = np.exp(-np.outer(sizes / BUCKETS, edges))
        return (beyond[:, :-1] - beyond[:, 1:]) / (1 - beyond[:, -1:])

    return (shares(left) * shares(right)).sum(axis=1)


def estimate(agreeing: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Jaccard similarity by the number of agreeing buckets and the sizes of both sets."""
    chance = agreement_by_chance(left, right)
    return (agreeing / BUCKETS - chance) / (1 - chance)


def least_estimate(percent: int) -> float:
    """Below this estimate a pair can't be as similar as ``percent``."""
    share = percent / 100
    return share - DEVIATIONS * (share * (1 - share) / BUCKETS) ** 0.5


def sketches(docs: DataFrame, text: str, carry: Sequence[str], words: int) -> DataFrame:
    """``document`` (the carried columns), n_shingles, set_key (a 128-bit digest of the set) and the registers."""

    def compute(texts: pa.Array) -> list:
        sizes, keys, registers, order = [], [], [], preferences()
        for found in (shingles(t, words) for t in texts.to_pylist()):
            hashes = np.unique(np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found)))
            sizes.append(len(found))
            keys.append(xxhash.xxh3_128_hexdigest(hashes.tobytes()))
            registers.append(sketch(hashes, order).tobytes() if len(found) else None)
        return [pa.array(sizes, pa.int64()), pa.array(keys), pa.array(registers, pa.binary())]

    return map_texts(docs, text, carry, [("n_shingles", "long"), ("set_key", "string"), ("registers", "binary")], compute)


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 85) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Documents are linked if ``percent`` or more of the shingles of both are common to both. ``component_id`` is the
    smallest id that can be reached, null only if all ids there are null, and ``kept`` marks the document that has it.
    Documents without words, null texts among them, have no shingles and are linked with nothing.
    """
    keyed = docs.select(column(doc_id).alias("doc_id"), column(text).cast("string").alias("text"))
    keyed = keyed.withColumn("text_key", F.md5(F.coalesce("text", F.lit(""))))
    rows = stored(sketches(keyed, "text", ["doc_id", "text_key"], words).select("document.*", "n_shingles", "set_key", "registers"), "sketches")
    any_row = F.first(F.struct("doc_id", "text_key", "n_shingles", "registers"))
    sets = rows.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first_id"), any_row.alias("row"))
    sets = stored(sets.select(F.monotonically_increasing_id().alias("node"), "set_key", "first_id", "row.*"), "sketches")
    roots = components(links(sets, keyed, words, percent))
    rooted = sets.select("node", "set_key", "first_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = rooted.join(smallest, "root").select("set_key", "component_id", F.lit(True).alias("has_words"))
    component = F.when(F.col("has_words"), F.col("component_id")).otherwise(F.col("doc_id"))
    return rows.select("doc_id", "n_shingles", "set_key").join(found, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def links(sets: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) between the nodes of ``sets`` that connect all sets as similar as ``percent``."""
    keys = F.array(*[F.xxhash64(F.lit(i), F.substring("registers", i * BAND + 1, BAND)) for i in range(BANDS)])
    banded = sets.select("node", F.posexplode(keys).alias("band", "key"))
    led = banded.groupBy("band", "key").agg(F.min("node").alias("leader"), F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = stored(banded.join(led, ["band", "key"]), "bands")
    wanted = shared.select("node").distinct().join(sets.select("node", "doc_id", "text_key", "n_shingles", "registers"), "node")
    same = wanted.doc_id.eqNullSafe(texts.doc_id) & (wanted.text_key == texts.text_key)
    candidates = wanted.join(texts, same).select(wanted.node, "n_shingles", "registers", "text").dropDuplicates(["node"])
    candidates = stored(candidates, "candidates")

    votes = shared.where("node != leader").groupBy("leader", "node").agg(F.count(F.lit(1)).alias("bands"))
    best = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("bands"), "leader"))
    first = votes.withColumn("place", best).where(F.col("place") <= LEADERS).select(F.col("leader").alias("a"), F.col("node").alias("b"))
    tested = stored(compared(first, candidates, words, percent), "links")
    for partners in (1, None):
        roots = components(tested.where("linked").select("a", "b"))
        placed = shared.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        several = placed.groupBy("band", "key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
        rest = candidate_pairs(placed.join(several.select("band", "key"), ["band", "key"]), candidates, percent, partners)
        rest = rest.join(tested, ["a", "b"], "left_anti")
        tested = tested.union(stored(compared(rest, candidates, words, percent), "links"))
    return tested.where("linked").select("a", "b")


def compared(pairs: DataFrame, candidates: DataFrame, words: int, percent: int) -> DataFrame:
    """``pairs`` (a, b) with ``linked``: whether their full shingle sets are similar enough."""
    least = least_estimate(percent)
    sides = [candidates.select(*[F.col(c).alias(f"{side}_{c}") for c in candidates.columns]) for side in "ab"]
    both = pairs.join(sides[0], F.col("a") == F.col("a_node")).join(sides[1], F.col("b") == F.col("b_node"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, set[bytes]] = {}
        for batch in batches:
            sizes = [batch.column(f"{s}_n_shingles").to_numpy() for s in "ab"]
            registers = [_matrix(batch.column(f"{s}_registers")) for s in "ab"]
            near = estimate((registers[0] == registers[1]).sum(axis=1), *sizes) >= least
            linked = np.zeros(batch.num_rows, bool)
            for i in np.flatnonzero(near):
                a = batch.column("a")[i].as_py()
                if a not in known:  # a leader's pairs mostly follow each other
                    known = {a: shingles(batch.column("a_text")[i].as_py().encode(), words)}
                other = shingles(batch.column("b_text")[i].as_py().encode(), words)
                common = len(known[a] & other)
                linked[i] = 100 * common >= percent * (len(known[a]) + len(other) - common)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(linked)], ["a", "b", "linked"])

    return both.mapInArrow(run, "a long, b long, linked boolean")


def candidate_pairs(placed: DataFrame, candidates: DataFrame, percent: int, partners: int | None = None) -> DataFrame:
    """Pairs (a, b) of nodes in one band but not in one component (``root``) whose sketches agree enough.

    ``partners``: how many a node outside the band's largest component gets at most, the likeliest first; null: all.
    """
    least = least_estimate(percent)
    parts = F.ceil(F.col("size") / BAND_PART)
    own = F.pmod(F.xxhash64("node"), parts)
    dealt = placed.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    cells = dealt.select("band", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "node", "root")
    cells = cells.join(candidates.select("node", "n_shingles", "registers"), "node")
    met = cells.repartition("band", "key", "low", "high").sortWithinPartitions("band", "key", "low", "high")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            keys = np.stack([table.column(c).to_numpy() for c in ("band", "key", "low", "high")])
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            for start, stop in zip([0, *cuts[:-1]], cuts):
                yield _crossing(table.slice(start, stop - start), least, partners)
            held = table.slice(cuts[-1] if len(cuts) else 0)
        if held is not None:
            yield _crossing(held, least, partners)

    return met.mapInArrow(run, "a long, b long").distinct()


def _matrix(registers: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(registers.to_pylist()), np.uint8).reshape(-1, BUCKETS)


def _crossing(cell: pa.Table, least: float, partners: int | None) -> pa.RecordBatch:
    """Pairs across components, named only in the first band that both sets share."""
    node, root, own, sizes = (cell.column(c).to_numpy() for c in ("node", "root", "own", "n_shingles"))
    band, apart = cell.column("band")[0].as_py(), cell.column("low")[0].as_py() != cell.column("high")[0].as_py()
    names, counts = np.unique(root, return_counts=True)
    found = [np.zeros((2, 0), np.int64)]
    if len(names) > 1:
        registers = _matrix(cell.column("registers"))
        bands = registers.view(np.uint64)
        largest = names[counts.argmax()]
        # Of two sets in different components one at least isn't in the largest.
        for i in np.flatnonzero(root != largest):
            other = (root != root[i]) & ((root == largest) | (node > node[i]))
            if apart:
                other &= own != own[i]
            others = np.flatnonzero(other)
            similar = estimate((registers[others] == registers[i]).sum(axis=1), sizes[i: i + 1], sizes[others])
            near = (similar >= least) & ((bands[others] == bands[i]).argmax(axis=1) == band)
            others = others[near][np.argsort(-similar[near], kind="stable")[:partners]]
            found.append(np.stack([np.minimum(node[others], node[i]), np.maximum(node[others], node[i])]))
    pairs = np.concatenate(found, axis=1)
    return pa.RecordBatch.from_arrays([pa.array(x) for x in pairs], ["a", "b"])
