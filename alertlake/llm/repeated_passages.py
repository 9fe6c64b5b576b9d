"""Remove passages that occur more than once in a corpus, down to the byte.

A byte goes if a string of ``length`` bytes around it starts anywhere else too. Such a string is called a window here.
Sorting the suffixes of a whole corpus would move every byte hundreds of times, so it is narrowed down first:

1. Every window has an anchor, its stretch of ``ANCHOR_BYTES`` bytes with the smallest hash. Neighbouring windows
   mostly share one and form a run. Equal windows have equal anchors, so a run whose anchor occurs once is unique.
2. Runs that are equal as a whole are repeated as a whole. Copies of documents end here.
3. What is left are runs that share an anchor but differ, at the edges of repeated passages. Their text is brought
   together by anchor and their windows are sorted deep-shallow; windows of one class are repeated. An anchor with very
   many different runs is split into shards of bounded size. Across shards, units of neighbouring windows are compared
   by what all their windows contain, and only where that occurs again by the digests of the windows themselves.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertlake.llm.deep_shallow import suffix_classes
from alertlake.llm.rolling import RollingHash, mixed, sliding_min
from alertlake.llm.storage import stored
from alertlake.llm.text import Bytes, binary_texts, column, slices, text_hash

ANCHOR_BYTES = 128
SHARD_RUNS = 2048
UNIT_WINDOWS = 16
CHUNK_BYTES = 1 << 20
UNION = ["first", "second"]  # two hashes of all bytes of a run's windows


def remove_repeats(
    docs: DataFrame, length: int = 400, doc_id: str = "doc_id", text: str = "text", carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Every document without the bytes covered by a ``length``-byte string that also starts somewhere else.

    Overlapping occurrences count, the same document's too, and all are judged on the texts as given. Result:
    ``document`` (the carried columns), n_bytes, n_removed, n_spans (longest removed stretches) and kept (the remaining
    bytes, which may cut a character). A null text is empty. ``length`` is at least 256. Repeated rows are copies.
    """
    if length < 2 * ANCHOR_BYTES:
        raise ValueError(f"length must be at least {2 * ANCHOR_BYTES}")
    kind = docs.select(column(doc_id)).schema[0].dataType.simpleString()
    keyed = docs.select(column(doc_id).alias("doc_id"), text_hash(text).alias("row_hash"), column(text).cast("string").alias("text"))
    runs = stored(keyed.mapInArrow(
        lambda batches: _runs(batches, length), f"doc_id {kind}, row_hash long, start long, n long, lead long, anchor long, first long, second long"
    ), "repeated_passages")
    anchors = stored(runs.groupBy("anchor").count().where("count > 1").select("anchor"), "repeated_passages")
    runs = stored(runs.join(anchors, "anchor", "left_semi"), "repeated_passages")
    unions = stored(runs.groupBy(*UNION).agg(
        F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in ("anchor", "doc_id", "row_hash", "start", "n", "lead")]
    ), "repeated_passages")
    repeated = runs.join(unions.where("copies > 1").select(*UNION), UNION, "left_semi").select("doc_id", "row_hash", "start", "n")
    spans = repeated.union(_edges(keyed, unions, length))

    removed = spans.groupBy("doc_id", "row_hash").agg(F.collect_set(F.struct("start", "n")).alias("spans"))
    rows = docs.select(F.struct(*[column(c) for c in carry]).alias("document"), column(doc_id).alias("doc_id"),
                       text_hash(text).alias("row_hash"), column(text).cast("string").alias("text"))
    joined = _with_rows(rows, removed, "left").select("document", "text", "spans")
    schema = f"document {joined.schema['document'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary"
    return joined.mapInArrow(lambda batches: _cut(batches, length), schema)


def _with_rows(rows: DataFrame, other: DataFrame, how: str) -> DataFrame:
    """Join by document; a null id equals a null id."""
    other = other.withColumnsRenamed({"doc_id": "other_id", "row_hash": "other_hash"})
    same = F.col("doc_id").eqNullSafe(F.col("other_id")) & (F.col("row_hash") == F.col("other_hash"))
    return rows.join(other, same, how).drop("other_id", "other_hash")


def _edges(keyed: DataFrame, unions: DataFrame, length: int) -> DataFrame:
    """Repeated windows (doc_id, row_hash, start, n) of runs that occur once but share their anchor with other runs."""
    groups = unions.groupBy("anchor").agg(F.count(F.lit(1)).alias("size"), F.min("copies").alias("least"))
    groups = stored(groups.where("size > 1 and least = 1").select("anchor", F.ceil(F.col("size") / SHARD_RUNS).alias("shards")), "repeated_passages")
    wanted = unions.join(groups, "anchor").select(
        "doc_id", "row_hash", F.struct("start", "n", "lead", "anchor", F.pmod("first", "shards").alias("shard"), "shards", (F.col("copies") == 1).alias("single")).alias("run")
    ).groupBy("doc_id", "row_hash").agg(F.collect_set("run").alias("runs"))
    # Rows repeated in full have the same runs; one of them is enough.
    whole = F.col("text").cast("binary")
    texts = _with_rows(keyed, wanted, "inner").select("doc_id", "row_hash", whole.alias("text"), F.explode("runs").alias("run"))
    pieces = texts.select("doc_id", "row_hash", "run.*", F.substring("text", F.col("run.start").cast("int") + 1, (F.col("run.n") + length - 1).cast("int")).alias("piece"))
    together = pieces.repartition("anchor", "shard").sortWithinPartitions("anchor", "shard")
    kind = keyed.schema["doc_id"].dataType.simpleString()
    found = stored(together.mapInArrow(
        lambda batches: _compared(batches, length),
        f"doc_id {kind}, row_hash long, start long, n long, single boolean, first long, second long, "
        "windows array<struct<place: long, one: long, two: long>>",
    ), "repeated_passages")
    settled = found.where("first is null").select("doc_id", "row_hash", "start", "n")
    units = found.where("first is not null")
    met = stored(units.groupBy(*UNION).count().where("count > 1").select(*UNION), "repeated_passages")
    windows = units.join(met, UNION, "left_semi").select("doc_id", "row_hash", "single", F.explode("windows").alias("window"))
    same = Window.partitionBy("window.one", "window.two")  # one row per shard at most
    across = windows.withColumn("shards", F.count(F.lit(1)).over(same)).where("shards > 1 and single")
    return settled.union(across.select("doc_id", "row_hash", "window.place", F.lit(1).cast("long")))


def _runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The runs of all texts: where they start, how many windows they have, and the hashes of anchor and union."""
    for batch in batches:
        for rows, texts in slices(batch, binary_texts(batch.column("text")), CHUNK_BYTES):
            flat = Bytes(texts)
            # Only a text that is alone in its slice can be longer than a chunk; its chunks overlap by a window.
            for begin in range(0, max(len(flat.data), 1), CHUNK_BYTES) if len(texts) == 1 else [0]:
                end = begin + CHUNK_BYTES + length - 1 if len(texts) == 1 else len(flat.data)
                data = flat.data[begin:end]
                if len(data) < length:
                    continue
                offsets = np.array([0, len(data)]) if len(texts) == 1 else flat.offsets
                text, start, *found = _chunk_runs(data, offsets, length)
                taken = pa.array(text)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(taken), rows.column("row_hash").take(taken), pa.array(start + begin), *map(pa.array, found)],
                    ["doc_id", "row_hash", "start", "n", "lead", "anchor", "first", "second"],
                )


def _chunk_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    first, second = RollingHash(data, 1), RollingHash(data, 2)
    places = np.arange(len(data) - ANCHOR_BYTES + 1)
    ranks = mixed(first.of(places, places + ANCHOR_BYTES))
    low = np.uint64((1 << 24) - 1)  # holds a place in the chunk, so that of equal anchors the first one wins
    anchor = (sliding_min((ranks & ~low) | places.astype(np.uint64), length - ANCHOR_BYTES + 1) & low).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = text[: len(anchor)] == text[length - 1:]  # windows that do not reach into the next text
    new = np.ones(len(anchor), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1]) | (text[1: len(anchor)] != text[: len(anchor) - 1])
    start = np.flatnonzero(new)
    n = np.diff(np.append(start, len(anchor)))
    start, n = start[inside[start]], n[inside[start]]
    stop = start + n + length - 1
    hashes = ranks[anchor[start]], first.of(start, stop), second.of(start, stop)
    return text[start], start - offsets[text[start]], n, anchor[start] - start, *[h.view(np.int64) for h in hashes]


def _compared(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Compare the windows of runs that came together. Shards arrive one after the other and may span batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) < 2 * SHARD_RUNS:
            continue
        rows = pa.Table.from_batches(held).combine_chunks()
        keys = np.stack([rows.column(c).to_numpy() for c in ("anchor", "shard")])
        cut = np.flatnonzero((keys != keys[:, -1:]).any(axis=0))
        cut = cut[-1] + 1 if len(cut) else 0
        yield from _same_windows(rows.slice(0, cut), length)
        held = rows.slice(cut).to_batches()
    if held:
        yield from _same_windows(pa.Table.from_batches(held), length)


def _same_windows(table: pa.Table, length: int) -> Iterator[pa.RecordBatch]:
    # Equal windows share their anchor and shards of one anchor are in order, so a few thousand runs at a time suffice.
    keys = np.stack([table.column(c).to_numpy() for c in ("anchor", "shard")]) if table.num_rows else np.zeros((2, 0))
    bounds = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), table.num_rows]
    begin = 0
    for bound, following in zip(bounds[1:], [*bounds[2:], None]):
        if bound > begin and (following is None or following - begin > SHARD_RUNS):
            yield _same_in(table.slice(begin, bound - begin).combine_chunks(), length)
            begin = bound


def _same_in(rows: pa.Table, length: int) -> pa.RecordBatch:
    flat = Bytes(binary_texts(rows.column("piece").combine_chunks()))
    counts, single = rows.column("n").to_numpy(), rows.column("single").to_numpy()
    piece = np.repeat(np.arange(len(counts)), counts)
    inner = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = flat.offsets[piece] + inner
    classes = suffix_classes(flat.data, starts, length)
    size = np.bincount(classes, minlength=len(classes))[classes]
    again = (size > 1) & single[piece]

    # Neighbouring repeated windows of a run make one row.
    new = again.copy()
    new[1:] &= ~(again[:-1] & (piece[1:] == piece[:-1]))
    begin = np.flatnonzero(new)
    many = np.bincount(np.cumsum(new)[again] - 1, minlength=len(begin)) if len(begin) else np.zeros(0, np.int64)
    # Windows of split anchors are shown to the other shards, one of each class, in units placed by their anchor.
    shown = np.flatnonzero((rows.column("shards").to_numpy()[piece] > 1) & (classes == np.arange(len(classes))))
    ahead = rows.column("lead").to_numpy()[piece[shown]] - inner[shown]  # from the window to its anchor
    unit = np.flatnonzero(np.diff(ahead // UNIT_WINDOWS, prepend=-1 << 40).astype(bool) | np.diff(piece[shown], prepend=-1).astype(bool))
    cores = starts[shown[unit]] + ahead[unit] % UNIT_WINDOWS
    digests = [RollingHash(flat.data, seed) for seed in (1, 2)] if len(shown) else []
    core_digests = [d.of(cores, cores + length - UNIT_WINDOWS + 1).view(np.int64) for d in digests] or [np.zeros(0, np.int64)] * 2
    window_digests = [d.of(starts[shown], starts[shown] + length).view(np.int64) for d in digests] or [np.zeros(0, np.int64)] * 2

    chosen = np.concatenate([begin, shown[unit]])
    places = rows.column("start").to_numpy()[piece] + inner
    windows = pa.StructArray.from_arrays([pa.array(x) for x in (places[shown], *window_digests)], ["place", "one", "two"])
    lists = pa.ListArray.from_arrays(pa.array(np.concatenate([np.zeros(len(begin), np.int64), unit, [len(shown)]]), pa.int32()), windows)
    ids = rows.select(["doc_id", "row_hash"]).take(pa.array(piece[chosen])).combine_chunks()
    none = pa.nulls(len(begin), pa.int64())
    return pa.RecordBatch.from_arrays(
        [ids.column(0).combine_chunks(), ids.column(1).combine_chunks(), pa.array(places[chosen]),
         pa.array(np.concatenate([many, np.zeros(len(unit), np.int64)]).astype(np.int64)), pa.array(single[piece[chosen]]),
         *[pa.concat_arrays([none, pa.array(d)]) for d in core_digests], lists],
        ["doc_id", "row_hash", "start", "n", "single", *UNION, "windows"],
    )


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in slices(batch, binary_texts(batch.column("text"))):
            found = [_remaining(np.frombuffer(t.as_buffer(), np.uint8), spans, length) for t, spans in zip(texts, rows.column("spans"))]
            sizes, removed, stretches, kept = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [rows.column("document"), *[pa.array(x, pa.int64()) for x in (sizes, removed, stretches)], pa.array(kept, pa.binary())],
                ["document", "n_bytes", "n_removed", "n_spans", "kept"],
            )


def _remaining(data: np.ndarray, spans: pa.Scalar, length: int) -> tuple[int, int, int, bytes]:
    """A text's bytes, how many of them repeated windows cover, in how many stretches, and the others."""
    if not spans.is_valid:
        return len(data), 0, 0, data.tobytes()
    start, n = (spans.values.field(f).to_numpy() for f in ("start", "n"))
    cover = np.zeros(len(data) + 1, np.int32)
    np.add.at(cover, start, 1)
    np.add.at(cover, start + n + length - 1, -1)
    gone = np.cumsum(cover)[:-1] > 0
    return len(data), int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()), data[~gone].tobytes()
