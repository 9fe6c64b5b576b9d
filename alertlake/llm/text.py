"""Text columns inside tasks: Arrow batches cut to bounded slices, and one result row per document."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ASCII white space as it stands inside a character class.
SPACE = r"\x20\x09-\x0D"

# Bytes of text handled at a time; one longer text is handled alone.
SLICE_BYTES = 4 << 20


def column(name: str) -> Column:
    """The column of exactly this name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_hash(text: str) -> Column:
    """64-bit hash of a text. With the document's id it identifies a row: rows equal in both are one document."""
    return F.xxhash64(F.coalesce(column(text).cast("string"), F.lit("")))


def binary_texts(array: pa.Array) -> pa.Array:
    """The texts as UTF-8 bytes; a null counts as empty."""
    return pc.fill_null(array.cast(pa.large_binary()), b"")


def slices(batch: pa.RecordBatch | pa.Table, texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple]:
    """Consecutive (rows of batch, their texts) of at most ``max_bytes`` of text, at least one row each."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) if len(texts) else np.zeros(0)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
        yield batch.slice(start, stop - start), texts.slice(start, stop - start)
        start = stop


class Bytes:
    """A slice of texts as one byte buffer: text i is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, texts: pa.Array):
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
        self.data = data[offsets[0]: offsets[-1]]
        self.offsets = offsets - offsets[0]

    def count(self, marked: np.ndarray) -> np.ndarray:
        """How many marked bytes each text has."""
        sums = np.concatenate([[0], np.cumsum(marked, dtype=np.int64)])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]


def map_texts(
    docs: DataFrame,
    text: str,
    carry: Sequence[str],
    fields: Sequence[tuple[str, str]],
    compute: Callable[[pa.Array], Iterable],
) -> DataFrame:
    """One row per document: a struct ``document`` of the carried columns, then the computed ``fields``.

    ``compute`` gets the whole texts of a slice as bytes, never null, and returns one array per field. Carried
    columns keep their names inside the struct, so they cannot clash with computed ones.
    """
    packed = docs.select(
        F.struct(*[column(c) for c in carry]).alias("document"),
        column(text).cast("string").alias("text"),
    )
    schema = T.StructType([packed.schema["document"], *[T.StructField(n, T._parse_datatype_string(t)) for n, t in fields]])
    names = ["document", *[n for n, _ in fields]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch, binary_texts(batch.column("text"))):
                out = [x if isinstance(x, pa.Array) else pa.array(x) for x in compute(texts)]
                yield pa.RecordBatch.from_arrays([rows.column("document"), *out], names)

    return packed.mapInArrow(run, schema)


def without(docs: DataFrame, dropped: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``docs`` less the rows that ``dropped`` (doc_id, text_hash) names, and with repeated rows reduced to one.

    The join key is the document itself, not its group, so a large group of copies stays spread over many tasks.
    """
    rows = docs.select(
        F.struct(*[column(c) for c in docs.columns]).alias("document"),
        column(doc_id).alias("id"), text_hash(text).alias("hash"),
    )
    gone = dropped.select(F.col("doc_id").alias("gone_id"), F.col("text_hash").alias("gone_hash"))
    left = rows.join(gone, F.col("id").eqNullSafe(F.col("gone_id")) & (F.col("hash") == F.col("gone_hash")), "left_anti")
    return left.dropDuplicates(["id", "hash"]).select("document.*")
