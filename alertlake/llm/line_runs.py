"""Drop lines that many documents share, such as menus, notices and boilerplate.

The lines seen so far are kept as levelled sorted runs of (line key, number of documents). Each batch of documents is
counted, anti-joined with the lines already known to be common, and added as a new run. When a level has collected
enough runs they are merged into one run of the next level, so every count is rewritten a few times only, however
many batches arrive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertlake.llm.storage import stored
from alertlake.llm.text import column, text_hash

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Two hashes of a line's key with different seeds, 128 bits together.
KEY = ["first_hash", "second_hash"]


class LineRuns:
    """Document counts of line keys, in runs whose sizes grow from level to level."""

    def __init__(self, min_docs: int, runs_per_level: int = 4):
        self.min_docs = min_docs
        self.runs_per_level = runs_per_level
        self.levels: list[list[DataFrame]] = []

    def add(self, lines: DataFrame) -> None:
        """Count a batch, given as one row of ``KEY`` per document and distinct line, and add it as a new run."""
        fresh = lines.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_docs"))
        if self.levels:
            fresh = fresh.join(self.common(), KEY, "left_anti")
        self._put(0, fresh)

    def common(self) -> DataFrame:
        """Keys found in at least ``min_docs`` documents so far."""
        return self._merged([run for level in self.levels for run in level]).where(F.col("n_docs") >= self.min_docs).select(*KEY)

    def _put(self, level: int, run: DataFrame) -> None:
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(stored(run.sortWithinPartitions(*KEY), "line_runs"))
        if len(self.levels[level]) == self.runs_per_level:
            full, self.levels[level] = self.levels[level], []
            self._put(level + 1, self._merged(full))

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.union, runs).groupBy(*KEY).agg(F.sum("n_docs").alias("n_docs"))


def drop_common_lines(
    docs: DataFrame, min_docs: int = 10, min_chars: int = 1, batches: int = 4,
    doc_id: str = "doc_id", text: str = "text", carry: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """Every document without the lines whose key occurs in at least ``min_docs`` documents.

    A line's key is the line without ASCII white space at both ends and with A-Z lower-cased. Keys shorter than
    ``min_chars`` are never dropped. Result: ``document`` (the carried columns), n_lines, n_dropped and kept_text. A
    null or empty text is one empty line. Each row counts as a document, repeated rows too.
    """
    raw = F.coalesce(column(text).cast("string"), F.lit(""))
    keyed = stored(
        docs.select(column(doc_id).alias("doc_id"), text_hash(text).alias("row_hash"),
                    F.transform(F.split(raw, "\n"), lambda line: _key(line, min_chars)).alias("keys")),
        "line_runs",
    )
    runs = LineRuns(min_docs)
    distinct = keyed.select(F.pmod(F.xxhash64("doc_id", "row_hash"), F.lit(batches)).alias("batch"), F.array_distinct("keys").alias("keys"))
    for batch in range(batches):
        lines = distinct.where(F.col("batch") == batch).select(F.explode("keys").alias("key")).where("key is not null")
        runs.add(lines.select("key.*"))

    places = keyed.select("doc_id", "row_hash", F.posexplode("keys").alias("place", "key")).select("doc_id", "row_hash", "place", "key.*")
    # Stored, so that both sides of the join are shuffled and a very frequent line can be split over many tasks.
    common = stored(runs.common().withColumn("common", F.lit(True)), "line_runs")
    marked = places.join(common, KEY, "left")
    # A set, because rows repeated in full have the same places.
    drops = marked.groupBy("doc_id", "row_hash").agg(
        F.sort_array(F.collect_set(F.struct("place", F.coalesce("common", F.lit(False)).alias("common")))).alias("marks")
    ).select(F.col("doc_id").alias("marked_id"), F.col("row_hash").alias("marked_hash"), F.col("marks.common").alias("drop"))

    rows = docs.select(F.struct(*[column(c) for c in carry]).alias("document"), column(doc_id).alias("row_id"),
                       text_hash(text).alias("row_hash"), raw.alias("text"))
    same = F.col("row_id").eqNullSafe(F.col("marked_id")) & (F.col("row_hash") == F.col("marked_hash"))
    split = rows.join(drops, same).select("document", "drop", F.split("text", "\n").alias("lines"))
    kept = split.withColumn("kept", F.filter("lines", lambda _, i: ~F.get(F.col("drop"), i)))
    return kept.select("document", F.size("lines").cast("long").alias("n_lines"),
                       (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"), F.array_join("kept", "\n").alias("kept_text"))


def _key(line: Column, min_chars: int) -> Column:
    plain = F.translate(F.btrim(line, F.lit(" \t\n\x0b\x0c\r")), UPPER, LOWER)
    hashes = F.struct(F.xxhash64(plain).alias(KEY[0]), F.xxhash64(F.lit(1), plain).alias(KEY[1]))
    return F.when(F.char_length(plain) >= min_chars, hashes)
