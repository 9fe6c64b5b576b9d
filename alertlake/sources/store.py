"""A Parquet alert store: appendable tables and versioned snapshots.

Plain Parquet has no MERGE and a job cannot overwrite the folder it reads, so
the store offers three shapes, all safe for one writer and many readers:

``AppendTable``
    A read-only base table plus batches appended under ``<root>/batch_id=<id>``.
    A batch is written whole by one Spark job; writing the same batch id again
    replaces it, so a replayed micro-batch or a re-run adds nothing twice.

``SnapshotTable``
    Immutable versions under ``<root>/v=<n>``. Readers take the newest version
    whose write committed (Spark's ``_SUCCESS`` marker), so switching to a new
    version is a single step and nobody sees half of it.

``PartedTable``
    Rows with a key, kept in one part per day of the alert that the key names.
    An upsert reads and writes the parts of its own keys only. A small manifest
    says which write holds each part's rows; committing the next manifest
    switches readers over in a single step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.sources.schemas import struct_of
from alertlake.sources.tables import checkpoint_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def _children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


class AppendTable:
    def __init__(self, spark: SparkSession, root: str, schema_ddl: str, base: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema_ddl = schema_ddl
        self.base = base

    def batches(self) -> list[str]:
        """Ids of the committed batches."""
        out = []
        for name in _children(self.spark, self.root):
            if name.startswith("batch_id=") and _exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                out.append(name.split("=", 1)[1])
        return sorted(out)

    def appended(self, exclude_batch: str | None = None) -> DataFrame:
        """All committed batches (without the base), optionally leaving one batch out."""
        ids = [i for i in self.batches() if i != exclude_batch]
        schema = struct_of(self.schema_ddl)
        if not ids:
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.root}/batch_id={i}" for i in ids]
        return self.spark.read.schema(schema).parquet(*paths)

    def batch(self, batch_id: str) -> DataFrame:
        return self.spark.read.schema(struct_of(self.schema_ddl)).parquet(f"{self.root}/batch_id={batch_id}")

    def read(self, exclude_batch: str | None = None) -> DataFrame:
        cols = [f.name for f in struct_of(self.schema_ddl).fields]
        added = self.appended(exclude_batch)
        if self.base is None:
            return added
        return self.base.select(*cols).unionByName(added.select(*cols))

    def append(self, rows: DataFrame, batch_id: str) -> DataFrame:
        """Write ``rows`` as batch ``batch_id`` (replacing an earlier write of it); return the batch."""
        cols = [f.name for f in struct_of(self.schema_ddl).fields]
        rows.select(*cols).write.mode("overwrite").parquet(f"{self.root}/batch_id={batch_id}")
        return self.batch(batch_id)


class SnapshotTable:
    def __init__(self, spark: SparkSession, root: str, schema_ddl: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema_ddl = schema_ddl

    def versions(self) -> list[int]:
        out = []
        for name in _children(self.spark, self.root):
            if name.startswith("v=") and _exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                out.append(int(name[2:]))
        return sorted(out)

    def current_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def read(self, version: int | None = None) -> DataFrame | None:
        version = self.current_version() if version is None else version
        if version is None:
            return None
        return self.spark.read.schema(struct_of(self.schema_ddl)).parquet(f"{self.root}/v={version}")

    def commit(self, rows: DataFrame) -> int:
        """Write ``rows`` as the next version; readers switch to it when the write commits."""
        cols = [f.name for f in struct_of(self.schema_ddl).fields]
        names = [int(n[2:]) for n in _children(self.spark, self.root) if n.startswith("v=")]
        version = (max(names) + 1) if names else 1
        rows.select(*cols).write.mode("errorifexists").parquet(f"{self.root}/v={version}")
        return version


# Parts for keys that aren't alert ids and so have no day.
OTHER_PARTS = 64


def part_of(key: str) -> Column:
    """The part that holds a key: the UTC day of an alert id ("<epoch seconds>.<counter>"), else one of a few by hash."""
    seconds = F.when(F.col(key).rlike(r"^[0-9]{1,11}\.[0-9]+$"), F.substring_index(key, ".", 1).cast("bigint"))
    day = F.date_add(F.lit("1970-01-01"), F.floor(seconds / 86400).cast("int")).cast("string")
    return F.coalesce(day, F.concat(F.lit("other-"), F.pmod(F.xxhash64(key), F.lit(OTHER_PARTS)).cast("string")))


class PartedTable:
    def __init__(self, spark: SparkSession, root: str, schema_ddl: str, key: str = "id"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = struct_of(schema_ddl)
        self.key = key
        self.manifests = SnapshotTable(spark, f"{self.root}/manifests", "part string, written bigint")

    def parts(self) -> dict[str, int] | None:
        """The write that holds each part's rows; None before the first commit. There is one entry per day."""
        manifest = self.manifests.read()
        return None if manifest is None else {r.part: r.written for r in manifest.collect()}

    def read(self, parts: Sequence[str] | None = None) -> DataFrame | None:
        """All rows, or those of some parts only."""
        held = self.parts()
        return None if held is None else self._rows(held, held if parts is None else parts)

    def _rows(self, held: dict[str, int], parts: Sequence[str]) -> DataFrame:
        paths = [f"{self.root}/rows/write={held[p]}/part={p}" for p in parts if p in held]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write(self, rows: DataFrame, held: dict[str, int], parts: Sequence[str]) -> None:
        taken = [int(n.split("=")[1]) for n in _children(self.spark, f"{self.root}/rows") if n.startswith("write=")]
        number = max(taken, default=0) + 1
        # Rebalancing gives a part few files, and a large one several tasks.
        dealt = rows.select(*self.schema.names).withColumn("part", part_of(self.key)).hint("rebalance", "part")
        dealt.write.partitionBy("part").parquet(f"{self.root}/rows/write={number}")
        manifest = held | dict.fromkeys(parts, number)
        self.manifests.commit(self.spark.createDataFrame(sorted(manifest.items()), "part string, written bigint").coalesce(1))

    def replace(self, rows: DataFrame) -> None:
        """Make ``rows`` the whole table."""
        rows = self._held(rows)
        self._write(rows, {}, self._parts_of(rows))

    def upsert(self, rows: DataFrame, columns: Sequence[str] | None = None, first_by: Sequence[str] = (), greatest: bool = False) -> None:
        """Replace or add rows by key; rows whose key has a part without changes stay unread and unwritten.

        ``columns``: change only these columns of stored rows and add none. ``first_by``: of a stored and a new row with
        one key, and of several new ones, the one that comes first by these columns stays. ``greatest``: each column
        takes the greatest value among them instead.
        """
        rows, held = self._held(rows), self.parts() or {}
        parts = self._parts_of(rows)
        stored = self._rows(held, parts)
        rest = [c for c in self.schema.names if c != self.key]
        if first_by or greatest:
            both = stored.unionByName(rows.select(*self.schema.names)).groupBy(self.key)
            if greatest:
                merged = both.agg(*[F.max(c).alias(c) for c in rest])
            else:
                merged = both.agg(F.min_by(F.struct(*rest), F.struct(*first_by)).alias("_row")).select(self.key, "_row.*")
        else:
            merged = upsert_by_id(stored, rows, self.key, columns)
        self._write(merged, held, [p for p in parts if columns is None or p in held])

    def _held(self, rows: DataFrame) -> DataFrame:
        """``rows`` computed once: they are read for their parts and then for their values."""
        checkpoint_dir(self.spark)
        return rows.checkpoint()

    def _parts_of(self, rows: DataFrame) -> list[str]:
        return sorted(r.part for r in rows.select(part_of(self.key).alias("part")).distinct().collect())


def upsert_by_id(current: DataFrame, updates: DataFrame, key: str = "id", columns=None) -> DataFrame:
    """Rows of ``current`` replaced or completed by ``updates`` on ``key``.

    Without ``columns`` whole rows are replaced and new keys inserted. With
    ``columns`` only those columns of existing rows are updated and no row is
    added.
    """
    if columns is None:
        kept = current.join(updates.select(key), key, "left_anti")
        return kept.unionByName(updates.select(*current.columns))
    upd = updates.select(key, *[F.col(c).alias(f"_new_{c}") for c in columns]).withColumn("_hit", F.lit(True))
    joined = current.join(upd, key, "left")
    return joined.select(
        *[F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
          for c in current.columns]
    )
