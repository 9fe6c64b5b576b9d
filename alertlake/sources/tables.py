"""Reading the alert tables and naming the shared folder jobs write into."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from alertlake.sources.schemas import TABLES, struct_of


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``tables_dir`` with its declared schema."""
    schema = TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(struct_of(schema))
    return reader.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, d).alert_events``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster the setting must be present, because jobs cut lineage and
    write intermediate tables there. Only a local session without the setting
    gets a fresh folder of its own, which is then registered on the session.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not configured:
        configured = sc.getCheckpointDir()
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="alertlake-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    sc.setCheckpointDir(local)
    return local


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint folder."""
    base = checkpoint_dir(spark)
    return f"{base}/alertlake/{job}/{uuid.uuid4().hex}"


def scan_table(spark: SparkSession, tables_dir: str, name: str, where: str | None = None,
               limit: int | None = None) -> DataFrame:
    """Read a table with an optional SQL predicate (pushed to the scan where it can be) and row limit."""
    df = read_table(spark, tables_dir, name)
    if where:
        df = df.where(where)
    if limit is not None:
        df = df.limit(limit)
    return df


def table_fingerprint(spark: SparkSession, tables_dir: str, names) -> tuple:
    """(file, length, modification time) of every file of the named tables: changes when a table does."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            out.append((name, None))
            continue
        files = fs.listFiles(path, True)
        while files.hasNext():
            st = files.next()
            out.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return tuple(sorted(out, key=str))
