"""Intermediate tables of the corpus operators, written to the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from alertlake.sources.tables import work_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once and read it back: later steps neither recompute it nor depend on the executors that made it."""
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
