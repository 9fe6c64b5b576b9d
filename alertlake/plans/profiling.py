"""Inspection jobs: table profiles, top values and a sample of the newest alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from alertlake.operators import profiling as pr
from alertlake.sources.tables import Tables

PROFILED = ["alert_events", "alert_inbox", "alert_staging", "alert_scores"]


def profile_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, time range and score statistics of the alert tables."""
    t = Tables(spark, tables_dir)
    parts = [pr.profile_table(name, getattr(t, name)) for name in PROFILED]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_top_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bucket distribution and top addresses of the staging and inbox tables."""
    t = Tables(spark, tables_dir)
    return pr.profile_top_values([("alert_staging", t.alert_staging), ("alert_inbox", t.alert_inbox)])


def sample_alerts(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The newest stored alerts with their log text cut short."""
    return pr.sample_alerts(Tables(spark, tables_dir).alert_events, n)
