"""Dashboard jobs: hourly sums that are kept up load by load, and the charts read from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.operators import rollups
from alertlake.operators.views import alerts_view
from alertlake.plans.ingest import loaded_alerts
from alertlake.sources.store import AppendTable
from alertlake.sources.tables import Tables, work_dir


def hourly_sums_table(spark: SparkSession, store_dir: str) -> AppendTable:
    """The stored hourly sums, one batch per load of alerts."""
    return AppendTable(spark, f"{store_dir}/hourly_sums", rollups.HOURLY_SUMS)


def dashboard_rollup(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Sum up the loads of alerts that have no sums yet, and return the sums of all loads per model and hour.

    The first run counts the stored alerts of ``tables_dir``. Later ones read only what was loaded under ``store_dir``
    since, and a run without new loads reads no alerts.
    """
    store_dir = store_dir or work_dir(spark, "alert_store")
    t, sums, loads = Tables(spark, tables_dir), hourly_sums_table(spark, store_dir), loaded_alerts(spark, tables_dir, store_dir)
    done = set(sums.batches())
    if "stored" not in done:
        sums.append(rollups.hourly_sums(alerts_view(t.alert_events), t.alert_scores), "stored")
    for load in loads.batches():
        if f"load-{load}" not in done:
            sums.append(rollups.hourly_sums(alerts_view(loads.batch(load)), t.alert_scores), f"load-{load}")
    return rollups.added_up(sums.read()).withColumn("score_sum", F.col("score_sum").cast("double"))
