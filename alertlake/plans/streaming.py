"""Streaming jobs over the alert tables: continuous ingest, online scoring and staging fill.

Each job runs its stream with ``availableNow`` (everything present, then
stop); run on a schedule or with a processing-time trigger it keeps up with a
live feed. State lives in the checkpoint and the store under ``store_dir``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.models.anomaly import forest_table, saved_or_fitted
from alertlake.operators.features import online_features as online_feature_rows
from alertlake.operators.views import alerts_view
from alertlake.plans.ingest import loaded_alerts, streamed_alerts
from alertlake.plans.scoring import PUBLISHED
from alertlake.sources import schemas
from alertlake.sources.store import AppendTable, PartedTable
from alertlake.sources.tables import Tables, table_path, work_dir
from alertlake.streaming import jobs

ONLINE = ["rule_level", "is_nmap", "src_private", "dst_private", "hour", "srcip_int", "dstip_int"]
STREAM_INGEST_COLUMNS = ["_id", "timestamp", "srcip", "dstip", "srcport", "dstport", "proto", "rule_level",
                         "rule_description", "rule_id", "agent_name", "full_log"]


def stream_ingest_alerts(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                         max_files: int | None = None, lines_path: str | None = None) -> DataFrame:
    """Load the raw feed as a stream into the alert store with id dedup that survives restarts and files that arrive
    out of order; returns every row the stream appended."""
    store_dir = store_dir or work_dir(spark, "alert_store")
    streamed = streamed_alerts(spark, store_dir)
    path = lines_path or table_path(tables_dir, "alert_lines")
    jobs.stream_ingest(spark, path, streamed, loaded_alerts(spark, tables_dir, store_dir).read, f"{store_dir}/stream", max_files)
    found = streamed.read()
    return (spark.createDataFrame([], streamed.schema) if found is None else found).select(*STREAM_INGEST_COLUMNS)


def anomaly_scorer(spark: SparkSession, store_dir: str, training_alerts: DataFrame, n_trees: int = 200) -> jobs.ScoreFn:
    """A scorer of six-column alerts by the online anomaly model of the store; without one, it is fitted on
    ``training_alerts`` and saved, so a restarted stream goes on with the same scores."""

    def fitting_rows() -> DataFrame:
        # Written once: reading addresses takes large expressions, and sampling from many rows would repeat them in its
        # filters until the plan outgrows the driver.
        return online_feature_rows(training_alerts).select("id", *ONLINE).checkpoint()

    model = saved_or_fitted(forest_table(spark, store_dir, "online"), fitting_rows, ONLINE, n_trees)
    return lambda alerts: model.score(online_feature_rows(alerts)).select("id", "risk_score")


def _now() -> str:
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S")


def stream_score_alerts(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Continuously featurise stored alerts, score them with the online anomaly model, bucket with the
    online profile and upsert the ones not yet published into the published scores."""
    store_dir = store_dir or work_dir(spark, "score_store")
    t = Tables(spark, tables_dir)
    published = PartedTable(spark, f"{store_dir}/published_stream", PUBLISHED)
    if published.parts() is None:
        published.replace(t.alert_scores.where(F.col("model") == "published"))
    scorer = anomaly_scorer(spark, store_dir, alerts_view(t.alert_events))
    events = jobs.file_stream(spark, table_path(tables_dir, "alert_events"), schemas.ALERT_EVENTS, max_files)
    return jobs.stream_score(spark, alerts_view(events), published, scorer, _now(),
                             f"{store_dir}/_checkpoint/score")


def stream_fill_staging(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Fill score and bucket of staging rows whose score is null, micro-batch by micro-batch,
    leaving rows already scored untouched; returns the staging table after the run."""
    store_dir = store_dir or work_dir(spark, "staging_store")
    staging = Tables(spark, tables_dir).alert_staging
    table = PartedTable(spark, f"{store_dir}/alert_staging", schemas.ALERT_STAGING)
    if table.parts() is None:
        table.replace(staging)
    scorer = anomaly_scorer(spark, store_dir, staging)
    stream = jobs.file_stream(spark, table_path(tables_dir, "alert_staging"), schemas.ALERT_STAGING, max_files)
    jobs.run_available(stream, jobs.fill_batch_handler(table, scorer), f"{store_dir}/_checkpoint/fill")
    return table.read()


def stream_burst_features(spark: SparkSession, tables_dir: str, store_dir: str | None = None, max_files: int | None = None,
                          events_path: str | None = None) -> DataFrame:
    """Keep the burst counts of every alert up to date while alerts stream in, late ones included.

    After each micro-batch the counts are those that ``build_burst_features`` gives for all alerts so far.
    """
    store_dir = store_dir or work_dir(spark, "feature_store")
    seen = AppendTable(spark, f"{store_dir}/burst_alerts", "_id string, srcip string, dstip string, timestamp string, dstport string, hour string")
    counts = PartedTable(spark, f"{store_dir}/burst_counts", f"id string, {', '.join(f'{c} bigint' for c in schemas.BURST_FEATURE_COLUMNS)}")
    if counts.parts() is None:
        counts.replace(spark.createDataFrame([], counts.schema))
    stream = jobs.file_stream(spark, events_path or table_path(tables_dir, "alert_events"), schemas.ALERT_EVENTS, max_files)
    jobs.run_available(stream, jobs.burst_batch_handler(seen, counts), f"{store_dir}/_checkpoint/bursts")
    return counts.read()
