"""Projections and joins every triage query is built on.

``alerts_view`` is the six-column alert; the other functions attach scores,
labels and inbox alerts to it. All are plain DataFrame -> DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlake.functions.time import normalized_ts

ALERT_COLUMNS = ["id", "rule_level", "rule_description", "source_ip", "destination_ip", "timestamp"]


def _non_empty(c: str):
    return F.when(F.col(c) != "", F.col(c))


def alerts_view(events: DataFrame) -> DataFrame:
    """Six-column alert from the store; destination falls back to the agent.

    destination_ip is the first of dstip, agent_ip that is neither null nor
    "", else agent_name. ``srcip``/``dstip`` repeat source and destination.
    """
    dest = F.coalesce(_non_empty("dstip"), _non_empty("agent_ip"), F.col("agent_name"))
    return events.select(
        F.col("_id").alias("id"),
        "rule_level",
        "rule_description",
        F.col("srcip").alias("source_ip"),
        dest.alias("destination_ip"),
        "timestamp",
        F.col("srcip").alias("srcip"),
        dest.alias("dstip"),
    )


def alerts_with_inbox(alerts: DataFrame, inbox: DataFrame) -> DataFrame:
    """Stored alerts followed by inbox alerts, duplicates kept (UNION ALL)."""
    return alerts.select(*ALERT_COLUMNS).unionByName(inbox.select(*ALERT_COLUMNS))


def model_scores(scores: DataFrame, model: str) -> DataFrame:
    """One model's rows of the long score table."""
    return scores.where(F.col("model") == model)


def scored_alerts(alerts: DataFrame, scores: DataFrame, model: str) -> DataFrame:
    """Alerts inner-joined to one model's scores on id (the rows every triage query reads)."""
    s = model_scores(scores, model).select("id", "risk_score", "risk_bucket", "scored_at")
    return alerts.join(s, "id", "inner")


def alerts_with_scores(alerts: DataFrame, scores: DataFrame, model: str = "published") -> DataFrame:
    """Every alert with one model's stored score (left join), plus a normalised ``ts``."""
    s = model_scores(scores, model).select("id", "risk_score", "risk_bucket", "scored_at")
    return alerts.join(s, "id", "left").select(
        "id", "rule_level", "rule_description", "srcip", "dstip", "timestamp",
        normalized_ts("timestamp").alias("ts"),
        "risk_score", "risk_bucket", "scored_at",
    )


def canonical_scores(scores: DataFrame) -> DataFrame:
    """Reconcile current and legacy score columns: one score and bucket per row."""
    return scores.select(
        "model", "id",
        F.coalesce("risk_score", "score", "pred_proba").alias("score"),
        F.coalesce("risk_bucket", "bucket").alias("bucket"),
        "scored_at",
        F.coalesce(F.col("actual"), F.lit(0)).alias("actual"),
    )


def scores_with_events(scores: DataFrame, events: DataFrame, models: Sequence[str] = ("rf", "brf")) -> DataFrame:
    """Reconciled scores of the given models left-joined to the alert detail."""
    canon = canonical_scores(scores.where(F.col("model").isin(list(models))))
    detail = events.where(F.col("_id").isNotNull()).select(
        F.col("_id").alias("id"), "rule_id", "rule_level", "rule_description", "srcip", "dstip",
        "agent_name", "timestamp",
    )
    return canon.join(detail, "id", "left").select(
        "model", "id", "score", "bucket", "scored_at", "actual", "rule_id", "rule_level",
        "rule_description", "srcip", "dstip", "agent_name", "timestamp",
    )


def model_scores_union(scores: DataFrame, models: Sequence[str] = ("rf", "brf", "published")) -> DataFrame:
    """The three score sets stacked with their model tag, current columns only."""
    return scores.where(F.col("model").isin(list(models))).select(
        "model", "id", "risk_score", "risk_bucket", "scored_at"
    )


def labeled_alerts(alerts: DataFrame, labels: DataFrame) -> DataFrame:
    """Alerts with their analyst label; ids compare as text."""
    lab = labels.select(F.col("id").cast("string").alias("id"), "is_important")
    return alerts.select(*ALERT_COLUMNS).join(lab, "id", "inner")


def recent_high_risk(scored: DataFrame) -> DataFrame:
    """Alerts whose stored bucket is Critical or High, newest first."""
    return (
        scored.where(F.col("risk_bucket").isin("Critical", "High"))
        .select("id", "ts", "rule_level", "rule_description", "srcip", "dstip", "risk_score", "risk_bucket")
        .orderBy(F.col("ts").desc_nulls_last(), F.col("id").desc_nulls_last())
    )
