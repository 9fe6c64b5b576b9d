"""Investigation and tuning jobs over a folder of alert tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.models.training import training_rows
from alertlake.operators import investigation, tuning
from alertlake.operators.features import base_features
from alertlake.sources.tables import Tables, checkpoint_dir

# Features that old and new feature rows share and that models train on.
DRIFT_FEATURES = ("rule_level", "dst_port", "is_suricata", "is_ssh", "kw_malware", "kw_exploit", "kw_brute", "kw_ransom",
                  "kw_shellcode", "proto_code", "hour")


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    checkpoint_dir(spark)
    return Tables(spark, tables_dir)


def important_alert_context(spark: SparkSession, tables_dir: str, window_seconds: int = 3600) -> DataFrame:
    """What the source of each important alert did in the hour before and after it."""
    t = _tables(spark, tables_dir)
    return investigation.alert_context(t.alert_events, t.alert_labels, window_seconds)


def source_profiles(spark: SparkSession, tables_dir: str, model: str = "brf") -> DataFrame:
    """Activity, reach, tactics, verdicts and highest score of every source address."""
    t = _tables(spark, tables_dir)
    return investigation.source_profiles(t.alert_events, t.alert_labels, t.alert_scores, t.mitre_lookup, model)


def log_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recurring patterns of log text and when each first appeared."""
    return tuning.log_patterns(_tables(spark, tables_dir).alert_events)


def volume_spikes(spark: SparkSession, tables_dir: str, hours: int = 168, factor: float = 3.0, min_alerts: int = 10) -> DataFrame:
    """Hours in which a rule fired far more often than in the week before."""
    return tuning.volume_spikes(_tables(spark, tables_dir).alert_events, hours, factor, min_alerts)


def rule_muting_plan(spark: SparkSession, tables_dir: str, frac: float = 0.8) -> DataFrame:
    """Rules in the order in which they can be muted most safely, with the later alerts this saves and misses."""
    t = _tables(spark, tables_dir)
    labels = t.alert_labels.select(F.col("id").cast("string").alias("id"), "is_important")
    alerts = t.alert_events.select(F.col("_id").alias("id"), "timestamp", "rule_id")
    return tuning.rule_muting_plan(alerts.join(labels, "id"), frac)


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the features of alerts without a feature row have moved from those of the training rows."""
    t = _tables(spark, tables_dir)
    old = training_rows(t.feature_rows, t.alert_labels)
    return tuning.feature_drift(old, base_features(t.alert_events, t.feature_rows), DRIFT_FEATURES)
