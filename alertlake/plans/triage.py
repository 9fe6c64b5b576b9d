"""Triage jobs over a folder of alert tables.

Each job takes ``(spark, tables_dir, **parameters)``, reads the tables it
needs from ``tables_dir`` and returns the result DataFrame. They back the
analyst's queue, the dashboard tiles and the operations reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.operators import triage, views
from alertlake.operators.progressions import attack_progressions as find_progressions
from alertlake.sources.tables import Tables


def _alerts(t: Tables) -> DataFrame:
    return views.alerts_view(t.alert_events)


def _scored(t: Tables, model: str) -> DataFrame:
    return views.scored_alerts(_alerts(t), t.alert_scores, model)


def alerts_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six-column alert of every stored alert, with srcip/dstip aliases."""
    return _alerts(Tables(spark, tables_dir))


def alerts_with_inbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored alerts followed by the second feed's inbox, duplicates kept."""
    t = Tables(spark, tables_dir)
    return views.alerts_with_inbox(_alerts(t), t.alert_inbox)


def alerts_with_scores(spark: SparkSession, tables_dir: str, model: str = "published") -> DataFrame:
    """Every alert with one model's stored score, unscored alerts kept."""
    t = Tables(spark, tables_dir)
    return views.alerts_with_scores(_alerts(t), t.alert_scores, model)


def canonical_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One reconciled score and bucket per stored score row."""
    return views.canonical_scores(Tables(spark, tables_dir).alert_scores)


def scores_with_events(spark: SparkSession, tables_dir: str, models=("rf", "brf")) -> DataFrame:
    """Reconciled scores with alert detail; scores of vanished alerts kept."""
    t = Tables(spark, tables_dir)
    return views.scores_with_events(t.alert_scores, t.alert_events, models)


def model_scores_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rf, brf and published score sets stacked with a model tag."""
    return views.model_scores_union(Tables(spark, tables_dir).alert_scores)


def labeled_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts joined to their analyst triage label."""
    t = Tables(spark, tables_dir)
    return views.labeled_alerts(_alerts(t), t.alert_labels)


def recent_high_risk(spark: SparkSession, tables_dir: str, model: str = "published") -> DataFrame:
    """Critical and High alerts of one model, newest first."""
    t = Tables(spark, tables_dir)
    return views.recent_high_risk(views.alerts_with_scores(_alerts(t), t.alert_scores, model))


def alert_queue(spark: SparkSession, tables_dir: str, model: str = "published", limit: int = 50,
                offset: int = 0, min_level: int = 1, bucket=None, min_score=None, q=None, since=None,
                until=None) -> DataFrame:
    """The analyst's queue: one page of a model's scored alerts, highest score first."""
    t = Tables(spark, tables_dir)
    return triage.alert_queue(_scored(t, model), limit=limit, offset=offset, min_level=min_level,
                              bucket=bucket, min_score=min_score, q=q, since=since, until=until)


def alert_count(spark: SparkSession, tables_dir: str, model: str = "published", scored_only: bool = False,
                min_score=None, bucket=None, q=None, since=None, until=None) -> DataFrame:
    """Alerts matching the queue filters."""
    t = Tables(spark, tables_dir)
    return triage.alert_count(_alerts(t), t.alert_scores, model=model, scored_only=scored_only,
                              min_score=min_score, bucket=bucket, q=q, since=since, until=until)


def bucket_counts(spark: SparkSession, tables_dir: str, model: str = "published", source: str = "scored",
                  order: str = "count") -> DataFrame:
    """A model's rows per stored risk bucket."""
    t = Tables(spark, tables_dir)
    if source == "scored":
        rows = _scored(t, model)
    elif source == "scores":
        rows = views.model_scores(t.alert_scores, model)
    else:
        raise ValueError(f"source must be 'scored' or 'scores': {source!r}")
    return triage.bucket_counts(rows, order=order)


def score_stats(spark: SparkSession, tables_dir: str, model: str = "published") -> DataFrame:
    """Count and mean/min/max score of a model's scored alerts."""
    return triage.score_stats(_scored(Tables(spark, tables_dir), model))


def score_monitor(spark: SparkSession, tables_dir: str, model: str = "rf") -> DataFrame:
    """Totals, score statistics and bucket counts of one model's score table."""
    return triage.score_monitor(views.model_scores(Tables(spark, tables_dir).alert_scores, model))


def top_sources(spark: SparkSession, tables_dir: str, model: str = "published", limit: int = 10, bucket=None,
                min_score=None, q=None, since=None, until=None) -> DataFrame:
    """Busiest source addresses among a model's scored, filtered alerts."""
    t = Tables(spark, tables_dir)
    return triage.top_sources(_scored(t, model), limit=limit, bucket=bucket, min_score=min_score, q=q,
                              since=since, until=until)


def score_trend(spark: SparkSession, tables_dir: str, model: str = "published", interval: str = "hour",
                limit: int = 200, since=None, until=None) -> DataFrame:
    """Mean and max score and count per minute, hour or day, newest first."""
    t = Tables(spark, tables_dir)
    return triage.score_trend(_scored(t, model), interval=interval, limit=limit, since=since, until=until)


def trend_overlay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly rf and brf trends on one time axis."""
    t = Tables(spark, tables_dir)
    return triage.trend_overlay(triage.score_trend(_scored(t, "rf")), triage.score_trend(_scored(t, "brf")))


def alert_cases(spark: SparkSession, tables_dir: str, model: str = "published", min_score: float = 0.0,
                limit: int = 100, since=None, until=None) -> DataFrame:
    """Cases of scored alerts by minute, description, source and destination; largest first."""
    t = Tables(spark, tables_dir)
    return triage.alert_cases(_scored(t, model), min_score=min_score, limit=limit, since=since, until=until)


def alert_volume(spark: SparkSession, tables_dir: str, granularity: str = "hour", since=None,
                 until=None) -> DataFrame:
    """Alerts per minute, hour or day, oldest first."""
    return triage.alert_volume(_alerts(Tables(spark, tables_dir)), granularity, since, until)


def top_alert_types(spark: SparkSession, tables_dir: str, since=None, until=None) -> DataFrame:
    """Ten most frequent descriptions and ten with the highest balanced-forest score."""
    t = Tables(spark, tables_dir)
    return triage.top_alert_types(_alerts(t), t.alert_scores, since, until)


def repeat_alerts(spark: SparkSession, tables_dir: str, since=None, until=None) -> DataFrame:
    """Sources and source-description pairs seen more than once."""
    return triage.repeat_alerts(_alerts(Tables(spark, tables_dir)), since, until)


def score_distribution(spark: SparkSession, tables_dir: str, model: str = "brf", since=None,
                       until=None) -> DataFrame:
    """Histogram of a model's scores at the report cut-offs."""
    return triage.score_distribution(_scored(Tables(spark, tables_dir), model), since, until)


def scoring_freshness(spark: SparkSession, tables_dir: str, model: str = "published") -> DataFrame:
    """Rows a model has scored and when it last scored."""
    return triage.scoring_freshness(views.model_scores(Tables(spark, tables_dir).alert_scores, model))


def unscored_count(spark: SparkSession, tables_dir: str, model: str = "published", since=None,
                   until=None) -> DataFrame:
    """The scoring backlog: alerts without a score row of the model."""
    t = Tables(spark, tables_dir)
    return triage.unscored_count(_alerts(t), t.alert_scores, model, since, until)


def rule_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored alerts per rule id, noisiest first."""
    return triage.rule_frequency(Tables(spark, tables_dir).alert_events)


def top_attackers(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    """External sources of alerts marked important."""
    t = Tables(spark, tables_dir)
    return triage.top_attackers(t.alert_events, t.alert_labels, limit)


def top_false_positive_rules(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    """Descriptions most often labelled unimportant."""
    t = Tables(spark, tables_dir)
    return triage.top_false_positive_rules(t.alert_events, t.alert_labels, limit)



def attack_progressions(spark: SparkSession, tables_dir: str, gap_seconds: int = 86_400) -> DataFrame:
    """Sources whose alerts move through several attack tactics without a pause longer than the gap."""
    t = Tables(spark, tables_dir)
    return find_progressions(t.alert_events, t.mitre_lookup, gap_seconds)
