"""Hourly sums of alerts and their scores, from which trends, volumes and distributions are read.

The sums of different loads add up, so each load is counted once, and a dashboard reads a row per model and hour
instead of the alerts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlake.functions.buckets import SEVERITY_ORDER, profile_bucket
from alertlake.functions.time import time_bucket

BUCKETS = [b.lower() for b in SEVERITY_ORDER]

# Sums of scores are decimals, so they don't depend on the order of loads and rows.
HOURLY_SUMS = (
    "model string, hour string, alerts bigint, scored bigint, score_sum decimal(38,18), min_score double, max_score double, "
    + ", ".join(f"{b} bigint" for b in BUCKETS)
)


def hourly_sums(alerts: DataFrame, scores: DataFrame, models: Sequence[str] = ("rf", "brf", "published")) -> DataFrame:
    """One row per model and hour of its scored ``alerts``, and one per hour of all alerts as model "all"."""
    hour = time_bucket("timestamp", "hour").alias("hour")
    own = scores.where(F.col("model").isin(*models)).select("model", "id", "risk_score")
    bucket = profile_bucket("risk_score", "report", null_as="Low")
    by_model = alerts.select("id", hour).join(own, "id").groupBy("model", "hour").agg(
        F.count(F.lit(1)).alias("alerts"), F.count("risk_score").alias("scored"),
        F.sum(F.col("risk_score").cast("decimal(28,18)")).alias("score_sum"),
        F.min("risk_score").alias("min_score"), F.max("risk_score").alias("max_score"),
        *[F.count_if(bucket == name).alias(name.lower()) for name in SEVERITY_ORDER],
    )
    every = alerts.groupBy(hour).agg(F.count(F.lit(1)).alias("alerts")).withColumns(
        {"model": F.lit("all")} | {c: F.lit(0).cast("bigint") for c in ("scored", *BUCKETS)}
        | {"score_sum": F.lit(None).cast("decimal(38,18)")} | {c: F.lit(None).cast("double") for c in ("min_score", "max_score")})
    return by_model.unionByName(every)


def added_up(sums: DataFrame) -> DataFrame:
    """The sums of several loads as one row per model and hour."""
    return sums.groupBy("model", "hour").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("alerts", "scored")],
        F.sum("score_sum").cast("decimal(38,18)").alias("score_sum"), F.min("min_score").alias("min_score"),
        F.max("max_score").alias("max_score"), *[F.sum(c).cast("bigint").alias(c) for c in BUCKETS],
    )


def _span(sums: DataFrame, model: str, since: str | None, until: str | None) -> DataFrame:
    """One model's hours from ``since`` up to, but not including, ``until`` ("yyyy-MM-dd HH")."""
    rows = sums.where(F.col("model") == model)
    rows = rows if since is None else rows.where(F.col("hour") >= since)
    return rows if until is None else rows.where(F.col("hour") < until)


def summed_volume(sums: DataFrame, since: str | None = None, until: str | None = None) -> DataFrame:
    """Alerts per hour, oldest first, as ``triage.alert_volume`` counts them."""
    return _span(sums, "all", since, until).select(F.col("hour").alias("t"), F.col("alerts").alias("n")).orderBy(F.col("t").asc_nulls_first())


def summed_trend(sums: DataFrame, model: str = "published", limit: int = 200, since: str | None = None, until: str | None = None) -> DataFrame:
    """Mean and greatest score and count per hour, newest first, as ``triage.score_trend`` gives them."""
    return _span(sums, model, since, until).select(
        F.col("hour").alias("time_bucket"), F.round(F.try_divide("score_sum", "scored"), 4).cast("double").alias("avg_score"),
        F.round("max_score", 4).alias("max_score"), F.col("alerts").alias("count"),
    ).orderBy(F.col("time_bucket").desc_nulls_last()).limit(limit)


def summed_distribution(sums: DataFrame, model: str = "brf", since: str | None = None, until: str | None = None) -> DataFrame:
    """Alerts per risk bucket, as ``triage.score_distribution`` counts them."""
    counts = F.array(*[F.struct(F.lit(name).alias("bucket"), F.col(name.lower()).alias("n")) for name in SEVERITY_ORDER])
    rows = _span(sums, model, since, until).select(F.explode(counts).alias("c")).groupBy("c.bucket").agg(F.sum("c.n").alias("n"))
    return rows.where("n > 0").orderBy("bucket")
