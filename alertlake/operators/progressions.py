"""Sources whose alerts move through several attack tactics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertlake.functions.time import event_time, seconds_of
from alertlake.operators.joins import broadcast_if_small


def attack_progressions(events: DataFrame, lookup: DataFrame, gap_seconds: int = 86_400) -> DataFrame:
    """Episodes of one source's alerts, without a pause longer than the gap, that show at least two tactics.

    Alerts less than a gap apart belong together, so each source is first reduced to one row per stretch of time of
    that length. Even the busiest source then has few rows to put in order.
    """
    tactics = lookup.where("tactic <> ''").select(F.col("desc_key").alias("_key"), "tactic")
    alerts = events.where("srcip <> ''").select(
        "srcip", "rule_level", event_time("timestamp").alias("time"), F.lower("rule_description").alias("_key")
    ).where("time is not null").join(broadcast_if_small(tactics), "_key")
    stretch = F.floor(seconds_of("time") / max(gap_seconds, 1))
    by_tactic = alerts.groupBy("srcip", stretch.alias("stretch"), "tactic").agg(
        F.min("time").alias("first"), F.max("time").alias("last"), F.count(F.lit(1)).alias("n"),
        F.max("rule_level").alias("level"),
    )
    stretches = by_tactic.groupBy("srcip", "stretch").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"), F.max("level").alias("level"),
        F.collect_list(F.struct("first", "tactic")).alias("seen"),
    )
    in_order = Window.partitionBy("srcip").orderBy("stretch")
    pause = seconds_of("first") - seconds_of(F.lag("last").over(in_order))
    numbered = stretches.withColumn("starts", F.when(pause > gap_seconds, 1).otherwise(0)).withColumn(
        "episode", F.sum("starts").over(in_order))
    episodes = numbered.groupBy("srcip", "episode").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("n").alias("alerts"),
        F.array_sort(F.flatten(F.collect_list("seen"))).alias("seen"), F.max("level").alias("max_level"),
    )
    return episodes.select(
        "srcip", "started_at", "ended_at", "alerts", F.array_distinct("seen.tactic").alias("tactics"), "max_level"
    ).where(F.size("tactics") >= 2)
