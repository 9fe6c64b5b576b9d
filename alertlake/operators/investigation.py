"""What surrounds an alert: its source's other alerts nearby in time, and the profile of each source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertlake.functions.time import event_time, seconds_of
from alertlake.operators.joins import broadcast_if_small
from alertlake.operators.views import canonical_scores

PLACE = ["srcip", "block", "second"]


def _filled(name: str) -> Column:
    return F.when(F.col(name) != "", F.col(name))


def alert_context(events: DataFrame, labels: DataFrame, window_seconds: int = 3600) -> DataFrame:
    """For each alert labelled important, how many alerts of its source lie at most the window away, and what they are.

    Alerts are never paired with each other. Time is cut into blocks, and alerts near a block's edge are counted in the
    next block too, so a busy source is spread over many tasks. In a block the alerts are first reduced to counts per
    second. A rule (or destination) is in reach of a second if one of its alerts is: each of its alerts opens a stretch
    of time that earlier ones do not cover, and the distinct rules at a second are the stretches open then. The alert
    itself is taken out again where nothing else of its rule is in reach.
    """
    block_seconds = 24 * max(window_seconds, 3600)

    def block(second: Column) -> Column:
        return F.floor(second / block_seconds)

    alerts = events.where("srcip <> ''").select(
        F.col("_id").alias("id"), "srcip", event_time("timestamp").alias("time"), _filled("rule_id").alias("rule_id"),
        _filled("dstip").alias("dstip"), "rule_level",
    ).where("time is not null").withColumn("second", seconds_of("time"))
    marked = labels.where("is_important = 1").select(F.col("id").cast("string").alias("id"))
    important = alerts.join(marked, "id", "left_semi").withColumn("block", block(F.col("second"))).checkpoint()

    edges = F.array_distinct(F.array(*[block(F.col("second") + d) for d in (-window_seconds, 0, window_seconds)]))
    nearby = alerts.withColumn("block", F.explode(edges)).join(important.select("srcip", "block").distinct(), ["srcip", "block"], "left_semi")
    points = nearby.groupBy(*PLACE, "rule_id", "dstip", "rule_level").agg(F.count(F.lit(1)).alias("n")).checkpoint()

    found = important.join(_counts_around(points, window_seconds), PLACE)
    for value, name in (("rule_id", "rules"), ("dstip", "destinations")):
        seen = _with_neighbours(points, value)
        in_reach = _values_in_reach(seen, important.select(*PLACE).distinct(), window_seconds).withColumnRenamed("open", name)
        far = [F.coalesce(F.abs(F.col(c) - F.col("second")) > window_seconds, F.lit(True)) for c in ("last", "next")]
        alone = seen.where((F.col("n") == 1) & far[0] & far[1]).select(*PLACE, value, F.lit(1).alias("alone"))
        found = found.join(in_reach, PLACE).join(alone, [*PLACE, value], "left").withColumn(
            name, F.col(name) - F.coalesce("alone", F.lit(0))).drop("alone")
    same_second = F.when(F.get("top_levels", F.lit(0)) == F.col("rule_level"), F.get("top_levels", F.lit(1))).otherwise(F.get("top_levels", F.lit(0)))
    return found.select("id", "srcip", "time", "alerts_before", "alerts_after", "rules", "destinations",
                        F.greatest("level_around", same_second).alias("max_level"))


def _counts_around(points: DataFrame, window_seconds: int) -> DataFrame:
    """Per second of a source: alerts before and after, the greatest level in other seconds and the two greatest here."""
    levels = points.groupBy(*PLACE, "rule_level").agg(F.sum("n").alias("n"))
    twice = F.when(F.col("rule_level").isNotNull(), F.array_repeat("rule_level", F.least("n", F.lit(2)).cast("int")))
    seconds = levels.groupBy(*PLACE).agg(
        F.sum("n").alias("n"), F.slice(F.sort_array(F.flatten(F.collect_list(twice)), asc=False), 1, 2).alias("top_levels")
    ).withColumn("level", F.get("top_levels", F.lit(0)))
    in_order = Window.partitionBy("srcip", "block").orderBy("second")
    before, after = in_order.rangeBetween(-window_seconds, -1), in_order.rangeBetween(1, window_seconds)
    return seconds.select(
        *PLACE, "top_levels", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("alerts_before"),
        (F.coalesce(F.sum("n").over(after), F.lit(0)) + F.col("n") - 1).alias("alerts_after"),
        F.greatest(F.max("level").over(before), F.max("level").over(after)).alias("level_around"),
    )


def _with_neighbours(points: DataFrame, value: str) -> DataFrame:
    """Seconds in which a source's alerts hold a value, with the last and the next such second."""
    in_order = Window.partitionBy("srcip", "block", value).orderBy("second")
    seen = points.where(F.col(value).isNotNull()).groupBy(*PLACE, value).agg(F.sum("n").alias("n"))
    return seen.select("*", F.lag("second").over(in_order).alias("last"), F.lead("second").over(in_order).alias("next"))


def _values_in_reach(seen: DataFrame, asked: DataFrame, window_seconds: int) -> DataFrame:
    """For each second asked for, the number of distinct values seen at most the window away, as ``open``."""
    opens = F.greatest(F.col("second") - window_seconds, F.col("last") + window_seconds + 1)
    closes = F.col("second") + window_seconds + 1
    changes = seen.select("srcip", "block", F.explode(F.array(
        F.struct(opens.alias("second"), F.lit(1).alias("change")), F.struct(closes.alias("second"), F.lit(-1).alias("change"))
    )).alias("at")).select("srcip", "block", "at.*", F.lit(False).alias("asked"))
    moments = changes.unionByName(asked.select("*", F.lit(0).alias("change"), F.lit(True).alias("asked"))).groupBy(*PLACE).agg(
        F.sum("change").alias("change"), F.max("asked").alias("asked"))
    so_far = Window.partitionBy("srcip", "block").orderBy("second").rowsBetween(Window.unboundedPreceding, 0)
    return moments.select(*PLACE, "asked", F.sum("change").over(so_far).alias("open")).where("asked").drop("asked")


def source_profiles(events: DataFrame, labels: DataFrame, scores: DataFrame, lookup: DataFrame, model: str = "brf") -> DataFrame:
    """One row per source address: activity, reach, tactics, triage verdicts and the greatest score of a model."""
    destination = F.coalesce(_filled("dstip"), _filled("agent_ip"), _filled("agent_name"))
    alerts = events.where("srcip <> ''").select(
        F.col("_id").alias("id"), "srcip", event_time("timestamp").alias("time"), destination.alias("destination"),
        _filled("dstport").alias("port"), "rule_level", F.lower("rule_description").alias("desc_key"),
    )
    tactics = lookup.where("tactic <> ''").select("desc_key", "tactic")
    verdicts = labels.select(F.col("id").cast("string").alias("id"), "is_important")
    best = canonical_scores(scores.where(F.col("model") == model)).groupBy("id").agg(F.max("score").alias("score"))
    known = alerts.join(verdicts, "id", "left").join(best, "id", "left").join(broadcast_if_small(tactics), "desc_key", "left")
    return known.groupBy("srcip").agg(
        F.count(F.lit(1)).alias("alerts"), F.min("time").alias("first_seen"), F.max("time").alias("last_seen"),
        F.count_distinct(F.substring("time", 1, 10)).alias("active_days"), F.count_distinct("destination").alias("destinations"),
        F.count_distinct("port").alias("ports"), F.max("rule_level").alias("max_level"),
        F.sort_array(F.collect_set("tactic")).alias("tactics"), F.count_if(F.col("is_important") == 1).alias("important"),
        F.count_if(F.col("is_important") == 0).alias("unimportant"), F.max("score").alias("max_score"),
    )
