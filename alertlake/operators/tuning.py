"""Reports for tuning rules and models: message patterns, sudden volume, rules to mute and drifting features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertlake.functions.time import event_time, seconds_of
from alertlake.models.training import early_rows
from alertlake.operators.ranking import rank_rows, running_sums

# A word that holds a digit. It is only looked for at a word's start, so that long words are read once.
WORD_WITH_DIGIT = r"(?<![^ \t\n\r])[^ \t\n\r0-9]*+[0-9][^ \t\n\r]*+"


def log_patterns(events: DataFrame) -> DataFrame:
    """Log texts with each word that holds a digit replaced by ``#``, counted, with first and last time and an example.

    Alerts are counted per pattern and rule first, so a pattern of very many alerts is mostly counted where they are read.
    """
    words = F.btrim(F.regexp_replace("full_log", r"[ \t\n\r]+", " "), F.lit(" "))
    rows = events.select(
        F.regexp_replace(words, WORD_WITH_DIGIT, "#").alias("pattern"), "rule_id", event_time("timestamp").alias("time"), "_id"
    ).where("pattern <> ''")
    by_rule = rows.groupBy("pattern", "rule_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("time").alias("first"), F.max("time").alias("last"), F.min("_id").alias("example"))
    return by_rule.groupBy("pattern").agg(
        F.sum("n").alias("alerts"), F.count("rule_id").alias("rules"), F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"), F.min("example").alias("example_id"),
    )


def volume_spikes(events: DataFrame, hours: int = 168, factor: float = 3.0, min_alerts: int = 10) -> DataFrame:
    """Hours in which a rule fired more than ``factor`` standard deviations above its mean of the hours before.

    Sums of whole numbers give the mean and deviation, so hours without alerts need no rows of their own. Hours whose
    past is not stored in full are left out.
    """
    timed = events.select("rule_id", event_time("timestamp").alias("time")).where("rule_id is not null and time is not null")
    counts = timed.groupBy("rule_id", F.substring("time", 1, 13).alias("hour")).agg(F.count(F.lit(1)).alias("alerts")).withColumn(
        "at", F.floor(seconds_of(F.concat("hour", F.lit(":00:00"))) / 3600)).checkpoint()
    past = Window.partitionBy("rule_id").orderBy("at").rangeBetween(-hours, -1)
    total = F.coalesce(F.sum("alerts").over(past), F.lit(0))
    squares = F.coalesce(F.sum(F.col("alerts") * F.col("alerts")).over(past), F.lit(0))
    usual = counts.select("*", total.alias("total"), squares.alias("squares")).select(
        "rule_id", "hour", "at", "alerts", (F.col("total") / hours).alias("usual"),
        (F.sqrt(hours * F.col("squares") - F.col("total") * F.col("total")) / hours).alias("spread"),
    )
    start = counts.agg(F.min("at").alias("start"))  # one row
    return usual.join(F.broadcast(start), F.col("at") >= F.col("start") + hours).where(
        (F.col("alerts") >= min_alerts) & (F.col("alerts") > F.col("usual") + factor * F.col("spread"))
    ).select("rule_id", "hour", "alerts", "usual", "spread")


def rule_muting_plan(labeled: DataFrame, frac: float = 0.8) -> DataFrame:
    """Rules by their share of important alerts in the past, and what muting them in this order does to later alerts.

    ``labeled`` has id, timestamp, rule_id and is_important. The earliest ``frac`` of it is the past.
    """
    rows = early_rows(labeled.select("id", "timestamp", "rule_id", "is_important"), frac)
    past, later, important = F.col("split") == "train", F.col("split") == "test", F.col("is_important") == 1
    rules = rows.groupBy("rule_id").agg(
        F.count_if(past).alias("past_alerts"), F.count_if(past & important).alias("past_important"),
        F.count_if(later).alias("saved"), F.count_if(later & important).alias("missed"),
    ).checkpoint()
    totals = rules.agg(F.sum("saved").alias("all_saved"), F.sum("missed").alias("all_missed"))  # one row
    ranked = rank_rows(rules.where("past_alerts > 0").withColumn("all", F.lit(0)), ["all"], [
        (F.col("past_important") / F.col("past_alerts")).asc(), F.col("past_alerts").desc(), F.col("rule_id").asc_nulls_last()])
    muted = running_sums(ranked, ["all"], "rank", ["saved", "missed"], descending=False).crossJoin(F.broadcast(totals))
    shares = {f"{c}_share": F.coalesce(F.try_divide(f"cum_{c}", f"all_{c}"), F.lit(0.0)) for c in ("saved", "missed")}
    return muted.select(F.col("rank").cast("int").alias("rank"), "rule_id", "past_alerts", "past_important",
                        *[share.alias(name) for name, share in shares.items()])


def feature_drift(old: DataFrame, new: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per feature, how far its distribution in ``new`` has moved from that in ``old``.

    ``shift`` is the greatest difference between the two cumulative distributions (the Kolmogorov-Smirnov statistic).
    Rows are reduced to counts per value before anything is put in order.
    """
    def values(rows: DataFrame, side: str) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
        counted = rows.select(F.inline(pairs)).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
        return counted.select("feature", "value", *[(F.col("n") if s == side else F.lit(0)).cast("long").alias(s) for s in ("old", "new")])

    counts = values(old, "old").unionByName(values(new, "new")).groupBy("feature", "value").agg(
        F.sum("old").alias("old"), F.sum("new").alias("new")).checkpoint()
    known = F.col("value").isNotNull()
    sides = ("old", "new")
    totals = counts.groupBy("feature").agg(
        *[F.sum(s).alias(f"{s}_rows") for s in sides], *[F.coalesce(F.sum(F.when(known, F.col(s))), F.lit(0)).alias(f"{s}_known") for s in sides])
    sums = running_sums(counts.where(known), ["feature"], "value", list(sides), descending=False).join(F.broadcast(totals), "feature")
    apart = F.abs(F.try_divide("cum_old", "old_known") - F.try_divide("cum_new", "new_known"))
    shifts = sums.groupBy("feature").agg(F.max(apart).alias("shift"))
    names = old.sparkSession.range(1).select(F.explode(F.array(*[F.lit(f) for f in features])).alias("feature"))
    rows = {s: F.coalesce(f"{s}_rows", F.lit(0)) for s in sides}
    return names.join(totals, "feature", "left").join(shifts, "feature", "left").select(
        "feature", *[rows[s].alias(f"{s}_rows") for s in sides],
        *[F.try_divide(rows[s] - F.col(f"{s}_known"), rows[s]).alias(f"{s}_null_share") for s in sides], "shift",
    )
