"""Table profiling for a quick look: counts, time ranges, score statistics, top values, samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertlake.functions.buckets import mean_rounded
from alertlake.operators.ranking import rank_rows

PROFILE_SCHEMA = (
    "table_name string, row_count bigint, min_ts string, max_ts string, avg_score double, min_score double, "
    "max_score double, scored_rows bigint, unscored_rows bigint"
)


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """One aggregate row: rows, time range and score statistics where the columns exist."""
    cols = set(df.columns)
    aggs = [F.count(F.lit(1)).alias("row_count")]
    none_s, none_d, none_l = F.lit(None).cast("string"), F.lit(None).cast("double"), F.lit(None).cast("bigint")
    if "timestamp" in cols:
        aggs += [F.min("timestamp").alias("min_ts"), F.max("timestamp").alias("max_ts")]
    else:
        aggs += [none_s.alias("min_ts"), none_s.alias("max_ts")]
    if "risk_score" in cols:
        aggs += [
            mean_rounded("risk_score", 3).alias("avg_score"),
            F.round(F.min("risk_score"), 3).alias("min_score"),
            F.round(F.max("risk_score"), 3).alias("max_score"),
            F.count("risk_score").alias("scored_rows"),
            F.count_if(F.col("risk_score").isNull()).alias("unscored_rows"),
        ]
    else:
        aggs += [none_d.alias("avg_score"), none_d.alias("min_score"), none_d.alias("max_score"),
                 none_l.alias("scored_rows"), none_l.alias("unscored_rows")]
    return df.agg(*aggs).select(F.lit(name).alias("table_name"), "*")


def _top_values(name: str, df: DataFrame, column: str, limit: int | None, null_as: str | None) -> DataFrame:
    value = F.col(column).cast("string")
    if null_as is not None:
        value = F.coalesce(value, F.lit(null_as))
    counts = df.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc(), F.col("value").asc_nulls_first()]
    if limit is not None:
        # A distributed top-k, then a rank over at most ``limit`` rows.
        counts = counts.orderBy(*order).limit(limit)
        ranked = counts.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    else:
        ranked = rank_rows(counts.withColumn("_all", F.lit(0)), ["_all"], order, "rank").withColumn(
            "rank", F.col("rank").cast("int"))
    return ranked.select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "value", "n", "rank")


def profile_top_values(tables: Sequence[tuple[str, DataFrame]], n: int = 10) -> DataFrame:
    """Bucket distribution and the n most frequent source and destination addresses per table.

    Each top-n list is a distributed top-k; bucket lists are ranked whole
    with the distributed rank.
    """
    parts = []
    for name, df in tables:
        if "risk_bucket" in df.columns:
            parts.append(_top_values(name, df, "risk_bucket", None, "UNBUCKETED"))
        for c in ("source_ip", "destination_ip"):
            if c in df.columns:
                parts.append(_top_values(name, df, c, n, None))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sample_alerts(events: DataFrame, n: int = 5) -> DataFrame:
    """The n newest stored alerts with the first 100 characters of their log."""
    return events.orderBy(F.col("timestamp").desc_nulls_last(), F.col("_id").desc_nulls_last()).limit(n).select(
        "_id", "timestamp", "rule_level", "rule_description", "srcip", "dstip",
        F.substring("full_log", 1, 100).alias("full_log_head"),
    )
