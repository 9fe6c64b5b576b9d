"""Triage queries: filters, counts, trends, cases and top-k lists.

Inputs are ``alerts`` (``views.alerts_view``), the long ``scores`` table and,
where a query needs them, ``labels`` and ``events``. Every function returns a
lazy DataFrame; grouping queries aggregate partially before their shuffle and
top-k queries end in ``orderBy().limit()``, which Spark plans as a
``TakeOrderedAndProject`` that keeps only k rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertlake.functions.buckets import mean_rounded, profile_bucket, severity_rank
from alertlake.functions.time import in_window, time_bucket
from alertlake.operators.views import model_scores, scored_alerts

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(c) -> Column:
    """Lower-case ASCII letters only, leaving other characters as they are."""
    col = F.col(c) if isinstance(c, str) else c
    return F.translate(col, _UPPER, _LOWER)


def search_predicate(q: str, columns=("rule_description", "srcip", "dstip"), wildcards: bool = False) -> Column:
    """Case-insensitive search of ``q`` in any of the columns.

    The text is matched literally; with ``wildcards`` ``%`` and ``_`` keep
    their LIKE meaning.
    """
    needle = q.lower()
    cond = F.lit(False)
    for c in columns:
        hay = ascii_lower(c)
        hit = hay.like(f"%{needle}%") if wildcards else hay.contains(needle)
        cond = cond | F.coalesce(hit, F.lit(False))
    return cond


def filter_alerts(
    df: DataFrame,
    min_level: int | None = None,
    bucket: str | None = None,
    min_score: float | None = None,
    q: str | None = None,
    since: str | None = None,
    until: str | None = None,
    wildcards: bool = False,
) -> DataFrame:
    """The shared predicates of the alert queries.

    Inclusive second-precision time window, exact bucket, score floor (null
    scores fail), level floor and case-insensitive search over description
    and both addresses.
    """
    preds = []
    if min_level is not None:
        preds.append(F.col("rule_level") >= min_level)
    if bucket is not None:
        preds.append(F.col("risk_bucket") == bucket)
    if min_score is not None:
        preds.append(F.col("risk_score") >= float(min_score))
    if q:
        preds.append(search_predicate(q, wildcards=wildcards))
    if since is not None or until is not None:
        preds.append(in_window("timestamp", since, until))
    # Separate conjuncts (a null counts as false in WHERE) so that each one can
    # reach the Parquet scan as a pushed filter.
    for p in preds:
        df = df.where(p)
    return df


def alert_queue(scored: DataFrame, limit: int = 50, offset: int = 0, min_level: int = 1, **flt) -> DataFrame:
    """One page of scored alerts, highest score first, then newest, then id."""
    rows = filter_alerts(scored, min_level=min_level, **flt)
    ordered = rows.select(
        "id", "rule_level", "rule_description", "srcip", "dstip", "timestamp", "risk_score",
        "risk_bucket", "scored_at",
    ).orderBy(
        F.col("risk_score").desc_nulls_last(), F.col("timestamp").desc_nulls_last(), F.col("id").desc_nulls_last()
    )
    if offset:
        ordered = ordered.offset(offset)
    return ordered.limit(limit)


def alert_count(
    alerts: DataFrame,
    scores: DataFrame,
    model: str = "published",
    scored_only: bool = False,
    min_score: float | None = None,
    bucket: str | None = None,
    q: str | None = None,
    since: str | None = None,
    until: str | None = None,
) -> DataFrame:
    """Count matching alerts; the score join happens only when a score filter needs it."""
    needs_join = scored_only or min_score is not None or bucket is not None
    base = scored_alerts(alerts, scores, model) if needs_join else alerts
    rows = filter_alerts(base, bucket=bucket, min_score=min_score, q=q, since=since, until=until)
    return rows.agg(F.count(F.lit(1)).alias("n"))


def bucket_counts(df: DataFrame, order: str = "count") -> DataFrame:
    """Rows per stored risk bucket, ordered by count or by severity."""
    counts = df.groupBy("risk_bucket").agg(F.count(F.lit(1)).alias("n"))
    if order == "count":
        return counts.orderBy(F.col("n").desc(), F.col("risk_bucket").asc_nulls_last())
    if order == "severity":
        return counts.orderBy(
            F.col("risk_bucket").isNull(), severity_rank("risk_bucket"), F.col("risk_bucket").asc_nulls_last()
        )
    raise ValueError(f"order must be 'count' or 'severity': {order!r}")


def score_stats(scored: DataFrame) -> DataFrame:
    """Count, and mean/min/max of non-null scores rounded to 4 decimals."""
    return scored.agg(
        F.count(F.lit(1)).alias("total"),
        mean_rounded("risk_score", 4).alias("avg_score"),
        F.round(F.min("risk_score"), 4).alias("min_score"),
        F.round(F.max("risk_score"), 4).alias("max_score"),
    )


def score_monitor(model_rows: DataFrame) -> DataFrame:
    """Totals and per-bucket counts of one model's score rows, in one rollup."""
    agg = model_rows.rollup("risk_bucket").agg(
        F.count(F.lit(1)).alias("n"),
        mean_rounded("risk_score", 4).alias("avg_score"),
        F.min("risk_score").alias("min_score"),
        F.max("risk_score").alias("max_score"),
        F.grouping_id().alias("_g"),
    )
    is_total = F.col("_g") == 1
    return agg.select(
        is_total.alias("is_total"),
        F.when(~is_total, F.col("risk_bucket")).alias("risk_bucket"),
        "n",
        F.when(is_total, F.col("avg_score")).alias("avg_score"),
        F.when(is_total, F.col("min_score")).alias("min_score"),
        F.when(is_total, F.col("max_score")).alias("max_score"),
    )


def top_sources(scored: DataFrame, limit: int = 10, **flt) -> DataFrame:
    """Busiest source addresses; a null source is shown as ``(null)``."""
    rows = filter_alerts(scored, **flt)
    return (
        rows.groupBy(F.coalesce(F.col("srcip"), F.lit("(null)")).alias("source_ip"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("source_ip").asc())
        .limit(limit)
    )


def score_trend(scored: DataFrame, interval: str = "hour", limit: int = 200, since=None, until=None) -> DataFrame:
    """Mean and max score and count per time bucket, newest buckets first."""
    rows = filter_alerts(scored, since=since, until=until)
    return (
        rows.groupBy(time_bucket("timestamp", interval).alias("time_bucket"))
        .agg(
            mean_rounded("risk_score", 4).alias("avg_score"),
            F.round(F.max("risk_score"), 4).alias("max_score"),
            F.count(F.lit(1)).alias("count"),
        )
        .orderBy(F.col("time_bucket").desc_nulls_last())
        .limit(limit)
    )


def trend_overlay(rf_trend: DataFrame, brf_trend: DataFrame) -> DataFrame:
    """Two trends on one time axis: a full outer join on the bucket (null matches null)."""
    a = rf_trend.select(F.col("time_bucket").alias("a_t"), F.col("avg_score").alias("rf_avg"),
                        F.col("count").alias("rf_count"))
    b = brf_trend.select(F.col("time_bucket").alias("b_t"), F.col("avg_score").alias("brf_avg"),
                         F.col("count").alias("brf_count"))
    joined = a.join(b, a["a_t"].eqNullSafe(b["b_t"]), "full")
    return joined.select(
        F.coalesce("a_t", "b_t").alias("time_bucket"), "rf_avg", "rf_count", "brf_avg", "brf_count"
    ).orderBy(F.col("time_bucket").asc_nulls_first())


CASE_KEYS = ["minute", "rule_description", "srcip", "dstip"]


def _null_safe_on(left: DataFrame, right: DataFrame, keys):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def alert_cases(scored: DataFrame, min_score: float = 0.0, limit: int = 100, since=None, until=None) -> DataFrame:
    """Group alerts into cases by (minute, description, source, destination).

    n rows, max score (rounded; bucket from the unrounded maximum), last seen
    timestamp; the largest, highest-scoring cases first. The grouping keeps
    only fixed-width aggregates so it runs as a hash aggregate; the text
    maximum ``last_seen`` is computed afterwards for the ``limit`` chosen cases
    only, whose keys are broadcast (at most ``limit`` rows).
    """
    rows = filter_alerts(scored, min_score=min_score, since=since, until=until).select(
        time_bucket("timestamp", "minute").alias("minute"), "rule_description", "srcip", "dstip", "risk_score",
        "timestamp",
    )
    cases = rows.groupBy(*CASE_KEYS).agg(F.count(F.lit(1)).alias("n"), F.max("risk_score").alias("_max"))
    order = [
        F.col("n").desc(), F.col("max_score").desc_nulls_last(), F.col("minute").asc_nulls_first(),
        F.col("rule_description").asc_nulls_first(), F.col("srcip").asc_nulls_first(),
        F.col("dstip").asc_nulls_first(),
    ]
    top = cases.select(
        *CASE_KEYS, "n", F.round("_max", 4).alias("max_score"), profile_bucket("_max", "report").alias("bucket"),
    ).orderBy(*order).limit(limit)
    keys = F.broadcast(top.select(*CASE_KEYS))
    chosen = rows.join(keys, _null_safe_on(rows, keys, CASE_KEYS), "left_semi")
    last = chosen.groupBy(*CASE_KEYS).agg(F.max("timestamp").alias("last_seen"))
    # ``last`` has one row per chosen case: at most ``limit`` rows.
    last = F.broadcast(last)
    joined = top.join(last, _null_safe_on(top, last, CASE_KEYS), "left")
    return joined.select(*[top[k] for k in CASE_KEYS], "n", "max_score", "bucket", "last_seen").orderBy(*order)


def alert_volume(alerts: DataFrame, granularity: str = "hour", since=None, until=None) -> DataFrame:
    """Alerts per time bucket, oldest first; empty buckets are absent."""
    rows = filter_alerts(alerts, since=since, until=until)
    return (
        rows.groupBy(time_bucket("timestamp", granularity).alias("t"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("t").asc_nulls_first())
    )


def _ranked_top(df: DataFrame, order: list[Column], limit: int) -> DataFrame:
    top = df.orderBy(*order).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_alert_types(alerts: DataFrame, scores: DataFrame, since=None, until=None, limit: int = 10) -> DataFrame:
    """Top descriptions by count (baseline) and by max balanced-forest score (ml)."""
    rows = filter_alerts(alerts, since=since, until=until)
    base = rows.groupBy("rule_description").agg(F.count(F.lit(1)).alias("n"))
    base = _ranked_top(base, [F.col("n").desc(), F.col("rule_description").asc_nulls_first()], limit)
    ml = filter_alerts(scored_alerts(alerts, scores, "brf"), since=since, until=until)
    ml = ml.groupBy("rule_description").agg(F.max("risk_score").alias("max_score"), F.count(F.lit(1)).alias("n"))
    ml = _ranked_top(ml, [F.col("max_score").desc_nulls_last(), F.col("rule_description").asc_nulls_first()], limit)
    out_cols = ["list", "rank", "name", "n", "max_score"]
    return base.select(
        F.lit("baseline").alias("list"), "rank", F.col("rule_description").alias("name"), "n",
        F.lit(None).cast("double").alias("max_score"),
    ).unionByName(
        ml.select(F.lit("ml").alias("list"), "rank", F.col("rule_description").alias("name"), "n", "max_score")
    ).select(*out_cols)


def repeat_alerts(alerts: DataFrame, since=None, until=None, limit: int = 10) -> DataFrame:
    """Sources, and source-description pairs, seen more than once; top 10 of each."""
    rows = filter_alerts(alerts, since=since, until=until).select(
        F.coalesce(F.col("srcip"), F.lit("(missing)")).alias("src"), "rule_description"
    )
    order = [F.col("n").desc(), F.col("src").asc_nulls_first(), F.col("rule_description").asc_nulls_first()]
    by_src = rows.groupBy("src").agg(F.count(F.lit(1)).alias("n")).where("n > 1").withColumn(
        "rule_description", F.lit(None).cast("string"))
    by_pair = rows.groupBy("src", "rule_description").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    cols = ["grouping", "rank", "src", "rule_description", "n"]
    return (
        _ranked_top(by_src, order, limit).withColumn("grouping", F.lit("src")).select(*cols)
        .unionByName(_ranked_top(by_pair, order, limit).withColumn("grouping", F.lit("src_rule")).select(*cols))
    )


def score_distribution(scored: DataFrame, since=None, until=None) -> DataFrame:
    """Histogram re-bucketed at the report cut-offs; a null score is Low."""
    rows = filter_alerts(scored, since=since, until=until)
    return (
        rows.groupBy(profile_bucket("risk_score", "report", null_as="Low").alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("bucket")
    )


def scoring_freshness(model_rows: DataFrame) -> DataFrame:
    """Rows scored by one model and its latest ``scored_at`` text."""
    return model_rows.agg(F.count(F.lit(1)).alias("total_scored"), F.max("scored_at").alias("last_scored_at"))


def unscored_count(alerts: DataFrame, scores: DataFrame, model: str = "published", since=None, until=None) -> DataFrame:
    """Alerts in the window with no score row of the model (id-less alerts count)."""
    rows = filter_alerts(alerts, since=since, until=until)
    scored_ids = model_scores(scores, model).select("id")
    return rows.join(scored_ids, "id", "left_anti").agg(F.count(F.lit(1)).alias("n"))


def rule_frequency(events: DataFrame) -> DataFrame:
    """Stored alerts per rule id, noisiest first."""
    return (
        events.groupBy("rule_id").agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy(F.col("cnt").desc(), F.col("rule_id").asc_nulls_first())
    )


def _labelled_events(events: DataFrame, labels: DataFrame, important: int) -> DataFrame:
    ids = labels.where(F.col("is_important") == important).select(F.col("id").cast("string").alias("_id"))
    return events.join(ids, "_id", "left_semi")


def top_attackers(events: DataFrame, labels: DataFrame, limit: int = 10) -> DataFrame:
    """Sources of important alerts, excluding nulls and the 10. prefix."""
    rows = _labelled_events(events, labels, 1).where(
        F.col("srcip").isNotNull() & ~F.col("srcip").startswith("10.")
    )
    return (
        rows.groupBy("srcip").agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy(F.col("cnt").desc(), F.col("srcip").asc())
        .limit(limit)
    )


def top_false_positive_rules(events: DataFrame, labels: DataFrame, limit: int = 10) -> DataFrame:
    """Descriptions most often labelled unimportant."""
    rows = _labelled_events(events, labels, 0)
    return (
        rows.groupBy("rule_description").agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy(F.col("cnt").desc(), F.col("rule_description").asc_nulls_first())
        .limit(limit)
    )
