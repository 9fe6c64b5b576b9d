"""Model evaluation: label balance, top-k triage quality and threshold metrics.

Ranking methods are ``baseline`` (the rule level), ``rf`` and ``brf`` (stored
model scores). Curve metrics (ROC AUC, average precision, the PR curve) first
aggregate to one row per (model, distinct score), so ties move together and
the running sums run over distinct scores, never over raw rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertlake.functions.time import in_window
from alertlake.operators.ranking import rank_rows, running_sums
from alertlake.operators.views import ALERT_COLUMNS, labeled_alerts
from alertlake.sources.tables import checkpoint_dir

METHODS = ("baseline", "rf", "brf")


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _div0(num: Column, den: Column) -> Column:
    """num / den, 0 when den is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def _divnull(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or null."""
    return F.when(den != 0, num / den)


def windowed_alerts(alerts: DataFrame, since=None, until=None) -> DataFrame:
    if since is None and until is None:
        return alerts
    return alerts.where(in_window("timestamp", since, until))


def label_balance(labeled: DataFrame) -> DataFrame:
    """Total, important, unimportant and percent important (2 decimals, half to even)."""
    agg = labeled.agg(
        F.count(F.lit(1)).alias("total"),
        _count_if(F.col("is_important") == 1).alias("important"),
    )
    return agg.select(
        "total", "important", (F.col("total") - F.col("important")).alias("not_important"),
        percent_half_even(F.col("important"), F.col("total"), 2).alias("pct_important"),
    )


def percent_half_even(part: Column, whole: Column, digits: int = 2) -> Column:
    """100 * part / whole rounded to ``digits`` decimals, ties to even, in exact integer arithmetic; 0 when whole is 0."""
    scale = 10 ** digits
    num = part.cast("long") * (100 * scale)
    den = whole.cast("long")
    q = ((num - num % den) / den).cast("long")
    r = num % den
    up = (2 * r > den) | ((2 * r == den) & (q % 2 == 1))
    rounded = q + F.when(up, 1).otherwise(0)
    return F.when(den == 0, F.lit(0.0)).otherwise(rounded.cast("double") / scale)


def labels_by_level(labeled: DataFrame) -> DataFrame:
    """Important and unimportant counts per rule level."""
    return (
        labeled.groupBy("rule_level")
        .agg(_count_if(F.col("is_important") == 1).alias("important"),
             _count_if(F.col("is_important") == 0).alias("not_important"))
        .orderBy(F.col("rule_level").asc_nulls_first())
    )


def eligible_scores(scores: DataFrame, labels: DataFrame, alerts: DataFrame, models: Sequence[str]) -> DataFrame:
    """Score rows of the models whose id has a label and an alert row (semi join)."""
    lab = labels.select(F.col("id").cast("string").alias("id"), "is_important")
    s = scores.where(F.col("model").isin(list(models))).select("model", "id", "risk_score")
    return s.join(lab, "id", "inner").join(alerts.select("id"), "id", "left_semi")


def score_by_class(eligible: DataFrame) -> DataFrame:
    """Mean stored score and row count per (model, label)."""
    return eligible.groupBy("model", "is_important").agg(
        F.avg("risk_score").alias("avg_score"), F.count(F.lit(1)).alias("n")
    )


def method_rows(labeled: DataFrame, eligible: DataFrame) -> DataFrame:
    """The labelled alerts of each ranking method (method, id, rank_key, y), in no order."""
    base = labeled.select(
        F.lit("baseline").alias("method"), "id", F.col("rule_level").cast("double").alias("rank_key"),
        F.col("is_important").alias("y"),
    )
    models = eligible.select(
        F.col("model").alias("method"), "id", F.col("risk_score").alias("rank_key"), F.col("is_important").alias("y")
    )
    return base.unionByName(models)


def _rank_order() -> list[Column]:
    return [F.col("rank_key").desc_nulls_last(), F.col("id").desc_nulls_last()]


def ranked_alerts(rows: DataFrame) -> DataFrame:
    """Total order per method: rank_key descending (nulls last), then id descending."""
    return rank_rows(rows, ["method"], _rank_order()).select("method", "rank", "id", "rank_key", "y")


# Steps to a rank key of 1 in the histogram that narrows down the cuts, and the keys beyond which all share a bin.
RANK_STEPS, RANK_LIMIT = 4096, 32


def hits_at_cuts(rows: DataFrame, cuts: Callable[[int], Sequence[int]]) -> dict[str, tuple[int, int, dict[int, int]]]:
    """By method: its rows, its important rows, and the important ones among the first ``cut`` rows for each cut.

    ``cuts`` gives the cuts for a number of rows. A histogram of the rank keys tells which bin each cut falls into. Only
    the rows of these bins are put in order, so no job sorts all rows.
    """
    checkpoint_dir(rows.sparkSession)
    key = F.greatest(F.lit(-RANK_LIMIT), F.least(F.lit(RANK_LIMIT), F.col("rank_key")))  # NaN counts as greatest
    step = F.when(F.col("rank_key").isNull(), -RANK_LIMIT * RANK_STEPS - 1).otherwise(F.floor(key * RANK_STEPS))
    binned = rows.withColumn("bin", step.cast("bigint")).checkpoint()
    counts = binned.groupBy("method", "bin").agg(F.count(F.lit(1)).alias("n"), _count_if(F.col("y") == 1).alias("pos")).collect()
    found, inside = {}, []
    for method in {r["method"] for r in counts}:
        own = sorted((r for r in counts if r["method"] == method), key=lambda r: -r["bin"])
        total, hits, before, before_pos = sum(r["n"] for r in own), {}, 0, 0
        wanted = sorted(set(cuts(total)))
        for r in own:
            for cut in (c for c in wanted if before < c <= before + r["n"]):
                whole = cut == before + r["n"]
                hits[cut] = before_pos + (r["pos"] if whole else 0)
                inside += [] if whole else [(method, r["bin"], cut, cut - before)]
            before, before_pos = before + r["n"], before_pos + r["pos"]
        found[method] = (total, before_pos, hits)
    if inside:
        places = F.broadcast(rows.sparkSession.createDataFrame(inside, "method string, bin bigint, cut bigint, place bigint"))
        tied = rank_rows(binned.join(places.select("method", "bin").distinct(), ["method", "bin"]), ["method", "bin"], _rank_order())
        first = tied.where(F.col("y") == 1).join(places, ["method", "bin"]).where(F.col("rank") <= F.col("place"))
        for r in first.groupBy("method", "cut").count().collect():
            found[r["method"]][2][r["cut"]] += r["count"]
    return found


def cumulative_recall(rows: DataFrame, max_k: float = 0.20, step: float = 0.01,
                      methods: Sequence[str] = METHODS) -> DataFrame:
    """Recall within the top fraction k for k on a grid up to ``max_k``."""
    shares = [i * step for i in range(1, math.floor((max_k + 1e-9) / step) + 1)]

    def cut(n: int, k: float) -> int:
        return min(max(1, round(n * k)), n)

    found = hits_at_cuts(rows, lambda n: [cut(n, k) for k in shares])
    points = [(m, k, cut(found[m][0], k), found[m][1], found[m][2][cut(found[m][0], k)]) for m in methods if m in found for k in shares]
    hits = rows.sparkSession.createDataFrame(points, "method string, k double, cut bigint, pos bigint, hits bigint")
    return hits.select(
        "method", F.bround("k", 4).alias("k"), "cut",
        F.when(F.col("pos") == 0, F.lit(0.0)).otherwise(F.bround(F.col("hits") / F.col("pos"), 4)).alias("recall"),
    )


def topk_metrics(rows: DataFrame, k: float = 0.10, methods: Sequence[str] = METHODS) -> DataFrame:
    """Totals, hits, recall, precision and lift within each method's top k."""
    found = hits_at_cuts(rows, lambda n: [max(1, round(n * k))])
    totals = []
    for method in methods:
        n, pos, hits = found.get(method, (0, 0, {0: 0}))
        cut = max(1, round(n * k)) if n else 0
        totals.append((method, n, pos, cut, hits.get(cut, pos)))
    hits = rows.sparkSession.createDataFrame(totals, "method string, n bigint, pos bigint, cut bigint, hits bigint")
    precision = _div0(F.col("hits"), F.col("cut"))
    base_rate = _div0(F.col("pos"), F.col("n"))
    return hits.select(
        "method", F.col("n").alias("total"), F.col("pos").alias("important"),
        F.col("cut").alias("topk_count"), F.col("hits").alias("topk_important"),
        F.bround(_div0(F.col("hits"), F.col("pos")), 4).alias("recall"),
        F.bround(precision, 4).alias("precision"),
        F.when(base_rate == 0, F.lit(0.0)).otherwise(F.bround(precision / base_rate, 2)).alias("lift"),
    )


def _ordered_methods(df: DataFrame, methods: Sequence[str] = METHODS) -> DataFrame:
    order = F.lit(len(methods))
    for i, m in reversed(list(enumerate(methods))):
        order = F.when(F.col("method") == m, i).otherwise(order)
    return df.orderBy(order, "method")


def fp_reduction(topk: DataFrame) -> DataFrame:
    """False positives in the top k and their reduction against the baseline."""
    fp = F.greatest(F.lit(0), F.col("topk_count") - F.col("topk_important"))
    rows = topk.select("method", fp.alias("fp"), "topk_count")
    base = rows.where(F.col("method") == "baseline").select(F.col("fp").alias("base_fp"))
    joined = rows.crossJoin(F.broadcast(base))  # one baseline row
    return joined.select(
        "method", F.col("fp").cast("bigint").alias("fp"),
        _div0(F.col("fp"), F.col("topk_count")).alias("fpr"),
        F.when(F.col("method") == "baseline", F.lit(None).cast("double"))
        .otherwise(_div0(F.col("base_fp") - F.col("fp"), F.col("base_fp"))).alias("fp_reduction_vs_baseline"),
    )


def triage_efficiency(topk: DataFrame) -> DataFrame:
    """Each method's rounded top-k recall and its difference from the baseline's."""
    base = topk.where(F.col("method") == "baseline").select(F.col("recall").alias("base_recall"))
    joined = topk.select("method", "recall").crossJoin(F.broadcast(base))  # one baseline row
    return joined.select(
        "method", "recall",
        F.when(F.col("method") == "baseline", F.lit(None).cast("double"))
        .otherwise(F.col("recall") - F.col("base_recall")).alias("delta_vs_baseline"),
    )


def precision_recall_at(scored_labeled: DataFrame, windowed: DataFrame, thr: float = 0.32) -> DataFrame:
    """TP/FP/FN, precision, recall and F1 of one model at ``thr``; null when undefined.

    ``scored_labeled`` holds the model's labelled score rows that have an alert
    in the window; the time span is the least and greatest timestamp text of
    those alerts, found with one global aggregate over a semi join.
    """
    s, y = F.col("risk_score"), F.col("is_important")
    counts = scored_labeled.agg(
        _count_if((s >= thr) & (y == 1)).alias("tp"),
        _count_if((s >= thr) & (y == 0)).alias("fp"),
        _count_if((s < thr) & (y == 1)).alias("fn"),
        F.count(F.lit(1)).alias("n"),
    )
    span = windowed.join(scored_labeled.select("id"), "id", "left_semi").agg(
        F.min("timestamp").alias("from_ts"), F.max("timestamp").alias("to_ts"))
    agg = counts.crossJoin(span)  # one row each
    p = _divnull(F.col("tp"), F.col("tp") + F.col("fp"))
    r = _divnull(F.col("tp"), F.col("tp") + F.col("fn"))
    return agg.select(
        F.lit(float(thr)).alias("thr"), "n", "tp", "fp", "fn",
        p.alias("precision"), r.alias("recall"),
        _divnull(2 * p * r, p + r).alias("f1"),
        "from_ts", "to_ts",
    )


def labelled_scores(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """(model, id, s, y): non-null stored scores whose id has a label."""
    lab = labels.select(F.col("id").cast("string").alias("id"), F.col("is_important").alias("y"))
    s = scores.where(F.col("risk_score").isNotNull()).select("model", "id", F.col("risk_score").alias("s"))
    return s.join(lab, "id", "inner")


def score_counts(ls: DataFrame) -> DataFrame:
    """One row per (model, distinct score): positives and negatives at that score."""
    return ls.groupBy("model", "s").agg(
        _count_if(F.col("y") == 1).alias("pos"), _count_if(F.col("y") != 1).alias("neg")
    )


def all_models(scores: DataFrame) -> DataFrame:
    return scores.select("model").distinct()


def roc_auc(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Area under the ROC curve per model; ties count one half."""
    counts = score_counts(labelled_scores(scores, labels))
    cum = running_sums(counts, ["model"], "s", ["neg"], descending=False)
    # negatives strictly below s = cumulative negatives up to s minus those at s
    part = cum.groupBy("model").agg(
        F.sum(F.col("pos") * (F.col("cum_neg") - F.col("neg") + 0.5 * F.col("neg"))).alias("_u"),
        F.sum("pos").alias("positives"), F.sum("neg").alias("_neg"),
    )
    out = all_models(scores).join(part, "model", "left")
    n = F.coalesce(F.col("positives"), F.lit(0)) + F.coalesce(F.col("_neg"), F.lit(0))
    return out.select(
        "model", n.cast("bigint").alias("n"), F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
        F.when((F.col("positives") > 0) & (F.col("_neg") > 0),
               F.col("_u") / (F.col("positives") * F.col("_neg"))).alias("auc"),
    )


def pr_points(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Per model and distinct score t: positives and negatives with s >= t."""
    counts = score_counts(labelled_scores(scores, labels))
    cum = running_sums(counts, ["model"], "s", ["pos", "neg"], descending=True)
    totals = counts.groupBy("model").agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"))
    return cum.join(F.broadcast(totals), "model")  # one row per model


def average_precision(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Step-sum average precision per model; null without positives."""
    pts = pr_points(scores, labels)
    prec = F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    part = pts.groupBy("model").agg(
        F.sum(F.col("pos") * prec).alias("_s"), F.first("positives").alias("positives"),
        F.first("negatives").alias("_neg"),
    )
    out = all_models(scores).join(part, "model", "left")
    n = F.coalesce(F.col("positives"), F.lit(0)) + F.coalesce(F.col("_neg"), F.lit(0))
    return out.select(
        "model", n.cast("bigint").alias("n"), F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
        F.when(F.col("positives") > 0, F.col("_s") / F.col("positives")).alias("ap"),
    )


def pr_curve(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Precision, recall and F1 at every distinct stored score."""
    pts = pr_points(scores, labels)
    p = F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    r = _div0(F.col("cum_pos"), F.col("positives"))
    return pts.select(
        "model", F.col("s").alias("threshold"), F.col("cum_pos").cast("bigint").alias("tp"),
        F.col("cum_neg").cast("bigint").alias("fp"), p.alias("precision"), r.alias("recall"),
        # One division, so that equal values are equal numbers.
        _div0(2 * F.col("cum_pos"), F.col("cum_pos") + F.col("cum_neg") + F.col("positives")).alias("f1"),
    )


def best_f1_threshold(curve: DataFrame) -> DataFrame:
    """Threshold with the highest F1 (ties to the lowest), and the threshold training stored.

    legacy_thr is the next lower distinct threshold that is still at or above
    the highest threshold with recall 1; 0.5 when there is none.
    """
    best = curve.groupBy("model").agg(
        F.max(F.struct(F.col("f1"), (-F.col("threshold")).alias("neg_t"))).alias("b"),
        F.max(F.when(F.col("recall") >= 1.0, F.col("threshold"))).alias("_full"),
    ).select("model", F.col("b.f1").alias("best_f1"), (-F.col("b.neg_t")).alias("best_thr"), "_full")
    lower = curve.select("model", F.col("threshold").alias("_t")).join(F.broadcast(best), "model").where(
        (F.col("_t") < F.col("best_thr")) & (F.col("_t") >= F.col("_full"))
    ).groupBy("model").agg(F.max("_t").alias("_legacy"))
    return best.join(lower, "model", "left").select(
        "model", "best_f1", "best_thr", F.coalesce("_legacy", F.lit(0.5)).alias("legacy_thr")
    )


def _confusion_counts(ls: DataFrame, thr: float, models: DataFrame | None) -> DataFrame:
    """Counts per model; a model of ``models`` without labelled scores has zeros."""
    pred = F.col("s") >= thr
    counts = ls.groupBy("model").agg(
        _count_if(~pred & (F.col("y") == 0)).alias("tn"),
        _count_if(pred & (F.col("y") == 0)).alias("fp"),
        _count_if(~pred & (F.col("y") == 1)).alias("fn"),
        _count_if(pred & (F.col("y") == 1)).alias("tp"),
    )
    if models is None:
        return counts
    return models.join(counts, "model", "left").fillna(0, ["tn", "fp", "fn", "tp"])


def confusion_matrix(ls: DataFrame, thr: float = 0.5, models: DataFrame | None = None) -> DataFrame:
    """TN, FP, FN, TP with precision, recall and F1 (0 when undefined)."""
    c = _confusion_counts(ls, thr, models)
    p = _div0(F.col("tp"), F.col("tp") + F.col("fp"))
    r = _div0(F.col("tp"), F.col("tp") + F.col("fn"))
    return c.select("model", "tn", "fp", "fn", "tp", p.alias("precision"), r.alias("recall"),
                    _div0(2 * p * r, p + r).alias("f1"))


def classification_report(ls: DataFrame, thr: float = 0.5, models: DataFrame | None = None) -> DataFrame:
    """Per-class precision/recall/F1/support, accuracy, macro and weighted means."""
    c = _confusion_counts(ls, thr, models)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    p1, r1 = _div0(tp, tp + fp), _div0(tp, tp + fn)
    p0, r0 = _div0(tn, tn + fn), _div0(tn, tn + fp)
    f1_1, f1_0 = _div0(2 * p1 * r1, p1 + r1), _div0(2 * p0 * r0, p0 + r0)
    s1, s0 = tp + fn, tn + fp
    total = tp + fp + fn + tn
    w = c.select(
        "model", p0.alias("p0"), r0.alias("r0"), f1_0.alias("f0"), s0.alias("s0"),
        p1.alias("p1"), r1.alias("r1"), f1_1.alias("f1"), s1.alias("s1"),
        _div0(tp + tn, total).alias("acc"), total.alias("all"),
    )

    def wavg(a, b):
        return _div0(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("all"))

    def row(label, p, r, f, sup):
        return F.struct(F.lit(label).alias("label"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        sup.cast("bigint").alias("support"))

    none = F.lit(None).cast("double")
    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("accuracy", none, none, F.col("acc"), F.col("all")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2, F.col("all")),
        row("weighted avg", wavg("p0", "p1"), wavg("r0", "r1"), wavg("f0", "f1"), F.col("all")),
    )
    return w.select("model", F.inline(rows)).select(
        "model", "label", "precision", "recall", "f1", F.col("support").cast("bigint").alias("support")
    )


def reliability_bins(ls: DataFrame, n_bins: int = 10) -> DataFrame:
    """Per score bin: rows, mean predicted probability, observed hit rate and bin centre."""
    b = F.least(F.floor(F.col("s") * n_bins), F.lit(n_bins - 1)).cast("int")
    return ls.groupBy("model", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("s").alias("mean_p"), F.avg(F.col("y").cast("double")).alias("hit_rate")
    ).select("model", "bin", "n", "mean_p", "hit_rate", ((F.col("bin") + 0.5) / n_bins).alias("center"))


SHORT_SUMMARY = ["model", "auc", "ap", "best_f1", "trained_at", "n_train"]
FULL_EXTRA = ["best_thr", "n_test", "pos_rate_test", "features_json"]


def model_summary(metrics: DataFrame, full: bool = False) -> DataFrame:
    """Stored training-run metrics, newest first."""
    extra = [F.col(c) if full else F.lit(None).cast(metrics.schema[c].dataType).alias(c) for c in FULL_EXTRA]
    return metrics.select(*SHORT_SUMMARY, *extra).orderBy(
        F.col("trained_at").desc_nulls_last(), F.col("model").asc_nulls_last()
    )


def labeled_in_window(alerts: DataFrame, labels: DataFrame, since=None, until=None) -> DataFrame:
    return labeled_alerts(windowed_alerts(alerts.select(*ALERT_COLUMNS, "srcip", "dstip"), since, until), labels)
