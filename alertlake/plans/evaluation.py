"""Model-quality jobs: label balance, top-k triage quality, threshold metrics and curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.operators import evaluation as ev
from alertlake.operators.views import alerts_view
from alertlake.sources.tables import Tables


def _windowed(t: Tables, since, until) -> DataFrame:
    return ev.windowed_alerts(alerts_view(t.alert_events), since, until)


def _labeled(t: Tables, since, until) -> DataFrame:
    return ev.labeled_in_window(alerts_view(t.alert_events), t.alert_labels, since, until)


def _method_rows(t: Tables, since, until) -> DataFrame:
    eligible = ev.eligible_scores(t.alert_scores, t.alert_labels, _windowed(t, since, until), ("rf", "brf"))
    return ev.method_rows(_labeled(t, since, until), eligible)


def label_balance(spark: SparkSession, tables_dir: str, since=None, until=None) -> DataFrame:
    """Class balance of labelled alerts in the window."""
    return ev.label_balance(_labeled(Tables(spark, tables_dir), since, until))


def labels_by_level(spark: SparkSession, tables_dir: str, since=None, until=None) -> DataFrame:
    """Important and unimportant labelled alerts per rule level."""
    return ev.labels_by_level(_labeled(Tables(spark, tables_dir), since, until))


def score_by_class(spark: SparkSession, tables_dir: str, since=None, until=None) -> DataFrame:
    """Mean stored score of important and unimportant alerts for rf and brf."""
    t = Tables(spark, tables_dir)
    return ev.score_by_class(ev.eligible_scores(t.alert_scores, t.alert_labels, _windowed(t, since, until),
                                                ("rf", "brf")))


def ranked_alerts(spark: SparkSession, tables_dir: str, since=None, until=None) -> DataFrame:
    """Labelled alerts in a total order per method, for top-k evaluation."""
    return ev.ranked_alerts(_method_rows(Tables(spark, tables_dir), since, until))


def cumulative_recall(spark: SparkSession, tables_dir: str, max_k: float = 0.20, step: float = 0.01, since=None,
                      until=None) -> DataFrame:
    """Recall within the top fraction k of each ranking, k on a grid."""
    return ev.cumulative_recall(_method_rows(Tables(spark, tables_dir), since, until), max_k, step)


def topk_metrics(spark: SparkSession, tables_dir: str, k: float = 0.10, since=None, until=None) -> DataFrame:
    """Hits, recall, precision and lift within each method's top k."""
    return ev.topk_metrics(_method_rows(Tables(spark, tables_dir), since, until), k)


def fp_reduction(spark: SparkSession, tables_dir: str, k: float = 0.10, since=None, until=None) -> DataFrame:
    """False positives in each model's top k against the rule-level baseline."""
    return ev.fp_reduction(topk_metrics(spark, tables_dir, k, since, until))


def triage_efficiency(spark: SparkSession, tables_dir: str, k: float = 0.15, since=None, until=None) -> DataFrame:
    """Each model's top-15% recall compared with the baseline's."""
    return ev.triage_efficiency(topk_metrics(spark, tables_dir, k, since, until))


def precision_recall_at(spark: SparkSession, tables_dir: str, thr: float = 0.32, model: str = "rf", since=None,
                        until=None) -> DataFrame:
    """Precision, recall and F1 of one model's stored scores at a fixed threshold."""
    t = Tables(spark, tables_dir)
    windowed = _windowed(t, since, until)
    eligible = ev.eligible_scores(t.alert_scores, t.alert_labels, windowed, (model,))
    return ev.precision_recall_at(eligible, windowed, thr)


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area under the ROC curve of each model's stored scores."""
    t = Tables(spark, tables_dir)
    return ev.roc_auc(t.alert_scores, t.alert_labels)


def average_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step-sum average precision of each model's stored scores."""
    t = Tables(spark, tables_dir)
    return ev.average_precision(t.alert_scores, t.alert_labels)


def pr_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and F1 at every distinct stored score."""
    t = Tables(spark, tables_dir)
    return ev.pr_curve(t.alert_scores, t.alert_labels)


def best_f1_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model's best-F1 threshold and the threshold training would have stored."""
    return ev.best_f1_threshold(pr_curve(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str, thr: float = 0.5) -> DataFrame:
    """Confusion matrix of each model's stored scores at a threshold."""
    t = Tables(spark, tables_dir)
    return ev.confusion_matrix(ev.labelled_scores(t.alert_scores, t.alert_labels), thr, ev.all_models(t.alert_scores))


def classification_report(spark: SparkSession, tables_dir: str, thr: float = 0.5) -> DataFrame:
    """Per-class and averaged precision, recall and F1 at a threshold."""
    t = Tables(spark, tables_dir)
    return ev.classification_report(ev.labelled_scores(t.alert_scores, t.alert_labels), thr, ev.all_models(t.alert_scores))


def reliability_bins(spark: SparkSession, tables_dir: str, n_bins: int = 10) -> DataFrame:
    """Mean predicted probability against observed hit rate per score bin."""
    t = Tables(spark, tables_dir)
    return ev.reliability_bins(ev.labelled_scores(t.alert_scores, t.alert_labels), n_bins)


def model_summary(spark: SparkSession, tables_dir: str, full: bool = False) -> DataFrame:
    """Stored training-run metrics, newest first."""
    return ev.model_summary(Tables(spark, tables_dir).model_metrics, full)


TOPK_REPORT_COLUMNS = ["method", "total", "important", "topk_count", "topk_important", "recall", "precision", "lift"]
TOPK_REPORT_SCHEMA = ("method string, total bigint, important bigint, topk_count bigint, topk_important bigint, "
                      "recall double, precision double, lift double")


def export_topk_csv(spark: SparkSession, tables_dir: str, k: float = 0.10, since=None, until=None,
                    out_dir: str | None = None) -> DataFrame:
    """Write the baseline/rf/brf top-k comparison as CSV with a header; return the written report.

    ``out_dir`` defaults to a new folder under the session's checkpoint folder.
    """
    from alertlake.sources.sinks import write_report_csv

    report = ev._ordered_methods(topk_metrics(spark, tables_dir, k, since, until)).select(*TOPK_REPORT_COLUMNS)
    path = write_report_csv(report, out_dir or _job_dir(spark, "topk_report"))
    written = spark.read.schema(TOPK_REPORT_SCHEMA).option("header", True).csv(path)
    return ev._ordered_methods(written)


def _job_dir(spark: SparkSession, name: str) -> str:
    from alertlake.sources.tables import work_dir

    return work_dir(spark, name)
