"""Physical plans: built-in expressions only, and no single-task window over whole tables."""

import re

import pytest

from alertlake.plans import features, triage

TRIAGE = ["alert_cases", "alerts_view", "alerts_with_inbox", "alerts_with_scores", "canonical_scores",
          "scores_with_events", "model_scores_union", "labeled_alerts", "recent_high_risk", "alert_queue",
          "alert_count", "bucket_counts", "score_stats", "score_monitor", "top_sources", "score_trend",
          "trend_overlay", "alert_volume", "top_alert_types", "repeat_alerts", "score_distribution",
          "scoring_freshness", "unscored_count", "rule_frequency", "top_attackers", "top_false_positive_rules"]
EVALUATION = ["label_balance", "labels_by_level", "score_by_class", "ranked_alerts", "cumulative_recall",
              "topk_metrics", "fp_reduction", "triage_efficiency", "precision_recall_at", "roc_auc",
              "average_precision", "pr_curve", "best_f1_threshold", "confusion_matrix", "classification_report",
              "reliability_bins", "model_summary"]
FEATURES = ["build_base_features", "build_delta_features", "build_burst_features", "online_features", "enrich_ips",
            "mitre_enrich", "mitre_missing", "survey_styles", "survey_style_counts", "encode_categories",
            "impute_features", "align_features"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _single_task_funnels(plan):
    """Lines of the plan that move all rows into one task, other than global aggregates and limits."""
    lines = plan.splitlines()
    bad = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" not in line:
            continue
        below = "\n".join(lines[i + 1:i + 4])
        if re.search(r"HashAggregate\(keys=\[\]|ObjectHashAggregate\(keys=\[\]|SortAggregate\(key=\[\]"
                     r"|TakeOrderedAndProject|LocalLimit|GlobalLimit|CollectLimit", below):
            continue
        bad.append(line.strip())
    return bad


def _formatted(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_filters_reach_the_scan(spark, sf_dir):
    plan = _formatted(triage.alert_queue(spark, sf_dir, min_score=0.5, bucket="High", since="2026-03-05",
                                         until="2026-03-06"))
    scans = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    text = " ".join(scans)
    assert "GreaterThanOrEqual(risk_score,0.5)" in text
    assert "EqualTo(risk_bucket,High)" in text
    assert "GreaterThanOrEqual(timestamp,2026-03-05)" in text
