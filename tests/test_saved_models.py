"""Jobs that score with saved models, against a plain walk through the trees, and attack progressions."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from alertlake.operators.features import online_features
from alertlake.operators.progressions import attack_progressions
from alertlake.operators.views import alerts_view
from alertlake.plans import triage
from tests.oracle import assert_matches


@pytest.fixture(params=["sf0.001", "odd"])
def tables_dir(request, data_root, odd_dir):
    return odd_dir if request.param == "odd" else os.path.join(data_root, request.param)


def walked(t, model, rows, fills=None):
    """Greatest score of each id, from one step at a time through each tree."""
    nodes = {(n.tree, n.node): n for n in t.model_trees.where(F.col("model") == model).collect()}
    roots = [n for n in nodes.values() if n.node == 0]
    best = defaultdict(float)
    for row in rows:
        total = 0.0
        for n in roots:
            while n.left_node != -1:
                value = row[n.feature]
                value = (fills or {}).get(n.feature, 0) if value is None else value
                n = nodes[n.tree, n.left_node if value <= n.threshold else n.right_node]
            total += n.probability
        if row["id"] is not None:
            best[row["id"]] = max(best[row["id"]], total / len(roots))
    return dict(best)


def test_progressions_match_sql(spark, tables_dir):
    assert_matches(triage.attack_progressions(spark, tables_dir), tables_dir, "attack_progressions")


def test_progressions_end_after_a_long_pause(spark):
    rows = [("a", "2026-03-01T00:00:00", "X", 3), ("a", "2026-03-01 00:10", "y", None), ("a", "2026-03-01T00:20:01", "x", 9),
            ("b", "2026-03-01T00:00:00", "x", 1), ("b", "2026-03-01T00:30:00", "y", 1), ("a", "never", "y", 1)]
    events = spark.createDataFrame(rows, "srcip string, timestamp string, rule_description string, rule_level int")
    lookup = spark.createDataFrame([("x", "Discovery"), ("y", "Access"), ("z", None)], "desc_key string, tactic string")
    found = attack_progressions(events, lookup, gap_seconds=600).collect()
    assert [tuple(r) for r in found] == [("a", "2026-03-01 00:00:00", "2026-03-01 00:10:00", 2, ["Discovery", "Access"], 3)]
