"""Forests grown on counts of rows, and scores of rows that a task has seen before."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from alertlake.models.saved_trees import tree_score, trees_from_nodes


def test_rows_seen_before_get_the_score_of_a_plain_walk(spark):
    nodes = pd.DataFrame([(0, 0, "a", 1.0, 1, 2, 0.5), (0, 1, "", 0.0, -1, -1, 0.1), (0, 2, "b", 0.5, 3, 4, 0.6), (0, 3, "", 0.0, -1, -1, 0.3),
                          (0, 4, "", 0.0, -1, -1, 0.9)], columns=["tree", "node", "feature", "threshold", "left_node", "right_node", "probability"])
    rows = spark.createDataFrame([(1.0, 9.0, 0.1), (1.5, 0.5, 0.3), (1.5, 0.6, 0.9), (float("nan"), 0.0, 0.3), (None, None, 0.1)] * 40, "a double, b double, p double")
    scored = rows.coalesce(1).select("p", tree_score(trees_from_nodes(nodes), {"a": F.col("a"), "b": F.col("b")}).alias("s"))
    assert scored.count() == 200 and scored.where("s <> p").count() == 0


def test_scores_equal_a_walk_of_all_steps():
    rng = np.random.default_rng(5)
    nodes = []
    for tree in range(6):  # chains of different length
        depth = 3 * tree
        for k in range(depth):
            nodes += [(tree, 2 * k, "ab"[k % 2], rng.random(), 2 * k + 1, 2 * k + 2, 0.5), (tree, 2 * k + 1, "", 0.0, -1, -1, rng.random())]
        nodes.append((tree, 2 * depth, "", 0.0, -1, -1, rng.random()))
    trees = trees_from_nodes(pd.DataFrame(nodes, columns=["tree", "node", "feature", "threshold", "left_node", "right_node", "probability"]))
    values = rng.random((50, 2))
    *_, (_, leaves) = trees.steps(values)
    assert (trees.scores(values) == trees.probability[leaves].mean(axis=1)).all()
