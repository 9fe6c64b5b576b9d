"""Isolation forest anomaly scores (Liu, Ting and Zhou, 2008), distributed.

MLlib has no isolation forest, so the work is split the Spark way:

1. Sampling: a hash-selected pool of at most ``trees * sample * 2`` rows, from
   which each tree keeps the ``sample`` rows of smallest hash. The pool size
   does not grow with the table.
2. Growing: ``groupBy(tree).applyInPandas`` grows each tree on its sample in
   NumPy (random feature, random split between the sample's minimum and
   maximum, depth limit ceil(log2(sample))). A tree has at most 2**(depth+1) - 1
   nodes, so the whole forest is a bounded node table.
3. Scoring: the node table is broadcast and ``mapInPandas`` walks every row
   batch down all trees with vectorised NumPy steps. The raw score is
   2 ** (-E[h] / c(sample)), higher for rows that isolate sooner.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The tree builder and scorer run inside Python workers; pickling this module's
# functions by value lets executors run them without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NODE_SCHEMA = "tree int, node int, feature int, threshold double, left int, right int, size int"


def avg_path(n):
    """c(n): average path length of an unsuccessful search in a binary search tree of n nodes."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + np.euler_gamma) - 2.0 * (n[big] - 1.0) / n[big]
    out[n == 2] = 1.0
    return out


def _grow(pdf: pd.DataFrame, columns: Sequence[str], max_depth: int, seed: int) -> pd.DataFrame:
    tree = int(pdf["tree"].iloc[0])
    x = pdf[list(columns)].to_numpy(dtype=float)
    rng = np.random.default_rng([seed, tree])
    rows = []

    def build(idx, depth):
        node = len(rows)
        rows.append(None)
        sub = x[idx]
        if depth >= max_depth or len(idx) <= 1:
            rows[node] = (tree, node, -1, 0.0, -1, -1, len(idx))
            return node
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if usable.size == 0:
            rows[node] = (tree, node, -1, 0.0, -1, -1, len(idx))
            return node
        f = int(rng.choice(usable))
        t = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] < t
        left = build(idx[go_left], depth + 1)
        right = build(idx[~go_left], depth + 1)
        rows[node] = (tree, node, f, t, left, right, len(idx))
        return node

    build(np.arange(len(x)), 0)
    return pd.DataFrame(rows, columns=["tree", "node", "feature", "threshold", "left", "right", "size"])


def grow_forest(features: DataFrame, columns: Sequence[str], n_trees: int = 200, sample: int = 256,
                seed: int = 42, key: str = "id") -> DataFrame:
    """The node table of an isolation forest grown on hash-sampled rows."""
    n = features.count()
    pool_target = n_trees * sample * 2
    row_hash = F.xxhash64(F.lit(seed), F.col(key), *[F.col(c) for c in columns])
    pool = features.select(key, *columns, row_hash.alias("_h"))
    if n > pool_target:
        pool = pool.where(F.abs(F.col("_h")) / 2.0**63 < pool_target / n)
    # Each tree draws its sample from the pool by its own hash order.
    per_tree = min(1.0, 2.0 * sample / max(1, min(n, pool_target)))
    trees = pool.select("*", F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))).alias("tree"))
    trees = trees.withColumn("_th", F.xxhash64(F.lit(seed), F.col("tree"), F.col("_h")))
    if per_tree < 1.0:
        trees = trees.where((F.abs(F.col("_th")) % 1_000_000) < int(1_000_000 * per_tree))
    w = Window.partitionBy("tree").orderBy("_th", key)
    picked = trees.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= sample)
    max_depth = int(math.ceil(math.log2(max(2, sample))))
    cols = list(columns)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        return _grow(pdf, cols, max_depth, seed)

    return picked.select("tree", *cols).groupBy("tree").applyInPandas(grow, NODE_SCHEMA)


class IsolationForestModel:
    """A grown forest as NumPy node arrays (trees x nodes), small enough to broadcast."""

    def __init__(self, table: pd.DataFrame, columns: Sequence[str], sample: int):
        self.nodes = table
        self.columns = list(columns)
        self.sample = sample
        n_trees = int(table["tree"].max()) + 1 if len(table) else 0
        width = int(table["node"].max()) + 1 if len(table) else 1
        self.arrays = {}
        for name in ("feature", "threshold", "left", "right", "size"):
            a = np.full((n_trees, width), -1 if name != "threshold" else 0.0,
                        dtype=float if name == "threshold" else np.int64)
            a[table["tree"].to_numpy(), table["node"].to_numpy()] = table[name].to_numpy()
            self.arrays[name] = a

    def score(self, features: DataFrame, out: str = "raw_score") -> DataFrame:
        """Raw anomaly score 2 ** (-E[h] / c(sample)) of every row (Arrow batches, no shuffle)."""
        forest = features.sparkSession.sparkContext.broadcast(self.arrays)
        norm = float(avg_path([self.sample])[0])
        cols = self.columns

        def score(batches):
            f = forest.value
            n_trees = f["feature"].shape[0]
            for pdf in batches:
                x = pdf[cols].to_numpy(dtype=float)
                total = np.zeros(len(x))
                rows = np.arange(len(x))
                for t in range(n_trees):
                    node = np.zeros(len(x), dtype=np.int64)
                    depth = np.zeros(len(x))
                    while True:
                        feat = f["feature"][t, node]
                        inner = feat >= 0
                        if not inner.any():
                            break
                        val = x[rows, np.where(inner, feat, 0)]
                        nxt = np.where(val < f["threshold"][t, node], f["left"][t, node], f["right"][t, node])
                        node = np.where(inner, nxt, node)
                        depth += inner
                    total += depth + avg_path(f["size"][t, node])
                pdf[out] = np.power(2.0, -(total / max(1, n_trees)) / norm)
                yield pdf

        schema = T.StructType([*features.schema.fields, T.StructField(out, T.DoubleType())])
        return features.mapInPandas(score, schema)


def fit_isolation_forest(features: DataFrame, columns: Sequence[str], n_trees: int = 200, sample: int = 256,
                         seed: int = 42, key: str = "id") -> IsolationForestModel:
    """Grow the forest on the cluster and keep its node table (at most trees x 511 rows)."""
    table = grow_forest(features, columns, n_trees, sample, seed, key).toPandas()
    return IsolationForestModel(table, columns, sample)
