"""Saved tree ensembles: scores and explanations from models stored as a table of nodes.

A saved model is small and of fixed size, so every task holds all of its trees and walks them for a batch of rows at
once. Nothing is shuffled.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Trees are walked inside Python workers, which need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A task remembers the scores of at most about this many different rows.
KNOWN_ROWS = 500_000


@dataclass(frozen=True)
class SavedTrees:
    """All trees of one model. Nodes are numbered through; a leaf leads to itself."""

    features: tuple[str, ...]
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    probability: np.ndarray
    roots: np.ndarray

    @cached_property
    def cuts(self) -> list[np.ndarray]:
        """The thresholds of each feature in order. Rows between the same ones reach the same leaves."""
        inner = self.left != np.arange(len(self.left))
        return [np.unique(self.threshold[inner & (self.feature == i)]) for i in range(len(self.features))]

    def places(self, values: np.ndarray) -> list[bytes]:
        """Where each row lies between the thresholds."""
        found = [np.searchsorted(c, values[:, i], "left") for i, c in enumerate(self.cuts)]
        return [row.tobytes() for row in np.stack(found, axis=1).astype(np.int32)]

    def steps(self, values: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(nodes left, nodes reached), rows by trees, until every row stands on a leaf of every tree."""
        rows = np.arange(len(values))[:, None]
        node = np.broadcast_to(self.roots, (len(values), len(self.roots)))
        while (self.left[node] != node).any():
            low = values[rows, self.feature[node]] <= self.threshold[node]
            reached = np.where(low, self.left[node], self.right[node])
            yield node, reached
            node = reached

    def scores(self, values: np.ndarray) -> np.ndarray:
        """Mean probability of the leaves reached. Few paths are as long as the longest, so ended ones are left out."""
        leaf = np.tile(self.roots, len(values))
        path = np.arange(len(leaf))
        node, flat = leaf, values.ravel()
        while len(path):
            inner = self.left[node] != node
            leaf[path[~inner]] = node[~inner]
            path, node = path[inner], node[inner]
            value = flat[path // len(self.roots) * values.shape[1] + self.feature[node]]
            node = np.where(value <= self.threshold[node], self.left[node], self.right[node])
        return self.probability[leaf].reshape(len(values), -1).mean(axis=1)

    def contributions(self, values: np.ndarray) -> np.ndarray:
        """What each feature adds to each row's score: the changes of probability at its tests, over all trees."""
        width = len(self.features)
        total = np.zeros(len(values) * width)
        for node, reached in self.steps(values):
            cell = np.arange(len(values))[:, None] * width + self.feature[node]
            change = self.probability[reached] - self.probability[node]
            total += np.bincount(cell.ravel(), weights=change.ravel(), minlength=len(total))
        return total.reshape(-1, width) / len(self.roots)


def load_trees(trees: DataFrame, model: str) -> SavedTrees:
    """The model of this name from a table of nodes (model, tree, node, feature, threshold, left_node, right_node,
    probability). Node 0 is a root; leaves have -1 in ``left_node``. A repeated node counts once."""
    nodes = trees.where(F.col("model") == model).toPandas().drop_duplicates(["tree", "node"])
    if nodes.empty:
        raise ValueError(f"no saved model named {model!r}")
    return trees_from_nodes(nodes)


def trees_from_nodes(nodes: pd.DataFrame) -> SavedTrees:
    nodes = nodes.sort_values(["tree", "node"]).reset_index(drop=True)
    leaf = (nodes["left_node"] == -1).to_numpy()
    place = pd.MultiIndex.from_frame(nodes[["tree", "node"]])

    def child(side: str) -> np.ndarray:
        found = place.get_indexer(pd.MultiIndex.from_frame(nodes[["tree", side]]))
        if (found[~leaf] < 0).any():
            raise ValueError("a node of the saved model is missing")
        return np.where(leaf, np.arange(len(nodes)), found)

    names = sorted(set(nodes["feature"][~leaf])) or [""]
    number = {name: i for i, name in enumerate(names)}
    return SavedTrees(
        tuple(names), np.array([0 if end else number[f] for end, f in zip(leaf, nodes["feature"])]),
        nodes["threshold"].to_numpy(float), child("left_node"), child("right_node"),
        nodes["probability"].to_numpy(float), np.flatnonzero(nodes["node"] == 0),
    )


def _inputs(model: SavedTrees, inputs: Mapping[str, Column]) -> Column:
    """One array of doubles in the model's order; a feature without an input, and a null one, is 0."""
    return F.array(*[F.coalesce(inputs.get(f, F.lit(None)).cast("double"), F.lit(0.0)) for f in model.features])


def _matrix(model: SavedTrees, rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(model.features))


def tree_score(model: SavedTrees, inputs: Mapping[str, Column]) -> Column:
    """Mean probability of the leaves that a row reaches."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[bytes, float] = {}
        for rows in batches:
            values = _matrix(model, rows)
            places = model.places(values)
            if len(known) > KNOWN_ROWS:
                known.clear()
            new = {place: i for i, place in enumerate(places) if place not in known}
            for part in np.array_split(np.fromiter(new.values(), int), len(new) // 1000 + 1):
                known.update(zip((places[i] for i in part), model.scores(values[part]).tolist()))
            yield pa.array([known[place] for place in places], pa.float64())

    return score(_inputs(model, inputs))


def tree_contributions(model: SavedTrees, inputs: Mapping[str, Column]) -> Column:
    """An array with the contribution of each of ``model.features``."""

    @F.arrow_udf("array<double>")
    def explain(rows: pa.Array) -> pa.Array:
        found = model.contributions(_matrix(model, rows))
        return pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32()), pa.array(found.ravel()))

    return explain(_inputs(model, inputs))
