"""A saved anomaly model: an isolation forest with the score range of the rows it was fitted on.

Fitted once and stored, it gives an alert the same score in every later run and after every restart.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.models.isolation import NODE_SCHEMA, IsolationForestModel, fit_isolation_forest
from alertlake.sources.store import SnapshotTable
from alertlake.sources.tables import checkpoint_dir

# The nodes of all trees; what holds for the whole model stands in every row, so one commit saves it all.
SAVED_FOREST = f"{NODE_SCHEMA}, features array<string>, sample int, least double, greatest double"


@dataclass(frozen=True)
class AnomalyModel:
    forest: IsolationForestModel
    least: float
    greatest: float

    def score(self, features: DataFrame) -> DataFrame:
        """``features`` with ``risk_score``: the raw score over the range seen in fitting, cut to [0, 1]."""
        span = self.greatest - self.least
        scaled = (F.col("raw_score") - self.least) / span if span > 0 else F.lit(0.0)
        rows = self.forest.score(features).withColumn("risk_score", F.least(F.lit(1.0), F.greatest(F.lit(0.0), scaled)))
        return rows.drop("raw_score")


def forest_table(spark: SparkSession, store_dir: str, name: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{store_dir}/anomaly_models/{name}", SAVED_FOREST)


def saved_or_fitted(table: SnapshotTable, features: Callable[[], DataFrame], columns: Sequence[str], n_trees: int = 200,
                    sample: int = 256, seed: int = 42) -> AnomalyModel:
    """The model saved in ``table``; without one, a model fitted on ``features()`` is saved first."""
    if table.current_version() is None:
        checkpoint_dir(table.spark)
        rows = features()
        forest = fit_isolation_forest(rows, columns, n_trees, sample, seed)
        bounds = forest.score(rows).agg(F.min("raw_score").alias("least"), F.max("raw_score").alias("greatest")).first()
        whole = [F.array(*map(F.lit, columns)).alias("features"), F.lit(sample).alias("sample")]
        whole += [F.lit(bounds[c] or 0.0).alias(c) for c in ("least", "greatest")]
        table.commit(table.spark.createDataFrame(forest.nodes, NODE_SCHEMA).select("*", *whole).coalesce(1))
    nodes = table.read().toPandas()  # at most a few hundred nodes per tree
    if nodes.empty:
        return AnomalyModel(IsolationForestModel(nodes, columns, sample), 0.0, 0.0)
    first = nodes.iloc[0]
    return AnomalyModel(IsolationForestModel(nodes, list(first.features), int(first["sample"])), float(first.least), float(first.greatest))
