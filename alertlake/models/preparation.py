"""Preparation of alerts for a model: fills for gaps and codes for categories, learnt once and saved with the model.

Only training rows are learnt from. Later rows are prepared with the saved values, so an alert gets the same input
whenever it is scored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.operators.features import category_vocabulary, encode_categories, median_fills
from alertlake.sources.store import SnapshotTable

# One row per input in order, with its fill, and one per category value with its code.
PREPARATION = "position int, feature string, fill_value double, fill_text string, value string, code int"


@dataclass(frozen=True)
class Preparation:
    """``medians`` by numeric column, ``frequent`` values by text column, and the codes (column, value, code)."""

    medians: dict[str, float]
    frequent: dict[str, str | None]
    codes: DataFrame

    def apply(self, rows: DataFrame, keep: Sequence[str] = ("id",), names: dict[str, str] | None = None) -> DataFrame:
        """The kept columns, the numeric inputs as doubles and a code per text column (``<column>_code``, or by ``names``).

        Gaps get the learnt fill. A value that training didn't have, or a gap without a fill, has code -1.
        """
        names = {c: f"{c}_code" for c in self.frequent} | (names or {})
        filled = rows.withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit(v)) for c, v in self.frequent.items()})
        coded = encode_categories(filled, self.codes, list(self.frequent), suffix=names)
        numbers = [F.coalesce(F.col(c).cast("double"), F.lit(v)).alias(c) for c, v in self.medians.items()]
        return coded.select(*keep, *numbers, *[names[c] for c in self.frequent])


def learn_preparation(train: DataFrame, numbers: Sequence[str], texts: Sequence[str]) -> Preparation:
    """Medians of the numeric columns (0 without values), most frequent values of the text columns (the first by code
    point among equally frequent ones) and codes by code-point order."""
    frequent = {}
    for c in texts:
        counts = train.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("value")).count()
        top = counts.orderBy(F.desc("count"), "value").first()
        frequent[c] = None if top is None else top["value"]
    return Preparation(median_fills(train, numbers), frequent, category_vocabulary(train, texts))


def save_preparation(table: SnapshotTable, learnt: Preparation) -> None:
    """Commit the preparation as the next version of ``table`` (of schema ``PREPARATION``), in one step."""
    inputs = [(i, c, learnt.medians.get(c), learnt.frequent.get(c), None, None) for i, c in enumerate([*learnt.medians, *learnt.frequent])]
    codes = learnt.codes.select(
        F.lit(None).cast("int").alias("position"), F.col("column").alias("feature"), F.lit(None).cast("double").alias("fill_value"),
        F.lit(None).cast("string").alias("fill_text"), "value", "code",
    )
    table.commit(table.spark.createDataFrame(inputs, PREPARATION).unionByName(codes))


def load_preparation(table: SnapshotTable) -> Preparation:
    saved = table.read()
    if saved is None:
        raise ValueError(f"no preparation saved under {table.root}")
    inputs = saved.where("position is not null").orderBy("position").collect()
    return Preparation(
        {r.feature: r.fill_value for r in inputs if r.fill_value is not None},
        {r.feature: r.fill_text for r in inputs if r.fill_value is None},
        saved.where("position is null").select(F.col("feature").alias("column"), "value", "code"),
    )


def preparation_table(spark: SparkSession, store_dir: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{store_dir}/preparation", PREPARATION)
