"""Training-table jobs: the supervised training set and its splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.models import preparation as prep
from alertlake.models import training as tr
from alertlake.operators.views import alerts_view, labeled_alerts
from alertlake.sources.tables import Tables, work_dir

CATEGORIES = ("agent_name", "decoder_name", "proto")


def _labeled(t: Tables) -> DataFrame:
    return labeled_alerts(alerts_view(t.alert_events), t.alert_labels)


def training_set(spark: SparkSession, tables_dir: str, drop_cols=()) -> DataFrame:
    """Stored features joined to triage labels, without id-like, time and leaky columns."""
    t = Tables(spark, tables_dir)
    return tr.training_rows(t.feature_rows, t.alert_labels, drop_cols=drop_cols)


def time_split(spark: SparkSession, tables_dir: str, frac: float = 0.8) -> DataFrame:
    """Earliest 80% of labelled alerts train, the rest test."""
    rows = _labeled(Tables(spark, tables_dir)).select("id", "timestamp", "is_important")
    return tr.time_split(rows, frac).select("id", "timestamp", "is_important", "split")


def stratified_split(spark: SparkSession, tables_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded class-preserving train/test split of labelled alerts."""
    rows = _labeled(Tables(spark, tables_dir)).select("id", "is_important")
    return tr.stratified_split(rows, test_size, seed).select("id", "is_important", "split")


def stratified_folds(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Seeded class-preserving cross-validation folds of labelled alerts."""
    rows = _labeled(Tables(spark, tables_dir)).select("id", "is_important")
    return tr.stratified_folds(rows, k, seed).select("id", "is_important", "fold")


def prepare_training_data(spark: SparkSession, tables_dir: str, store_dir: str | None = None, frac: float = 0.8) -> DataFrame:
    """Split the labelled alerts by time, learn fills and category codes from the earlier ones, save them, and apply
    them to all.

    Scoring jobs load the same values from ``store_dir`` (``models.preparation``). An alert stored more than once has as
    many rows.
    """
    store_dir = store_dir or work_dir(spark, "model_store")
    t = Tables(spark, tables_dir)
    details = t.alert_events.select(F.col("_id").alias("id"), "timestamp", *CATEGORIES)
    labeled = tr.training_rows(t.feature_rows, t.alert_labels)
    rows = tr.early_rows(labeled.join(details, "id"), frac).checkpoint()
    numbers = tr.feature_columns(labeled)
    table = prep.preparation_table(spark, store_dir)
    prep.save_preparation(table, prep.learn_preparation(rows.where("split = 'train'"), numbers, CATEGORIES))
    return prep.load_preparation(table).apply(rows, ["id", "split", "is_important"], {"proto": "proto_value_code"})
