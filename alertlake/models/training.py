"""Training tables and splits: the supervised training set, time split, stratified split and folds.

Splits are pseudo-random only through a hash of (seed, id), so they are the
same on every run and every cluster size, and they never collect rows: each
row's position comes from the distributed ranking in ``operators.ranking``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlake.operators.ranking import rank_rows

# Features that leak the label or the scorer's own rules; never trained on.
LEAKY_FEATURES = ["is_nmap", "src_private", "dst_private"]
TIME_COLUMNS = ["timestamp", "ts", "event_time", "time"]


def training_rows(features: DataFrame, labels: DataFrame, keep_leaky: bool = False,
                  drop_cols: Sequence[str] = ()) -> DataFrame:
    """Feature rows joined to their labels (a repeated feature id gives repeated rows)."""
    lab = labels.select(F.col("id").cast("string").alias("id"), "is_important")
    drop = set(drop_cols) | (set() if keep_leaky else set(LEAKY_FEATURES))
    cols = [c for c in features.columns if c != "id" and c not in drop and c != "is_important"]
    return features.join(lab, "id", "inner").select("id", *cols, "is_important")


def feature_columns(df: DataFrame) -> list[str]:
    """Model inputs of a training table: everything but id, label and time columns."""
    return [c for c in df.columns if c not in {"id", "is_important", "split", "fold", *TIME_COLUMNS}]


def _hash_order(seed: int):
    return [F.xxhash64(F.lit(seed), F.col("id")).asc(), F.col("id").asc()]


def time_split(labeled: DataFrame, frac: float = 0.8, ts_col: str = "timestamp") -> DataFrame:
    """Earliest floor(n * frac) rows (timestamp ascending, nulls last, then id) are train."""
    ranked = rank_rows(labeled.withColumn("_all", F.lit(0)), ["_all"],
                       [F.col(ts_col).asc_nulls_last(), F.col("id").asc_nulls_last()], "_pos")
    n_train = math.floor(ranked.count() * frac)  # counted as stored, so the input is computed only once
    return ranked.withColumn("split", F.when(F.col("_pos") <= n_train, "train").otherwise("test")).drop(
        "_all", "_pos"
    )


def early_rows(rows: DataFrame, frac: float = 0.8) -> DataFrame:
    """``rows`` with ``split``: the first floor(n * frac) by timestamp (nulls last) and id are train, and with them all
    rows equal in both to the last of these; the others are test. So rows of one alert are never parted."""
    ranked = rank_rows(rows.withColumn("_all", F.lit(0)), ["_all"],
                       [F.col("timestamp").asc_nulls_last(), F.col("id").asc_nulls_last()], "_pos")
    last = ranked.where(F.col("_pos") == math.floor(ranked.count() * frac)).select("timestamp", "id").first()
    if last is None:
        train = F.lit(False)
    else:
        same = F.col("timestamp").eqNullSafe(F.lit(last.timestamp)) & (F.col("id") <= last.id)
        before = F.col("timestamp").isNotNull() if last.timestamp is None else F.coalesce(F.col("timestamp") < last.timestamp, F.lit(False))
        train = same | before
    return ranked.withColumn("split", F.when(train, "train").otherwise("test")).drop("_all", "_pos")


def _class_test_counts(labeled: DataFrame, test_size: float, label: str) -> dict:
    counts = {r[label]: r["n"] for r in labeled.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    target = math.ceil(n * test_size)
    base = {c: math.floor(k * test_size) for c, k in counts.items()}
    rest = target - sum(base.values())
    by_fraction = sorted(counts, key=lambda c: (-(counts[c] * test_size - base[c]), str(c)))
    for c in by_fraction[:max(0, rest)]:
        base[c] += 1
    return base


def stratified_split(labeled: DataFrame, test_size: float = 0.2, seed: int = 42,
                     label: str = "is_important") -> DataFrame:
    """Class-preserving pseudo-random split; the test count is ceil(n * test_size)."""
    per_class = _class_test_counts(labeled, test_size, label)  # one number per class value
    ranked = rank_rows(labeled, [label], _hash_order(seed), "_pos")
    limit = F.lit(0)
    for c, k in per_class.items():
        limit = F.when(F.col(label) == c, F.lit(k)).otherwise(limit)
    return ranked.withColumn("split", F.when(F.col("_pos") <= limit, "test").otherwise("train")).drop("_pos")


def stratified_folds(labeled: DataFrame, k: int = 5, seed: int = 42, label: str = "is_important") -> DataFrame:
    """Shuffled class-preserving folds: within a class, fold sizes differ by at most one."""
    ranked = rank_rows(labeled, [label], _hash_order(seed), "_pos")
    return ranked.withColumn("fold", ((F.col("_pos") - 1) % k).cast("int")).drop("_pos")


def bounded_rows(rows: DataFrame, most: int, seed: int = 42, key: str = "id") -> DataFrame:
    """All rows if there are at most ``most``, else a sample of about that many, chosen by the hash of ``key``.

    Forests grow with the rows they are fitted on and are sent to every task, so fitting needs a bound; scoring and
    evaluation always use all rows.
    """
    total = rows.count()
    if total <= most:
        return rows
    share = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 40)) / float(1 << 40)
    return rows.where(share < most / total)
