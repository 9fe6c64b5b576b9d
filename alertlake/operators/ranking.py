"""Distributed global ranking and running sums.

A window without ``partitionBy`` (or one partitioned only by a handful of
methods or models) puts every row of a group into one task. These helpers
keep the work spread over the cluster:

``rank_rows``
    1-based position of every row within its group under a total order. The
    rows are range-partitioned and sorted by (group, order), written to the
    checkpoint folder so that recomputation cannot move rows between
    partitions, and each row's position is its offset inside its partition plus
    the row counts of the group in all earlier partitions. Ties of the sort
    key are split across partitions like any other rows, so a key holding a
    third of the data does not land in one task.

``running_sums``
    Cumulative sums over rows that are unique per (group, order key), such as
    per-score aggregates. Rows are cut into blocks at approximate quantiles of
    the order key (a bounded list collected once); totals of earlier blocks
    are added to a running sum inside each block. Everything stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alertlake.sources.tables import checkpoint_dir

# Per-partition counts are collected to the driver; their number is bounded by
# partitions x groups. Beyond this many rows the offsets are joined as a table.
MAX_COLLECTED_OFFSETS = 200_000

# Target rows per block for running sums, and the most blocks ever used.
ROWS_PER_BLOCK = 2_000_000
MAX_BLOCKS = 2_000


def rank_rows(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col``: the 1-based position of each row in its group under ``order``.

    ``order`` must make a total order up to rows that are fully identical.
    Group columns must not be null.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    group_cols = list(group_cols)
    ordered = df.orderBy(*[F.col(c).asc() for c in group_cols], *order)
    stored = ordered.checkpoint(eager=True)
    indexed = stored.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_idx", F.monotonically_increasing_id()
    )
    parts = indexed.groupBy("_pid", *group_cols).agg(
        F.min("_idx").alias("_first"), F.count(F.lit(1)).alias("_cnt")
    )
    rows = parts.limit(MAX_COLLECTED_OFFSETS + 1).collect()
    if len(rows) <= MAX_COLLECTED_OFFSETS:
        offsets = _offsets_table(spark, rows, group_cols, parts.schema)
        offsets = F.broadcast(offsets)
    else:
        w = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
        offsets = parts.withColumn("_before", F.coalesce(F.sum("_cnt").over(w), F.lit(0))).drop("_cnt")
    ranked = indexed.join(offsets, ["_pid", *group_cols], "inner")
    return ranked.withColumn(
        rank_col, (F.col("_before") + F.col("_idx") - F.col("_first") + 1).cast("bigint")
    ).drop("_pid", "_idx", "_first", "_before")


def _offsets_table(spark, rows, group_cols, parts_schema) -> DataFrame:
    rows = sorted(rows, key=lambda r: (tuple(str(r[c]) for c in group_cols), r["_pid"]))
    out = []
    seen: dict[tuple, int] = {}
    for r in rows:
        key = tuple(r[c] for c in group_cols)
        before = seen.get(key, 0)
        out.append((r["_pid"], *key, r["_first"], before))
        seen[key] = before + r["_cnt"]
    fields = [T.StructField("_pid", T.IntegerType())]
    fields += [parts_schema[c] for c in group_cols]
    fields += [T.StructField("_first", T.LongType()), T.StructField("_before", T.LongType())]
    return spark.createDataFrame(out, T.StructType(fields))


def running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    key: str,
    value_cols: Sequence[str],
    descending: bool = True,
    prefix: str = "cum_",
) -> DataFrame:
    """Inclusive cumulative sums of ``value_cols`` per group, ordered by ``key``.

    ``df`` must hold at most one row per (group, key), as after a groupBy.
    """
    group_cols = list(group_cols)
    # The input is read for its size, its quantiles, block totals and the sums:
    # write it once rather than recompute its upstream aggregate four times.
    checkpoint_dir(df.sparkSession)
    df = df.checkpoint(eager=True)
    n = df.count()
    blocks = max(1, min(MAX_BLOCKS, -(-n // ROWS_PER_BLOCK)))
    if blocks > 1:
        probs = [i / blocks for i in range(1, blocks)]
        cuts = sorted(set(df.approxQuantile(key, probs, 1.0 / (4 * blocks))))
        splits = [float("-inf"), *cuts, float("inf")]
        blocked = Bucketizer(splits=splits, inputCol=key, outputCol="_block", handleInvalid="keep").transform(df)
    else:
        blocked = df.withColumn("_block", F.lit(0.0))
    block_order = F.col("_block").desc() if descending else F.col("_block").asc()
    key_order = F.col(key).desc() if descending else F.col(key).asc()

    totals = blocked.groupBy(*group_cols, "_block").agg(*[F.sum(v).alias(f"_tot_{v}") for v in value_cols])
    wb = Window.partitionBy(*group_cols).orderBy(block_order).rowsBetween(Window.unboundedPreceding, -1)
    # One row per (group, block): at most MAX_BLOCKS per group.
    offsets = totals.select(
        *group_cols, "_block",
        *[F.coalesce(F.sum(f"_tot_{v}").over(wb), F.lit(0)).alias(f"_off_{v}") for v in value_cols],
    )
    small = offsets.limit(MAX_COLLECTED_OFFSETS + 1).collect()
    if len(small) <= MAX_COLLECTED_OFFSETS:
        offsets = F.broadcast(df.sparkSession.createDataFrame(small, offsets.schema))
    wr = Window.partitionBy(*group_cols, "_block").orderBy(key_order).rowsBetween(Window.unboundedPreceding, 0)
    inner = blocked.select(
        "*", *[F.sum(v).over(wr).alias(f"_in_{v}") for v in value_cols]
    )
    joined = inner.join(offsets, [*group_cols, "_block"], "inner")
    return joined.select(
        *df.columns,
        *[(F.col(f"_off_{v}") + F.col(f"_in_{v}")).alias(f"{prefix}{v}") for v in value_cols],
    )


# Up to this many rows a top-k is left to Spark's TakeOrderedAndProject, which
# keeps k rows per task and merges them in one task.
SMALL_TOP_K = 10_000


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order`` (a total order), without funnelling tasks x k rows into one task.

    Small k uses ``orderBy().limit()``. For large k the rows are counted: when
    all fit they are returned as they are; otherwise the distributed rank
    selects them.
    """
    if k <= SMALL_TOP_K:
        return df.orderBy(*order).limit(k)
    if df.count() <= k:
        return df
    ranked = rank_rows(df.withColumn("_all", F.lit(0)), ["_all"], order, "_top_rank")
    return ranked.where(F.col("_top_rank") <= k).drop("_all", "_top_rank")
