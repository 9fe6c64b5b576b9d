"""Mix sources of documents to target weights, with no source used more often than allowed.

The mix's size is shared among sources by weight. A source that would be used for more than the allowed number of
epochs is clamped there, and what it leaves is shared among the others by weight until every share is feasible. Then
each document is taken whole as often as its source allows, and a seeded order of the source's documents says which
of them fill the remaining fraction; only the one at the cut is taken in part.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertlake.llm.storage import stored
from alertlake.llm.text import SPACE, column, text_hash
from alertlake.operators.ranking import rank_rows

# A source as two columns that are never null, so that documents without a source form one of their own.
SOURCE = ["source_name", "no_source"]


def weights_in_turn(weights: Sequence[float]) -> Callable[[DataFrame], DataFrame]:
    """Weigh sources in code point order, null last, with the given weights in turn, repeating."""

    def weigh(sources: DataFrame) -> DataFrame:
        order = [F.col("no_source").asc(), F.col("source_name").asc()]
        ranked = rank_rows(sources.withColumn("all", F.lit(0)), ["all"], order, "place")
        turn = (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int")
        return ranked.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn)).drop("all", "place")

    return weigh


def mix(
    docs: DataFrame, weigh: Callable[[DataFrame], DataFrame], share: float = 1.5, max_epochs: float = 2.0, seed: int = 0,
    doc_id: str = "doc_id", text: str = "text", source: str = "source", carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Every document with the number of its words that the mix takes.

    ``weigh`` adds a column ``weight`` to a table of sources (``SOURCE`` and ``source_size``, in words). The mix holds
    ``share`` times the words of all documents. Result: ``document`` (the carried columns), size, source_size, target
    (both of its source), taken (words, repeats counted) and copies (how often to repeat the whole document). A null
    text has no words. Equal input gives an equal result; rows repeated in full may swap places.
    """
    rows = docs.select(
        F.struct(*[column(c) for c in carry]).alias("document"),
        F.coalesce(column(source).cast("string"), F.lit("")).alias("source_name"), column(source).isNull().alias("no_source"),
        F.coalesce(F.regexp_count(column(text).cast("string"), F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long").alias("size"),
        column(doc_id).alias("order_id"), text_hash(text).alias("order_hash"),
    ).withColumn("place", F.xxhash64(F.lit(seed), "order_id", "order_hash"))
    # Each source's seeded order is cut into parts, about as many as a part has rows, so that no window holds a source.
    parts = max(1, math.isqrt(docs.count()))
    rows = rows.withColumn("part", F.pmod("place", F.lit(parts)))
    sizes = stored(rows.groupBy(*SOURCE, "part").agg(F.sum("size").alias("part_size")), "mixing")
    sources = stored(weigh(sizes.groupBy(*SOURCE).agg(F.sum("part_size").alias("source_size"))), "mixing")
    earlier = Window.partitionBy(*SOURCE).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    plan = sizes.withColumn("before_part", F.coalesce(F.sum("part_size").over(earlier), F.lit(0))).join(
        with_targets(sources, share, max_epochs), SOURCE
    ).drop("part_size", "weight")

    within = Window.partitionBy(*SOURCE, "part").orderBy("place", "order_id", "order_hash").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0))).join(plan, [*SOURCE, "part"])
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    fraction = F.round(F.col("target") - whole * F.col("source_size")) - F.col("before_part") - F.col("before")
    extra = F.greatest(F.lit(0), F.least(F.col("size"), fraction)).cast("long")
    once_more = (extra > 0) & (2 * extra >= F.col("size"))
    return placed.select(
        "document", "size", "source_size", "target", (whole * F.col("size") + extra).cast("long").alias("taken"),
        (whole + once_more.cast("int")).cast("int").alias("copies"),
    )


def mixed_documents(docs: DataFrame, weigh: Callable[[DataFrame], DataFrame], **options) -> DataFrame:
    """The mix itself: whole documents with all their columns, each as often as it is taken."""
    mixed = mix(docs, weigh, carry=docs.columns, **options)
    return mixed.select("document", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("document.*")


def with_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add ``target``: the source's words in the mix, by weight and at most ``max_epochs`` times its size."""
    cap, demand = F.col("source_size") * max_epochs, F.col("weight")
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    level = 0.0  # words for each unit of weight; it rises until no further source is clamped
    while True:
        full = cap < demand * level
        clamped, free = sources.agg(
            F.sum(F.when(full, cap).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(demand))
        ).first()
        if not free:
            return sources.withColumn("target", F.when(demand > 0, cap).otherwise(0.0))
        risen = (total - clamped) / free
        if risen <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(cap, demand * level))
        level = risen
