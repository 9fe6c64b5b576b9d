"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlake.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): root is the smallest node that can be reached.

    Each round gives a node the smallest root among its neighbours and then that root's own root, so long chains
    shrink by halves. Every round is written to shared storage. Nodes without a link have no row.
    """
    both = links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(links.select("b", "a"))
    both = stored(both.distinct(), "components")
    roots = stored(both.groupBy("node").agg(F.least("node", F.min("other")).alias("root")), "components")
    total = _total(roots)
    while total is not None:
        near = both.join(roots.select(F.col("node").alias("other"), "root"), "other").groupBy("node").agg(F.min("root").alias("near"))
        hooked = roots.join(near, "node").select("node", F.least("root", "near").alias("root"))
        own = roots.select(F.col("node").alias("root"), F.col("root").alias("next"))
        roots = stored(hooked.join(own, "root").select("node", F.least("root", "next").alias("root")), "components")
        before, total = total, _total(roots)
        if total == before:  # roots only ever fall, so an equal sum means that none changed
            break
    return roots


def _total(roots: DataFrame):
    return roots.agg(F.sum(F.col("root").cast("decimal(38,0)"))).first()[0]
