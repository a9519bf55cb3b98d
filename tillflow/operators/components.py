"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.session import cut_lineage


def _with_smallest(pairs: DataFrame) -> DataFrame:
    """``pairs`` (node, other) with the smallest ``other`` of each node as ``low``."""
    return pairs.join(pairs.groupBy("node").agg(F.min("other").alias("low")), "node")


def components(links: DataFrame) -> DataFrame:
    """``links`` has two columns ``a`` and ``b`` of one type that can be ordered; returns (node, root).

    ``root`` is the smallest node that can be reached.  Nodes without a link are not
    returned.  NULL ends are ignored.

    Links are rewired towards smaller nodes, in turn from the larger and from the smaller
    neighbours of each node, until every node hangs directly from its root.  A round needs
    sums and joins by node only, so a node with very many links is split like any skewed
    join key, and the number of rounds grows with the logarithm of the longest chain.
    """
    links = cut_lineage(
        links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct()
    )
    while True:
        both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        low = F.least("low", "node")
        large = _with_smallest(both).where("other > node").select(F.col("other").alias("node"), low.alias("other")).distinct()
        near = _with_smallest(large)
        small = near.select("node", F.col("low").alias("other")).union(
            near.where("other != low").select(F.col("other").alias("node"), F.col("low").alias("other"))
        )
        rewired = cut_lineage(small.distinct())
        # Stars, each from its smallest node: no node hangs from two, and no root hangs itself.
        several = rewired.groupBy("node").count().where("count > 1").select("node")
        hanging = rewired.select(F.col("other").alias("node")).join(rewired.select("node"), "node", "left_semi")
        if several.union(hanging).isEmpty():
            return rewired.select("node", F.col("other").alias("root"))
        links = rewired
