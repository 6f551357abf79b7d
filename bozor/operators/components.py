"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bozor.session import checkpoint_root


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, root): every linked node with the smallest node it can reach, itself included.

    `links` has two long columns, ``a`` and ``b``. In each round a node, and
    the root it pointed to, take the smallest root seen across a link; then
    every node skips to its root's root. Paths shrink quickly that way, so long
    chains need few rounds. Offers are reduced by partial aggregation before
    their shuffle, and each round is checkpointed, so a lost executor repeats
    one round at most.
    """
    checkpoint_root(links.sparkSession)
    one_way = links.filter("a <> b")
    edges = one_way.union(one_way.select("b", "a")).distinct().checkpoint()
    roots = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
    roots = roots.select("node", F.least("node", "near").alias("root")).checkpoint()
    total = None
    while True:
        # Roots only ever decrease, so an unchanged sum means that none changed.
        now = roots.agg(F.sum(F.col("root").cast("decimal(38,0)"))).first()[0]
        if now == total:
            return roots
        total = now
        near = roots.select(F.col("node").alias("b"), F.col("root").alias("offer"))
        own = roots.select(F.col("node").alias("a"), "root")
        seen = edges.join(near, "b").join(own, "a")
        offers = seen.select(F.explode(F.array("a", "root")).alias("node"), F.col("offer").alias("root"))
        best = offers.union(roots).groupBy("node").agg(F.min("root").alias("root")).checkpoint()
        above = best.select(F.col("node").alias("root"), F.col("root").alias("next"))
        roots = best.join(above, "root").select("node", F.col("next").alias("root")).checkpoint()
