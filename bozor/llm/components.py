"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bozor.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, component): each linked node with the smallest node it can reach.

    ``links`` has two long columns, ``a`` and ``b``. Each round hangs a node's
    larger neighbours, then its smaller ones, onto its smallest neighbour, until
    every component is a star. A round is a few aggregations and joins on the
    nodes, and its result is written, so no node's neighbours meet in one group.
    The smallest node of a component has no row.
    """
    stars = scratch.keep(
        links.where("a <> b").select(F.greatest("a", "b").alias("up"), F.least("a", "b").alias("low")).distinct(),
        "links",
    )
    seen = None
    while True:
        both = stars.select(F.col("up").alias("node"), F.col("low").alias("near")).union(
            stars.select(F.col("low").alias("node"), F.col("up").alias("near"))
        )
        least = both.groupBy("node").agg(F.min("near").alias("m")).select("node", F.least("node", "m").alias("m"))
        large = both.where("near > node").join(least, "node").select(F.col("near").alias("up"), F.col("m").alias("low"))
        hung = scratch.keep(large.distinct(), "hung")
        least = hung.groupBy("up").agg(F.min("low").alias("m"))
        small = hung.join(least, "up").where("low <> m").select(F.col("low").alias("up"), F.col("m").alias("low"))
        following = scratch.keep(small.union(least.select("up", F.col("m").alias("low"))).distinct(), "stars")
        scratch.drop(stars, hung)
        stars = following
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("up", "low").cast("decimal(38,0)"))).first()
        if now == seen:
            return stars.select(F.col("up").alias("node"), F.col("low").alias("component"))
        seen = now
