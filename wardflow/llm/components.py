"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from wardflow.session import checkpoint_root


def saved(df: DataFrame) -> DataFrame:
    """The same rows, written to the shared checkpoint folder and read from it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each linked node but the smallest of its component, which names it.

    `links` has long columns `a` and `b`. Each pass hangs every neighbour of a
    node below the node's smallest neighbour, first those above the node, then
    those below it, until all are stars. A pass aggregates before it joins, so
    a node with very many links is split like any skewed join key. The number
    of passes grows with the logarithm of the longest chain. Self links and
    nulls are ignored; no links give no rows.
    """
    edges = saved(links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("up"))
                  .distinct())
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "up").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select("node", F.col("up").alias("component"))
        before = state
        both = edges.unionByName(edges.select(F.col("up").alias("node"), F.col("node").alias("up")))
        least = both.groupBy("node").agg(F.least(F.min("up"), F.col("node")).alias("least"))
        above = (both.where("up > node").join(least, "node")
                 .select(F.col("up").alias("node"), F.col("least").alias("up")).distinct())
        low = above.groupBy("node").agg(F.min("up").alias("least"))
        below = above.join(low, "node").where("up != least").select(F.col("up").alias("node"), F.col("least").alias("up"))
        edges = saved(below.unionByName(low.select("node", F.col("least").alias("up"))).distinct())
