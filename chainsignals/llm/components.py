"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsignals.plans.workspace import materialize


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Each linked node with the smallest node of its component, as (node, root).

    ``links`` has columns a and b. Every round points each node's larger neighbours at its smallest
    neighbour, then does the same among smaller neighbours, which turns a component into a star in a
    logarithmic number of rounds. No node's neighbours are gathered: minima are partial aggregates
    and Spark splits the joins of nodes with many links. Each round is saved in the checkpoint
    folder. Nodes without a link to another node are not returned.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    edges = materialize(links.where("a != b").select(high.alias("a"), low.alias("b")).distinct())
    seen = None
    for _ in range(max_rounds):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
        large = (
            both.join(least, F.col("a") == F.col("n"))
            .where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
            .distinct()
        )
        least = large.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
        small = large.join(least, F.col("a") == F.col("n"))
        edges = materialize(
            small.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least.select("n", "m"))
            .distinct()
        )
        state = edges.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.count_distinct("a")
        ).first()
        if state == seen and state[0] == state[2]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
