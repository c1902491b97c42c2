"""Connected components of large graphs by local contraction.

Every round, each node joins the smallest node of its neighbourhood in an
order drawn anew from a hash; edges are renamed, and those inside a merged
node vanish.  The number of nodes falls by a constant factor a round, so long
chains take few rounds.  Only tables of remaining nodes and edges are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.session import checkpointed


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """(node, component) for every node of an edge; two nodes share a component if a path links them.

    A component is named by one of its nodes.  Edges may repeat, run either
    way or lead from a node to itself (such a node alone gets no row); edges
    with a null end are ignored.  No edges give an empty result.
    """
    a, b = F.col(left), F.col(right)
    live = checkpointed(edges.where(a != b).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct())
    merges, seed = [], 0
    while not live.isEmpty():
        seed += 1
        both = live.select("a", "b").union(live.select("b", "a")).toDF("node", "near")
        nearest = both.groupBy("node").agg(F.min(_drawn("near", seed)).alias("near"))
        step = checkpointed(nearest.select("node", F.least(_drawn("node", seed), F.col("near"))["to"].alias("to")))
        merges.append(step)
        live = checkpointed(
            live.join(step.toDF("a", "a_to"), "a")
            .join(step.toDF("b", "b_to"), "b")
            .where("a_to != b_to")
            .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b"))
            .distinct()
        )
    if not merges:
        return live.toDF("node", "component")
    # A node merged in one round may be merged again in a later one: follow the last rounds first.
    final = merges[-1].toDF("to", "component")
    for step in reversed(merges[:-1]):
        final = step.join(final, "to", "left").select(
            F.col("node"), F.coalesce("component", "to").alias("component")
        ).toDF("to", "component")
    return final.toDF("node", "component")


def _drawn(node: str, seed: int) -> Column:
    """Sort key of a node in the random order of one round."""
    return F.struct(F.xxhash64(F.lit(seed), F.col(node)).alias("h"), F.col(node).alias("to"))
