"""Connected components of a large graph, as iterated DataFrame joins.

Implements the alternating *large-star* / *small-star* algorithm of Kiveris,
Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in
MapReduce and Beyond" (SoCC 2014): it converges in O(log^2 n) rounds and
never gathers a component into one task.

A hub can hold a large share of all edges, so each node's least neighbour is
written as a table before the edges are joined with it: both sides of that join
are then shuffled for it alone, and adaptive execution splits the hub.

Tables of a run lie in a folder of its own under the session's shared checkpoint
folder.  That cuts the lineage, so a lost executor recomputes at most one step.
Older rounds are removed on the way, and the folder when the session's JVM ends,
as the returned result reads the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.scratch import remove_stored, session_folder, stored


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).unionByName(
        edges.select(F.col("dst").alias("u"), F.col("src").alias("v"))
    )


def large_star(edges: DataFrame, least_path: str) -> DataFrame:
    """Link every neighbour larger than a node to the smallest of the node's neighbourhood.

    The smallest of each neighbourhood is written to ``least_path``.
    """
    both = _both_ways(edges)
    least = stored(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), least_path)
    return (
        both.where(F.col("v") > F.col("u"))
        .join(least, "u")
        .select(F.col("v").alias("src"), F.col("m").alias("dst"))
        .distinct()
    )


def small_star(edges: DataFrame, least_path: str) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them, which is written to ``least_path``."""
    smaller = _both_ways(edges).where(F.col("v") < F.col("u"))
    least = stored(smaller.groupBy("u").agg(F.min("v").alias("m")), least_path)
    return (
        smaller.join(least, "u")
        .where(F.col("v") != F.col("m"))
        .select(F.col("v").alias("src"), F.col("m").alias("dst"))
        .unionByName(least.select(F.col("u").alias("src"), F.col("m").alias("dst")))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every edge points from a node to its component's smallest node.

    That holds exactly when no node has two targets and no target is itself
    a source: the edges are then disjoint stars, one per component.  Both
    conditions are checked in one job.
    """
    two_targets = edges.groupBy("src").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("src")
    chained = edges.select(F.col("dst").alias("src")).join(edges.select("src"), "src", "left_semi")
    return two_targets.unionByName(chained).limit(1).count() == 0


def connected_components(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (columns ``src, dst``).

    ``component`` is the smallest node of the node's component.  Self loops are
    ignored; nodes are comparable values (here, crash ids).
    """
    spark = edges.sparkSession
    run = session_folder(spark, "components")
    current = stored(
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct(),
        f"{run}/round-0",
    )
    for i in range(1, max_rounds + 1):
        large = stored(large_star(current, f"{run}/work-{i}/large-least"), f"{run}/work-{i}/large")
        current = stored(small_star(large, f"{run}/work-{i}/small-least"), f"{run}/round-{i}")
        remove_stored(spark, f"{run}/work-{i}")
        remove_stored(spark, f"{run}/round-{i - 1}")
        if _is_star_forest(current):
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    members = current.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    roots = current.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    return members.unionByName(roots)
