"""Connected components of large graphs with DataFrame joins and aggregates.

Alternating *large-star* and *small-star* steps (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) shrink every component to a
star centred on its smallest node in O(log^2 n) rounds, however long the
chains. Each step is one aggregate and one join on the node id; a hub with
millions of edges is handled by partial aggregation (its minimum is computed
on every task before the shuffle) and AQE's skew-join splitting. Lineage is
cut after every round by a reliable ``checkpoint()`` into the session's
checkpoint folder, so a lost executor recomputes one round, not all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.session import checkpoint_root


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    sym = _both_ways(edges)
    mins = sym.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    out = sym.join(mins, "u").where(F.col("v") > F.col("u")).select(
        F.col("v").alias("a"), F.col("m").alias("b"))
    return out.where(F.col("a") != F.col("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    sym = _both_ways(edges).where(F.col("v") < F.col("u"))
    mins = sym.groupBy("u").agg(F.min("v").alias("m"))
    lower = sym.join(mins, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    selves = mins.select(F.col("u").alias("a"), F.col("m").alias("b"))
    out = lower.unionByName(selves)
    return out.where(F.col("a") != F.col("b")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Every edge points from a child to a root, and each child has one root."""
    children = edges.select(F.col("a").alias("n")).distinct()
    parents = edges.select(F.col("b").alias("n")).distinct()
    if not children.join(parents, "n", "left_semi").isEmpty():
        return False
    return edges.groupBy("a").count().where(F.col("count") > 1).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node on an edge; component = smallest node id.

    ``edges`` has columns ``a`` and ``b`` of one orderable type; self loops and repeats are allowed.
    """
    checkpoint_root(edges.sparkSession)
    current = edges.where(F.col("a") != F.col("b")).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    current = current.checkpoint(eager=True)
    while not _is_star_forest(current):
        current = _small_star(_large_star(current)).checkpoint(eager=True)
    # In the star forest every edge is (node, root) with root the component minimum.
    children = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = (current.select(F.col("b").alias("node")).distinct()
             .join(children.select("node"), "node", "left_anti")
             .withColumn("component", F.col("node")))
    return children.unionByName(roots)
