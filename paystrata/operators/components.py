"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al. (2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter. Each step is a
per-node minimum and a salted lookup join, so the edge count never grows and no adjacency list is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.operators.skew import Salt, compute_salt, salted_lookup_join
from paystrata.storage.scratch import Scratch, materialize


def _large_star(edges: DataFrame, salt: Salt) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood, including itself."""
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("lowest")
    )
    joined = salted_lookup_join(edges, min_neighbours, ["low"], "high", salt=salt)
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame, salt: Salt) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    joined = salted_lookup_join(edges, min_neighbours, ["high"], "low", "inner", salt)
    return joined.selectExpr(
        "if(low = lowest, high, low) as high", "lowest as low"
    ).distinct()


def _has_converged(neighbours: DataFrame) -> bool:
    """Return whether every component is a star, i.e. any node with a smaller neighbour has degree 1."""
    degrees = neighbours.groupBy("node").agg(
        F.count("*").alias("neighbours"),
        F.count_if(F.col("neighbour") < F.col("node")).alias("smaller"),
    )
    return degrees.filter("smaller > 0 and neighbours > 1").isEmpty()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``component``, identified by the minimum reachable node.

    Each component's minimum node is omitted from the output. Every iteration is checkpointed to shared storage, so
    losing an executor recomputes at most one iteration.
    """
    node_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*node_cols).alias("high"), F.least(*node_cols).alias("low")
    ).filter("high <> low")
    with Scratch(edge_list.sparkSession) as scratch:
        edges = scratch.store(edges.distinct())
        while not _has_converged(
            neighbours := edges.selectExpr(
                "stack(2, high, low, low, high) as (node, neighbour)"
            )
        ):
            salt = compute_salt(neighbours, "node")
            edges = scratch.store(_small_star(_large_star(edges, salt), salt))
        return materialize(edges.toDF("node", "component"))
