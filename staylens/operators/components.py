"""Connected components by alternating large-star and small-star steps.

The iteration count grows with the logarithm of a component's size rather than with its diameter,
and the edge list never grows (Kiveris et al., "Connected Components in MapReduce and Beyond",
2014). A node's neighbours are only aggregated to their minimum, never collected into a list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.joins import lookup_join
from staylens.scratch import IterationCheckpoint


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the minimum node id in its component.

    `input_edges` has two columns of node ids. Root nodes have no row of their own in the output.
    """
    src, dst = (F.col(name) for name in input_edges.columns)
    edges = input_edges.filter(src != dst).select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    checkpoint = IterationCheckpoint("edges")
    edges = checkpoint.store(edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpoint.store(_small_star(_large_star(edges)))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def label_components(members: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add `group_id` (the component root of `node_col`) and `group_size` (the group's row count)."""
    roots = connected_components(edges).withColumnRenamed("node", node_col)
    labelled = members.join(roots, node_col, "left").select(
        *members.columns, F.coalesce("root", node_col).alias("group_id")
    )
    sizes = labelled.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return lookup_join(labelled, sizes, "group_id")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, "low", "left").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        lookup_join(edges, _min_neighbours(edges), "high")
        .select(new_high.alias("high"), F.col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("is_high").alias("down"), F.count("*").alias("all")
    )
    return degrees.filter((F.col("down") > 0) & (F.col("all") > 1)).isEmpty()
