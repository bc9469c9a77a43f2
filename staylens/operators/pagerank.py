"""Weighted PageRank with a fixed number of iterations.

Dangling nodes (no outgoing edges) distribute their score over all nodes, which usually requires a
global sum and a separate job per iteration. Here they are represented by one extra lumped node
(Ipsen and Selee, "PageRank Computation, with Special Attention to Dangling Nodes", 2007). Its score
is always their total, so an iteration is one join and one aggregation, and several run in one plan.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.rows import union_all
from staylens.scratch import IterationCheckpoint, materialize

_ITERATIONS_PER_PLAN = 5


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the `score` of each `node` from edges with `source`, `target` and `weight`."""
    out_weights = edges.select(F.col("source").alias("node"), "weight")
    outflows = materialize(
        nodes.select("node")
        .unionByName(out_weights, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.sum("weight").alias("outflow")),
        "outflows",
    )
    uniform_prob = 1 / max(outflows.count(), 1)
    transitions = materialize(
        _transition_probabilities(outflows, edges, uniform_prob), "transitions"
    )

    # `prior` is the uniform teleport probability; the lumped node gets the sum over its members.
    scores = transitions.filter(F.col("source").isNull()).select(
        F.col("target").alias("node"), F.col("prior").alias("score")
    )
    incoming_score = F.sum(F.col("score") * F.col("share"))
    new_score = ((1 - damping) * F.col("prior") + damping * incoming_score).alias(
        "score"
    )
    join_condition = F.col("source").eqNullSafe(F.col("node"))
    checkpoint = IterationCheckpoint("scores")
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_PLAN == 0:
            scores = checkpoint.store(scores)
        # Edges far outnumber scores; a shuffle hash join avoids sorting or broadcasting them.
        scores = (
            transitions.join(scores.hint("shuffle_hash"), join_condition)
            .groupBy(F.col("target").alias("node"), "prior")
            .agg(new_score)
            .drop("prior")
        )
    return scores.filter(F.col("node").isNotNull())


def _transition_probabilities(
    outflows: DataFrame, edges: DataFrame, uniform_prob: float
) -> DataFrame:
    """Return source-to-target transition probabilities as `share`. The lumped node's ID is null."""
    lumped_node = F.lit(None).cast(outflows.schema["node"].dataType)
    edge_transitions = edges.join(
        outflows.withColumnRenamed("node", "source"), "source"
    ).select("source", "target", (F.col("weight") / F.col("outflow")).alias("share"))
    from_lumped = outflows.select(
        lumped_node.alias("source"),
        F.col("node").alias("target"),
        F.lit(uniform_prob).alias("share"),
    )
    to_nodes = edge_transitions.unionByName(from_lumped)

    dangling_nodes = outflows.filter(F.col("outflow").isNull()).select(
        F.col("node").alias("target")
    )
    # The lumped node needs a score even when empty, or nodes with no other in-edges would drop out.
    self_loop = outflows.sparkSession.range(1).select(
        lumped_node.alias("source"), F.lit(0.0).alias("share")
    )
    to_lumped = (
        to_nodes.join(dangling_nodes, "target", "semi")
        .unionByName(self_loop, allowMissingColumns=True)
        .groupBy("source")
        .agg(F.sum("share").alias("share"))
        .withColumns(
            {
                "target": lumped_node,
                "prior": F.lit(dangling_nodes.count() * uniform_prob),
            }
        )
    )
    return union_all([to_nodes.withColumn("prior", F.lit(uniform_prob)), to_lumped])
