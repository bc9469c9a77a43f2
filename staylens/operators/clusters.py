"""Distance-based spatial clustering. See `cubes` for how it avoids an all-pairs comparison."""

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.operators import cubes
from staylens.operators.components import label_components
from staylens.operators.rows import union_all
from staylens.scratch import materialize
from staylens.session import get_shuffle_partitions

_NODE_COLUMNS = ["node_a", "node_b"]


def cluster_within(
    locations: DataFrame, radius_km: float, max_comparisons: int = 4096
) -> DataFrame:
    """Cluster (`id`, `lat`, `lng`) rows by single linkage, linking points within `radius_km`.

    Returns `id`, `group_id` (the cluster's minimum id) and `group_size`.
    """
    # At this side length, any two points in a cube are within the radius, so only cubes need edges.
    side = (cubes.chord_length(radius_km) - cubes.TOLERANCE_KM) / math.sqrt(3)
    indexed_points = materialize(
        cubes.with_cartesian_point(locations).select("*", cubes.cube_index(side)),
        "points",
    )
    nodes = indexed_points.groupBy("cube").agg(
        F.min("id").alias("node"), cubes.bounding_box()
    )
    nodes = materialize(nodes, "boxes")

    pairs = _nearby_cubes(nodes, cubes.chord_length(radius_km) + cubes.TOLERANCE_KM)
    edges = union_all(
        _links_by_cube_size(
            pairs, indexed_points.select("point"), side, radius_km, max_comparisons
        )
    )
    members = indexed_points.join(nodes, "cube").select("id", "node")
    return label_components(members, "node", edges).select(
        "id", "group_id", "group_size"
    )


def _nearby_cubes(nodes: DataFrame, max_distance: float) -> DataFrame:
    """Find candidate cube pairs for `max_distance` by joining on blocks of bounded cube count."""
    block_side = 4 * max_distance
    # Index each cube by its bounding box's minimum corner; the whole box is within `max_distance`.
    indexed_cubes = _add_column_suffix(nodes, "b").withColumn(
        "block", cubes.cube_index(block_side, "box_b.low")
    )
    probes = cubes.explode_nearby_cubes(
        _add_column_suffix(nodes, "a"),
        F.col("box_a"),
        2 * max_distance,
        block_side,
        "block",
    )
    return (
        probes.join(indexed_cubes, "block")
        .filter(F.col("node_a") < F.col("node_b"))
        .drop("block")
    )


def _links_by_cube_size(
    pairs: DataFrame,
    points: DataFrame,
    initial_side: float,
    radius_km: float,
    max_comparisons: int,
) -> Iterator[DataFrame]:
    """Yield, for each cube size, the node pairs confirmed to have points within the radius."""
    action = F.col("step")
    for side, is_last in cubes.iter_cube_sizes(initial_side):
        next_action = _cube_pair_action(
            cubes.chord_length(radius_km), math.inf if is_last else max_comparisons
        )
        pair_actions = materialize(
            pairs.select(*_NODE_COLUMNS, "cube_a", "cube_b", next_action).dropna(),
            "pairs",
        )
        indexed_points = points.select("point", cubes.cube_index(side))

        box_matches = pair_actions.filter(action == "link").select(_NODE_COLUMNS)
        pairs_to_compare = pair_actions.filter(action == "compare").join(
            box_matches, _NODE_COLUMNS, "anti"
        )
        is_within_radius = (
            cubes.great_circle_distance("point_a", "point_b") <= radius_km
        )
        point_matches = _join_pair_endpoints(
            pairs_to_compare, indexed_points, "cube"
        ).filter(is_within_radius)
        edges = box_matches.union(point_matches.select(_NODE_COLUMNS))
        if pair_actions.filter(action == "cut").isEmpty():
            yield edges
            return
        edges = materialize(edges.distinct(), "links")
        yield edges

        pairs, points = _subdivide_cube_pairs(
            pair_actions.filter(action == "cut").join(edges, _NODE_COLUMNS, "anti"),
            indexed_points,
            side,
        )


def _cube_pair_action(max_distance: float, max_comparisons: float) -> Column:
    """Classify a cube pair as 'link', 'compare' (pointwise), 'cut' (subdivide) or null (prune)."""
    a, b = F.col("box_a"), F.col("box_b")
    return (
        F.when(cubes.min_box_distance(a, b) > max_distance + cubes.TOLERANCE_KM, None)
        .when(cubes.max_box_distance(a, b) <= max_distance - cubes.TOLERANCE_KM, "link")
        .when(a.points.cast("double") * b.points <= max_comparisons, "compare")
        .otherwise("cut")
        .alias("step")
    )


def _subdivide_cube_pairs(
    unresolved_pairs: DataFrame, indexed_points: DataFrame, side: float
) -> tuple[DataFrame, DataFrame]:
    """Subdivide unresolved cube pairs and return the child pairs and the points they contain."""
    parents = unresolved_pairs.select(*_NODE_COLUMNS, "cube_a", "cube_b").toDF(
        *_NODE_COLUMNS, "parent_a", "parent_b"
    )
    parent_cubes = parents.select(
        F.explode(F.array("parent_a", "parent_b")).alias("cube")
    )
    points = materialize(
        indexed_points.join(parent_cubes, "cube", "semi").select("point").distinct(),
        "points",
    )
    parent_index = cubes.cube_index(side).alias("parent")
    child_index = cubes.cube_index(side / cubes.SPLITS_PER_AXIS)
    child_cubes = points.groupBy(parent_index, child_index).agg(cubes.bounding_box())
    return _join_pair_endpoints(parents, child_cubes, "parent"), points


def _join_pair_endpoints(pairs: DataFrame, df: DataFrame, key: str) -> DataFrame:
    # Repartition explicitly: a few pairs can fan out to many rows, which AQE would run in one task.
    repartitioned = pairs.repartition(
        get_shuffle_partitions(pairs.sparkSession), f"{key}_a"
    )
    return repartitioned.join(_add_column_suffix(df, "a"), f"{key}_a").join(
        _add_column_suffix(df, "b"), f"{key}_b"
    )


def _add_column_suffix(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(*(f"{name}_{suffix}" for name in df.columns))
