"""Geospatial nearest-neighbour join. See `cubes` for how it avoids comparing all pairs."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.operators import cubes
from staylens.operators.joins import lookup_join
from staylens.operators.rows import union_all
from staylens.scratch import materialize


def nearest_within(
    origins: DataFrame, targets: DataFrame, radius_km: float, leaf_size: int = 64
) -> DataFrame:
    """Find the nearest position in `targets` for each distinct `lat`, `lng` in `origins`.

    Adds `target_lat`, `target_lng` and `distance_km`. Origins without a target within the radius
    are dropped. Ties are broken by lowest latitude, then lowest longitude.
    """
    chord_radius = cubes.chord_length(radius_km) + cubes.TOLERANCE_KM
    origin_points = _distinct_points(origins).toDF("origin")
    target_points = materialize(_distinct_points(targets), "points")
    distance = F.col("distance_km")
    sort_key = F.struct(F.round(distance, 9), "point.lat", "point.lng", distance)
    return (
        union_all(
            _candidate_pairs(origin_points, target_points, chord_radius, leaf_size)
        )
        .withColumn("distance_km", cubes.great_circle_distance("origin", "point"))
        .filter(distance <= radius_km)
        .groupBy("origin.lat", "origin.lng")
        .agg(F.min(sort_key).alias("best"))
        .select("lat", "lng", "best.lat", "best.lng", "best.distance_km")
        .toDF("lat", "lng", "target_lat", "target_lng", "distance_km")
    )


def _distinct_points(df: DataFrame) -> DataFrame:
    return cubes.with_cartesian_point(df.select("lat", "lng").distinct())


def _candidate_pairs(
    origin_points: DataFrame,
    target_points: DataFrame,
    chord_radius: float,
    leaf_size: int,
) -> Iterator[DataFrame]:
    """Yield candidate (`origin`, `point`) pairs from the leaf cubes at each grid level."""
    parent_size = 2 * chord_radius
    nearby_cubes = cubes.explode_nearby_cubes(
        origin_points, cubes.point_to_box("origin"), chord_radius, parent_size, "parent"
    )
    frontier = nearby_cubes.withColumn("bound", F.lit(chord_radius))
    for cube_size, is_last_level in cubes.iter_cube_sizes(parent_size):
        parent = cubes.cube_index(parent_size).alias("parent")
        indexed_points = target_points.select(
            "point", parent, cubes.cube_index(cube_size)
        )
        should_split = (F.col("box.points") > leaf_size) & F.lit(not is_last_level)
        boxes = indexed_points.groupBy("parent", "cube").agg(cubes.bounding_box())
        boxes = materialize(boxes.withColumn("is_crowded", should_split), "boxes")

        candidates = _candidate_cubes(frontier, boxes)
        if boxes.filter("is_crowded").isEmpty():
            yield candidates.join(indexed_points, "cube").select("origin", "point")
            return
        candidates = materialize(candidates, "searches")
        yield candidates.filter(~F.col("is_crowded")).join(
            indexed_points, "cube"
        ).select("origin", "point")

        unresolved = candidates.filter("is_crowded")
        frontier = unresolved.select("origin", "bound", F.col("cube").alias("parent"))
        remaining_points = lookup_join(
            indexed_points, unresolved.select("cube").distinct(), "cube", "semi"
        )
        target_points = materialize(remaining_points.select("point"), "points")
        parent_size = cube_size


def _candidate_cubes(frontier: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return the cubes within the search frontier that may contain an origin's nearest point."""
    origin = cubes.point_to_box("origin")
    box = F.col("box")
    is_within_bound = cubes.min_box_distance(origin, box) <= F.col("bound")
    # The farthest corner of any box gives an upper bound on the nearest-neighbour distance.
    upper_bound = cubes.max_box_distance(origin, box) + cubes.TOLERANCE_KM
    return (
        frontier.join(boxes, "parent")
        .filter(is_within_bound)
        .withColumn(
            "bound",
            F.least("bound", F.min(upper_bound).over(Window.partitionBy("origin"))),
        )
        .filter(is_within_bound)
        .select("origin", "bound", "cube", "is_crowded")
    )
