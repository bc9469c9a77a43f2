"""A 3D grid index for exact great-circle distance searches.

Coordinates are converted to Cartesian points, which avoids special cases at the poles and the
antimeridian, and bucketed into cubes. The bounding box of a cube's points gives lower and upper
distance bounds, which resolve most cubes without scanning their points. Points are compared only
in sparse cubes; dense cubes are subdivided and searched at the next level.

A `point` is a struct of `lat`, `lng`, `x`, `y` and `z`. A `box` is a struct of `points`, `low` and
`high`. Lengths are in kilometres.
"""

import math
import operator
from collections.abc import Iterable, Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.geo import EARTH_RADIUS_KM, distance_km

# Subdivisions per axis at each level. A power of two ensures that cubes nest exactly.
SPLITS_PER_AXIS = 4

# Padding on distance bounds, so that floating-point error never includes or excludes a pair.
TOLERANCE_KM = 1e-7

_AXES = ("x", "y", "z")


def iter_cube_sizes(cube_size: float) -> Iterator[tuple[float, bool]]:
    """Yield decreasing cube side lengths, each with a flag marking the finest level."""
    while cube_size > TOLERANCE_KM:
        yield cube_size, False
        cube_size /= SPLITS_PER_AXIS
    yield cube_size, True


def chord_length(arc_km: float) -> float:
    """Convert a great-circle distance to the straight-line distance between its endpoints."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)


def with_cartesian_point(df: DataFrame) -> DataFrame:
    """Replace `lat` and `lng` with a `point` struct."""
    lat, lng = F.radians("lat"), F.radians("lng")
    point = F.struct(
        "lat",
        "lng",
        (EARTH_RADIUS_KM * F.cos(lat) * F.cos(lng)).alias("x"),
        (EARTH_RADIUS_KM * F.cos(lat) * F.sin(lng)).alias("y"),
        (EARTH_RADIUS_KM * F.sin(lat)).alias("z"),
    )
    return df.withColumn("point", point).drop("lat", "lng")


def cube_index(cube_size: float, point_col: str = "point") -> Column:
    """Return the index of the `cube` that contains a point, for the given cube size."""
    indexes = (
        F.floor(F.col(point_col)[axis] / cube_size).alias(axis) for axis in _AXES
    )
    return F.struct(*indexes).alias("cube")


def explode_nearby_cubes(
    df: DataFrame, box: Column, buffer_km: float, cube_size: float, output_col: str
) -> DataFrame:
    """Explode each row into one row per cube that intersects its box expanded by `buffer_km`."""
    for axis in _AXES:
        min_index = F.floor((box.low[axis] - buffer_km) / cube_size)
        max_index = F.floor((box.high[axis] + buffer_km) / cube_size)
        df = df.withColumn(axis, F.explode(F.sequence(min_index, max_index)))
    return df.withColumn(output_col, F.struct(*_AXES)).drop(*_AXES)


def bounding_box() -> Column:
    """Return an aggregate expression for the bounding `box` of a group of points."""
    low = F.struct(*(F.min(f"point.{axis}").alias(axis) for axis in _AXES))
    high = F.struct(*(F.max(f"point.{axis}").alias(axis) for axis in _AXES))
    return F.struct(
        F.count("*").alias("points"), low.alias("low"), high.alias("high")
    ).alias("box")


def point_to_box(point_col: str) -> Column:
    """Return the zero-size bounding box of a single point."""
    return F.struct(F.col(point_col).alias("low"), F.col(point_col).alias("high"))


def min_box_distance(a: Column, b: Column) -> Column:
    """Return the minimum possible Euclidean distance between points in two boxes."""
    return _euclidean_norm(
        F.greatest(a.low[axis] - b.high[axis], b.low[axis] - a.high[axis], F.lit(0.0))
        for axis in _AXES
    )


def max_box_distance(a: Column, b: Column) -> Column:
    """Return the maximum possible Euclidean distance between points in two boxes."""
    return _euclidean_norm(
        F.greatest(a.high[axis] - b.low[axis], b.high[axis] - a.low[axis])
        for axis in _AXES
    )


def great_circle_distance(a: str, b: str) -> Column:
    """Return the great-circle distance between two point columns."""
    return distance_km(F.col(a).lat, F.col(a).lng, F.col(b).lat, F.col(b).lng)


def _euclidean_norm(offsets: Iterable[Column]) -> Column:
    return F.sqrt(reduce(operator.add, (F.pow(offset, 2) for offset in offsets)))
