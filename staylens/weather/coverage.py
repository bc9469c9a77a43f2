"""Match registered hotels to weather from their cell, the nearest point, or neighbouring cells."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.geo import grid_cell, is_valid_position, neighbour_cells
from staylens.functions.numbers import snap_to_zero
from staylens.hotels.groups import hotel_positions
from staylens.operators.joins import fan_out_join, lookup_join
from staylens.operators.nearest import nearest_within
from staylens.operators.rows import union_all
from staylens.operators.shards import HotKeys
from staylens.scratch import materialize
from staylens.weather.series import cell_to_geohash


def hotel_cells(hotels: DataFrame, *extra_cols: str) -> DataFrame:
    """Return `hotel_id`, `cell` and `extra_cols` for hotels with valid coordinates."""
    lat, lng = F.col("latitude"), F.col("longitude")
    return hotels.filter(is_valid_position(lat, lng)).select(
        F.col("id").alias("hotel_id"), grid_cell(lat, lng).alias("cell"), *extra_cols
    )


def daily_weather_per_hotel(hotels: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Join each hotel to all daily weather rows for its cell."""
    cells = hotel_cells(hotels)
    joined = fan_out_join(cells, daily_df, HotKeys.measure(cells, "cell"), ["hotel_id"])
    return joined.select(
        "hotel_id", "weather_date", "readings", "mean_c", "min_c", "max_c"
    )


def nearest_points(
    hotels: DataFrame, weather: DataFrame, radius_km: float = 50.0
) -> DataFrame:
    """Return each hotel's nearest weather point within `radius_km`, or nulls if there is none."""
    points = weather.filter(is_valid_position(F.col("lat"), F.col("lng")))
    nearest = nearest_within(
        hotel_positions(hotels), points, radius_km
    ).withColumnsRenamed({"lat": "latitude", "lng": "longitude"})
    return lookup_join(hotels, nearest, ["latitude", "longitude"], "left").select(
        F.col("id").alias("hotel_id"),
        F.col("target_lng").alias("point_lng"),
        F.col("target_lat").alias("point_lat"),
        "distance_km",
    )


def fill_from_neighbours(hotels: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Impute daily temperatures for hotel cells by breadth-first search from cells with readings.

    Values propagate through cells that contain a hotel or any reading. In each iteration, a cell
    missing a date gets the mean of its neighbours that have it; `fill_round` is that iteration.
    """
    join_keys = ["cell", "weather_date"]
    frontiers = [materialize(daily_df.select(*join_keys, "mean_c"), "wave")]
    target_cells = hotel_cells(hotels).select("cell").distinct()
    vertices = target_cells.union(frontiers[0].select("cell")).distinct()
    edges = materialize(
        vertices.select(
            F.col("cell").alias("into"), F.explode(neighbour_cells(F.col("cell")))
        )
        .toDF("into", "cell")
        .join(vertices, "cell", "semi"),
        "borders",
    )
    for depth in count(1):
        # Edges are undirected, so any neighbour already visited is in the last two frontiers.
        visited = union_all(frontier.select(join_keys) for frontier in frontiers[-2:])
        candidates = (
            frontiers[-1]
            .join(edges, "cell")
            .groupBy(F.col("into").alias("cell"), "weather_date")
            .agg(F.avg("mean_c").alias("mean_c"))
        )
        frontier = materialize(
            candidates.join(visited, join_keys, "anti"), f"wave-{depth}"
        )
        if frontier.isEmpty():
            break
        frontiers.append(frontier)

    round_dfs = (
        df.withColumn("fill_round", F.lit(depth)) for depth, df in enumerate(frontiers)
    )
    return (
        union_all(round_dfs)
        .join(target_cells, "cell", "semi")
        .select(
            cell_to_geohash(),
            "weather_date",
            snap_to_zero(F.col("mean_c")).alias("mean_c"),
            "fill_round",
        )
    )
