"""Imputation of the guest-to-hotel distance from bookings where it is known."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.bookings.dates import filter_valid_booking_times
from staylens.functions.geo import grid_cell
from staylens.functions.numbers import finite_or_null
from staylens.operators.joins import lookup_join
from staylens.scratch import materialize

# The hotel's grid cell, plus the searched destination in case the hotel's coordinates are wrong.
_DESTINATION_COLUMNS = ("cell", "srch_destination_id")

# Route grouping keys, from most to least specific.
ROUTE_LEVELS = (
    (
        "user_location_country",
        "user_location_region",
        "user_location_city",
        *_DESTINATION_COLUMNS,
    ),
    ("user_location_country", *_DESTINATION_COLUMNS),
    ("user_location_country", "srch_destination_id"),
    ("user_location_country", "cell"),
    ("user_location_country",),
)


def estimate_distances(
    bookings: DataFrame, hotels: DataFrame, cutoff: str
) -> DataFrame:
    """Return the bookings made on or after the `cutoff` date, with a `predicted_distance`.

    The prediction is the mean distance of pre-cutoff bookings on the same route, at the most
    specific level with data. Routes unseen at every level fall back to the global pre-cutoff mean.
    """
    lat, lng = F.col("latitude"), F.col("longitude")
    # The hotels table uses (0, 0) as a placeholder for missing coordinates.
    cell = F.when((lat != 0) | (lng != 0), grid_cell(lat, lng))
    hotel_cells = hotels.select(F.col("id").alias("hotel_id"), cell.alias("cell"))
    trips = filter_valid_booking_times(bookings).join(hotel_cells, "hotel_id", "left")

    distance = finite_or_null(F.col("orig_destination_distance"))
    route_cols = sorted({name for level in ROUTE_LEVELS for name in level})
    route_stats = materialize(
        trips.filter((F.col("date_time") < cutoff) & distance.isNotNull())
        .groupBy(route_cols)
        .agg(F.sum(distance).alias("total"), F.count("*").alias("trips")),
        "routes",
    )
    mean = finite_or_null(F.sum("total") / F.sum("trips"))

    estimated = trips.filter(F.col("date_time") >= cutoff)
    estimate_cols = [f"estimate_{i}" for i in range(len(ROUTE_LEVELS))]
    for name, level in zip(estimate_cols, ROUTE_LEVELS):
        estimated = lookup_join(
            estimated, route_stats.groupBy(*level).agg(mean.alias(name)), level, "left"
        )
    prediction = F.coalesce(*estimate_cols, route_stats.select(mean).scalar())
    return estimated.select(
        *bookings.columns,
        F.greatest(prediction, F.lit(0.0)).alias("predicted_distance"),
    )
