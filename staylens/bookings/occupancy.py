"""Nightly hotel occupancy and vacancy periods.

A stay covers the nights from check-in (inclusive) to check-out (exclusive). Instead of being
exploded into nights, each stay becomes a delta on each of those two dates. Deltas are summed per
day before the shuffle, so each window partition holds at most one row per calendar day.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.bookings.dates import filter_valid_stays


def occupancy_intervals(
    stays: DataFrame, key: str, measures: Mapping[str, Column]
) -> DataFrame:
    """Split each key's timeline into intervals at every check-in and check-out date.

    An interval runs from `first_night` to `last_night`. `arrivals` counts the stays starting on its
    first night, `stays` counts the active stays, and each of `measures` is summed over the latter.
    """
    measures = {"stays": F.lit(1), **measures}
    boundary_events = F.array(
        F.struct(F.col("check_in").alias("first_night"), F.lit(1).alias("sign")),
        F.struct(F.col("check_out").alias("first_night"), F.lit(-1).alias("sign")),
    )
    daily_deltas = (
        stays.select("*", F.inline(boundary_events))
        .groupBy(key, "first_night")
        .agg(
            F.count_if(F.col("sign") > 0).alias("arrivals"),
            *(
                F.sum(F.col("sign") * measure).alias(name)
                for name, measure in measures.items()
            ),
        )
    )
    date_window = Window.partitionBy(key).orderBy("first_night")
    cumulative_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    intervals = daily_deltas.select(
        key,
        "first_night",
        F.date_sub(F.lead("first_night").over(date_window), 1).alias("last_night"),
        "arrivals",
        *(F.sum(name).over(cumulative_window).alias(name) for name in measures),
    )
    return intervals.filter(F.col("last_night").isNotNull()).withColumn(
        "nights", F.datediff("last_night", "first_night") + 1
    )


def _hotel_stays(bookings: DataFrame) -> DataFrame:
    return filter_valid_stays(bookings.filter(F.col("hotel_id").isNotNull()))


def nightly_occupancy(bookings: DataFrame) -> DataFrame:
    """Return stay, room and guest counts per hotel for each night with at least one stay."""

    def clamp_non_negative(col_name: str) -> Column:
        return F.greatest(F.col(col_name).cast("bigint"), F.lit(0))

    measures = {
        "rooms": clamp_non_negative("srch_rm_cnt"),
        "guests": clamp_non_negative("srch_adults_cnt")
        + clamp_non_negative("srch_children_cnt"),
    }
    night_offset = F.explode(F.sequence(F.lit(0), F.col("nights") - 1))
    return (
        occupancy_intervals(_hotel_stays(bookings), "hotel_id", measures)
        .filter(F.col("stays") > 0)
        .withColumn("offset", night_offset)
        .select(
            "hotel_id",
            F.date_add("first_night", "offset").alias("night"),
            "stays",
            *measures,
        )
    )


def vacancy_periods(bookings: DataFrame) -> DataFrame:
    """Return the intervals with no stays between each hotel's first and last occupied night."""
    return (
        occupancy_intervals(_hotel_stays(bookings), "hotel_id", {})
        .filter(F.col("stays") == 0)
        .select(
            "hotel_id",
            "first_night",
            "last_night",
            F.col("nights").alias("idle_nights"),
        )
    )
