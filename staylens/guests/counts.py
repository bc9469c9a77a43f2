"""Approximate distinct guest counts using theta sketches.

A sketch retains the lowest guest ID hashes, at most 8192 (64 KB). Counts are exact below that
cardinality and have a standard error of about 1% above it. Sketches support union and intersection,
and depend only on the set of guests, not on the order or number of their bookings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.bookings.dates import with_check_in
from staylens.functions.dates import in_year
from staylens.guests.travel import guest_bookings

_LOG2_ENTRIES = 13


def guest_sketches(bookings: DataFrame, hotels: DataFrame) -> DataFrame:
    """Build a guest `sketch` for each registered hotel with guests, and add the hotel's country."""
    return (
        guest_bookings(bookings)
        .groupBy("hotel_id")
        .agg(F.theta_sketch_agg("user_id", _LOG2_ENTRIES).alias("sketch"))
        .join(hotels.select(F.col("id").alias("hotel_id"), "country"), "hotel_id")
    )


def roll_up_guests(sketches: DataFrame) -> DataFrame:
    """Roll up hotel sketches into distinct guest estimates per hotel, per country and overall."""
    sketch_union = F.theta_union_agg("sketch", _LOG2_ENTRIES).alias("sketch")
    countries = sketches.groupBy("country").agg(sketch_union)
    overall = countries.groupBy(F.lit("all").alias("area_level")).agg(sketch_union)
    return (
        sketches.withColumn("area_level", F.lit("hotel"))
        .unionByName(
            countries.withColumn("area_level", F.lit("country")),
            allowMissingColumns=True,
        )
        .unionByName(overall, allowMissingColumns=True)
        .select(
            "area_level",
            "country",
            "hotel_id",
            F.theta_sketch_estimate("sketch").alias("guests"),
        )
    )


def returning_guests(bookings: DataFrame, base_year: int, next_year: int) -> DataFrame:
    """Estimate each hotel's distinct guests in two check-in years, and the overlap between them."""
    year = F.year("check_in")

    def build_year_sketch(target_year: int) -> Column:
        return F.theta_sketch_agg(
            F.when(year == target_year, F.col("user_id")), _LOG2_ENTRIES
        )

    base_count = F.theta_sketch_estimate("before")
    next_count = F.theta_sketch_estimate("after")
    overlap_count = F.theta_sketch_estimate(F.theta_intersection("before", "after"))
    return (
        with_check_in(
            guest_bookings(bookings).filter(in_year("srch_ci", base_year, next_year))
        )
        .groupBy("hotel_id")
        .agg(
            build_year_sketch(base_year).alias("before"),
            build_year_sketch(next_year).alias("after"),
        )
        .select(
            "hotel_id",
            base_count.alias(f"guests_{base_year}"),
            next_count.alias(f"guests_{next_year}"),
            F.least(overlap_count, base_count, next_count).alias("returning_guests"),
        )
    )
