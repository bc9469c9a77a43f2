"""Reports on the distribution of stay types."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.bookings.dates import filter_valid_stay_dates, with_stay_dates
from staylens.functions.dates import in_year
from staylens.functions.stays import (
    STAY_COUNT_COLUMNS,
    count_stay_types,
    has_children,
    dominant_stay_type,
    stay_flags,
    sum_stay_counts,
)


def flag_stay_types(bookings: DataFrame) -> DataFrame:
    """Add the number of nights as `date_diff`, one 0/1 flag per stay type, and `with_children`."""
    nights = F.col("nights")
    return with_stay_dates(bookings).select(
        *bookings.columns,
        nights.alias("date_diff"),
        *stay_flags(nights),
        has_children(F.col("srch_children_cnt")).alias("with_children"),
    )


def year_over_year_mix_shift(
    bookings: DataFrame, base_year: int, next_year: int
) -> DataFrame:
    """Compare each hotel's booking count, dominant stay type and stay mix between two years.

    `mix_shift` is the total variation distance: 0 for identical shares, 1 for no type in common.
    """
    years = (base_year, next_year)
    nights = {year: F.when(F.col("year") == year, F.col("nights")) for year in years}
    totals = {year: F.count(nights[year]) for year in years}
    counts = {year: count_stay_types(nights[year]) for year in years}
    shares = [
        [F.try_divide(count, totals[year]) for count in counts[year]] for year in years
    ]
    l1_distance = reduce(
        operator.add, (F.abs(before - after) for before, after in zip(*shares))
    )
    return (
        filter_valid_stay_dates(
            bookings.filter(F.col("hotel_id").isNotNull() & in_year("srch_ci", *years))
        )
        .withColumn("year", F.year("check_in"))
        .groupBy("hotel_id")
        .agg(
            *(totals[year].alias(f"bookings_{year}") for year in years),
            *(
                F.when(totals[year] > 0, dominant_stay_type(counts[year])).alias(
                    f"type_{year}"
                )
                for year in years
            ),
            F.when(l1_distance > 2, 1.0).otherwise(l1_distance / 2).alias("mix_shift"),
        )
    )


def family_cube(bookings: DataFrame, hotels: DataFrame) -> DataFrame:
    """Count stays by hotel country, check-in year and presence of children, with all subtotals.

    `rolled_up` is the grouping ID: a bitmask with 4, 2 and 1 set when the respective dimension is
    rolled up. Bookings are pre-aggregated per hotel to shrink the input to the join and to the
    cube's eightfold expansion.
    """
    dimensions = ["country", "checkin_year", "with_children"]
    hotel_counts = (
        filter_valid_stay_dates(bookings)
        .groupBy(
            "hotel_id",
            F.year("check_in").alias("checkin_year"),
            has_children(F.col("srch_children_cnt")).alias("with_children"),
        )
        .agg(*count_stay_types(F.col("nights")))
    )
    return (
        hotel_counts.join(
            hotels.select(F.col("id").alias("hotel_id"), "country"), "hotel_id"
        )
        .cube(*dimensions)
        .agg(F.grouping_id().cast("int").alias("rolled_up"), *sum_stay_counts())
        .select("rolled_up", *dimensions, *STAY_COUNT_COLUMNS)
    )
