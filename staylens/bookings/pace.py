"""Booking pace: cumulative nights booked at fixed horizons before each check-in month."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.bookings.dates import filter_valid_stays, filter_valid_booking_times
from staylens.functions.dates import utc_date


def pace_by_month(
    bookings: DataFrame, horizons: Sequence[int] = (90, 30, 7, 0)
) -> DataFrame:
    """Return the nights booked before each horizon, per hotel and check-in month.

    Horizons are in days before the month starts. `share` is the fraction of its total `nights`.
    """
    month_start = F.trunc("check_in", "month")
    days_before = F.datediff(month_start, utc_date(F.col("booked_at")))

    def sum_booked_nights(horizon: int) -> Column:
        booked_nights = F.sum(
            F.when(days_before > horizon, F.col("nights")).otherwise(0)
        )
        return F.struct(
            F.lit(horizon).alias("days_before"), booked_nights.alias("booked_nights")
        )

    return (
        filter_valid_booking_times(
            filter_valid_stays(bookings.filter(F.col("hotel_id").isNotNull()))
        )
        .groupBy("hotel_id", month_start.alias("checkin_month"))
        .agg(
            F.sum("nights").alias("nights"),
            F.array(*map(sum_booked_nights, horizons)).alias("curve"),
        )
        .select("hotel_id", "checkin_month", "nights", F.inline("curve"))
        .withColumn("share", F.col("booked_nights") / F.col("nights"))
    )
