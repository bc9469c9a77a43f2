"""Booking lead time statistics per hotel."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.bookings.dates import with_booked_at, with_check_in
from staylens.functions.dates import utc_date


def lead_days() -> Column:
    """Return the number of days from the UTC date of `booked_at` to `check_in`."""
    return F.datediff("check_in", utc_date(F.col("booked_at")))


def lead_time_profile(
    bookings: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute the mean and exact nearest-rank percentiles of non-negative lead times per hotel.

    Uses a histogram with one row per hotel and lead time, regardless of booking volume.
    """
    days, count = F.col("lead_days"), F.col("count")
    parsed = with_check_in(
        with_booked_at(bookings.filter(F.col("hotel_id").isNotNull()))
    )
    valid_bookings = parsed.withColumn("lead_days", lead_days()).filter(days >= 0)
    histogram = valid_bookings.groupBy("hotel_id", days).count()
    window = Window.partitionBy("hotel_id")
    cumulative_counts = histogram.withColumns(
        {
            "reached": F.sum(count).over(window.orderBy(days)),
            "total": F.sum(count).over(window),
        }
    )

    def compute_percentile(percentile: int) -> Column:
        reaches_percentile = F.col("reached") * 100 >= F.col("total") * percentile
        return F.min(F.when(reaches_percentile, days)).alias(f"p{percentile}_days")

    return cumulative_counts.groupBy("hotel_id").agg(
        F.sum(count).alias("booking_count"),
        (F.sum(count * days) / F.sum(count)).alias("mean_days"),
        *map(compute_percentile, percentiles),
    )
