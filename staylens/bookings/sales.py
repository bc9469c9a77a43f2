"""Monthly sales by point-of-sale site and marketing channel."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.bookings.dates import (
    booking_month,
    filter_valid_stays,
    filter_valid_booking_times,
)


def sales_by_channel(bookings: DataFrame) -> DataFrame:
    """Aggregate valid stays by booking month, site and channel, with YoY growth in room nights.

    A null site or channel forms its own group. Null or negative room counts are treated as zero.
    """

    def compute_share(flag_col: str) -> Column:
        return F.count_if(F.col(flag_col) == 1) / F.count("*")

    room_nights = F.col("nights").cast("bigint") * F.greatest("srch_rm_cnt", F.lit(0))
    month_index = 12 * F.year("booking_month") + F.month("booking_month")
    channel_window = Window.partitionBy("site_name", "channel").orderBy(month_index)
    prior_year_room_nights = F.max("room_nights").over(
        channel_window.rangeBetween(-12, -12)
    )
    return (
        filter_valid_booking_times(filter_valid_stays(bookings))
        .groupBy(booking_month(), "site_name", "channel")
        .agg(
            F.count("*").alias("stays"),
            F.count_distinct("user_id").alias("guests"),
            F.sum(room_nights).alias("room_nights"),
            compute_share("is_mobile").alias("mobile_share"),
            compute_share("is_package").alias("package_share"),
        )
        .withColumn(
            "room_nights_growth",
            F.try_divide("room_nights", prior_year_room_nights) - 1,
        )
    )
