"""Guest retention, with cohorts defined by first booking month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.bookings.dates import booking_month, filter_valid_booking_times


def cohort_retention(bookings: DataFrame) -> DataFrame:
    """Compute active `guests` and retention rate (`share`) per `cohort_month` and `months_later`.

    Bookings are first deduplicated by guest and month, so an agency counts like any other guest.
    """
    month = booking_month().alias("month")
    guest_months = (
        filter_valid_booking_times(bookings)
        .select("user_id", month)
        .dropna()
        .distinct()
    )
    months_later = F.round(F.months_between("month", "cohort_month")).cast("int")
    cohort_size = F.max("guests").over(Window.partitionBy("cohort_month"))
    return (
        guest_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_month", months_later.alias("months_later"))
        .agg(F.count("*").alias("guests"))
        .withColumn("share", F.col("guests") / cohort_size)
    )
