"""Parse booking dates and timestamps, which the source files store as unvalidated strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.dates import real_date, parse_timestamp, utc_date
from staylens.functions.stays import is_valid_stay
from staylens.operators.rows import with_computed


def is_checkin() -> Column:
    """Return whether a booking counts as a check-in: both dates are non-null, even if invalid."""
    return F.col("srch_ci").isNotNull() & F.col("srch_co").isNotNull()


def with_check_in(bookings: DataFrame) -> DataFrame:
    """Add the `check_in` date, which is null if `srch_ci` cannot be parsed."""
    return with_computed(bookings, check_in=real_date("srch_ci"))


def with_stay_dates(bookings: DataFrame) -> DataFrame:
    """Add the `check_in` and `check_out` dates and the number of `nights` between them."""
    parsed = with_computed(
        bookings, check_in=real_date("srch_ci"), check_out=real_date("srch_co")
    )
    return parsed.withColumn("nights", F.datediff("check_out", "check_in"))


def with_booked_at(bookings: DataFrame) -> DataFrame:
    """Add the `booked_at` timestamp, which is null if `date_time` cannot be parsed."""
    return with_computed(bookings, booked_at=parse_timestamp("date_time"))


def filter_valid_stay_dates(bookings: DataFrame) -> DataFrame:
    """Keep bookings where both stay dates are valid, adding the `with_stay_dates` columns."""
    return with_stay_dates(bookings).filter(F.col("nights").isNotNull())


def filter_valid_stays(bookings: DataFrame) -> DataFrame:
    """Keep bookings with a valid length of stay, adding the `with_stay_dates` columns."""
    return with_stay_dates(bookings).filter(is_valid_stay(F.col("nights")))


def filter_valid_booking_times(bookings: DataFrame) -> DataFrame:
    """Keep bookings with a valid booking timestamp, adding it as `booked_at`."""
    return with_booked_at(bookings).filter(F.col("booked_at").isNotNull())


def booking_month() -> Column:
    """Truncate `booked_at` to the first day of its month in UTC."""
    return F.trunc(utc_date(F.col("booked_at")), "month").alias("booking_month")
