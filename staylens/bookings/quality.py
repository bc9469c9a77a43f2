"""Booking data quality: deduplicate by id and quarantine invalid rows with a rejection reason."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.bookings.dates import is_checkin, with_booked_at, with_stay_dates
from staylens.functions.stays import is_valid_stay
from staylens.operators.rows import union_all
from staylens.sources.files import Files

OK = "ok"
ACCEPTED = "accepted"
QUARANTINE = "quarantine"


def latest_versions(bookings: DataFrame) -> DataFrame:
    """Return the latest record per id by booking time, with the id's row count as `copies`.

    Unparseable booking times rank lowest. Ties are broken by the greatest check-in, check-out and
    remaining columns, in that order, so the result does not depend on arrival order.
    """
    date_cols = ["srch_ci", "srch_co"]
    other_cols = [name for name in bookings.columns if name not in ("id", *date_cols)]
    return (
        with_booked_at(bookings.filter(F.col("id").isNotNull()))
        .groupBy("id")
        .agg(
            F.max(F.struct("booked_at", *date_cols, *other_cols)).alias("latest"),
            F.count("*").alias("copies"),
        )
        .select("id", "latest.*", "copies")
        .select(*bookings.columns, "copies")
    )


def write_latest_versions(
    bookings: DataFrame, target: Files, null_id_target: Files
) -> DataFrame:
    """Write and return the latest record per id. Rows with a null id go to `null_id_target`."""
    null_id_target.write(bookings.filter(F.col("id").isNull()))
    return target.write(latest_versions(bookings))


def validate(bookings: DataFrame, hotels: DataFrame) -> DataFrame:
    """Add a `status` column with the first failed validation rule, or 'ok' if all pass."""
    status = (
        F.when(F.col("hotel_id").isNull(), "no_hotel")
        .when(F.col("registered_id").isNull(), "unknown_hotel")
        .when(~is_checkin(), "missing_date")
        .when(F.col("nights").isNull(), "bad_date")
        .when(~is_valid_stay(F.col("nights")), "erroneous_stay")
        .otherwise(OK)
    )
    hotel_ids = hotels.select(F.col("id").alias("registered_id"))
    joined = bookings.join(
        hotel_ids, F.col("hotel_id") == F.col("registered_id"), "left"
    )
    return with_stay_dates(joined).select(*bookings.columns, status.alias("status"))


def write_validated(
    validated: DataFrame, folder: Files, report_target: Files
) -> DataFrame:
    """Split bookings into the folder's `ACCEPTED` and `QUARANTINE` tables in a single pass.

    Writes row counts per status to `report_target` and returns the union of both stored tables.
    """
    table_name = F.when(F.col("status") == OK, ACCEPTED).otherwise(QUARANTINE)
    stored = union_all(
        folder.write_split(validated, table_name, [ACCEPTED, QUARANTINE])
    )
    report_target.write(stored.groupBy("status").agg(F.count("*").alias("row_count")))
    return stored
