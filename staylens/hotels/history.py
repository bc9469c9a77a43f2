"""Hotel version history and point-in-time lookups, both built on `messages.hotel_events` rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.bookings.dates import with_booked_at
from staylens.hotels.messages import DETAIL_COLUMNS
from staylens.operators.as_of import EVENT, as_of_join
from staylens.operators.ordered import (
    with_balanced_slices,
    last_of,
    sum_of,
    with_preceding_aggregate,
)
from staylens.scratch import materialize
from staylens.sources.topics import MESSAGE_ORDER


def version_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 hotel history. A version is valid until the next change or deletion."""
    details = F.col("details")
    sliced = with_balanced_slices(events, ["id"], MESSAGE_ORDER)
    lagged = with_preceding_aggregate(
        sliced, ["id"], MESSAGE_ORDER, "before", last_of(F.struct(details))
    )
    changes = materialize(
        lagged.filter(~details.eqNullSafe(F.col("before.details"))).drop("before"),
        "changes",
    )
    is_new_version = details.isNotNull()
    numbered = with_preceding_aggregate(
        changes, ["id"], MESSAGE_ORDER, "opened", sum_of(is_new_version.cast("int"))
    )

    # Each change closes the previous version, unless an earlier change already closed it.
    version_starts = numbered.filter(is_new_version).select(
        "id",
        (F.col("opened") + 1).alias("number"),
        details,
        F.col("msg_time").alias("valid_from"),
    )
    version_ends = numbered.groupBy("id", F.col("opened").alias("number")).agg(
        F.min("msg_time").alias("valid_to")
    )
    return version_starts.join(version_ends, ["id", "number"], "left").select(
        "id",
        F.col("number").cast("int").alias("version_no"),
        "details.*",
        "valid_from",
        "valid_to",
    )


def with_hotel_as_of_booking(bookings: DataFrame, events: DataFrame) -> DataFrame:
    """Add the hotel details as of booking time, and their publish time as `known_since`.

    The added columns are null if the hotel was unknown or deleted at that time, or if the booking
    time cannot be parsed.
    """
    event = F.col(EVENT)
    joined = as_of_join(
        with_booked_at(bookings),
        events.withColumnRenamed("id", "hotel_id"),
        "hotel_id",
        "booked_at",
        MESSAGE_ORDER,
    )
    return joined.select(
        *bookings.columns,
        *(event["details"][name].alias(name) for name in DETAIL_COLUMNS),
        F.when(event["details"].isNotNull(), event["msg_time"]).alias("known_since"),
    )
