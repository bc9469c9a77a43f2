"""Sessionization of each guest's bookings by inactivity gap.

Spark's session windows send all of a guest's rows to one task, and an agency account may never go
idle. To limit this skew, bookings are pre-aggregated into time buckets (`slot`) as long as the gap.
All of a guest's bookings in a bucket belong to the same session, so the window function needs at
most one row per guest and bucket.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.bookings.dates import filter_valid_booking_times
from staylens.functions.dates import time_bucket
from staylens.sources.files import Files
from staylens.sources.keyed_table import KeyedTable, SummaryTable

ACTIVITY_SCHEMA = """
    user_id int, slot bigint, hotel_id bigint,
    first_booked timestamp, last_booked timestamp, booking_count bigint
"""
SESSION_SCHEMA = """
    user_id int, session_start timestamp, last_booked timestamp,
    booking_count bigint, hotel_count bigint
"""


def aggregate_activity(bookings: DataFrame, gap_minutes: int) -> DataFrame:
    """Aggregate bookings into one `ACTIVITY_SCHEMA` row per guest, time bucket and hotel."""
    slot = time_bucket(F.col("booked_at"), 60 * gap_minutes).alias("slot")
    return (
        filter_valid_booking_times(bookings.filter(F.col("user_id").isNotNull()))
        .groupBy("user_id", slot, "hotel_id")
        .agg(
            F.min("booked_at").alias("first_booked"),
            F.max("booked_at").alias("last_booked"),
            F.count("*").alias("booking_count"),
        )
    )


def sessionize(activity: DataFrame, gap_minutes: int) -> DataFrame:
    """Group activity into sessions, returning one `SESSION_SCHEMA` row per session.

    A gap of exactly `gap_minutes` does not end a session.
    """
    user_window = Window.partitionBy("user_id").orderBy("slot")
    gap_seconds = F.unix_seconds("first") - F.unix_seconds(
        F.lag("last").over(user_window)
    )
    new_session_start = F.when(gap_seconds <= 60 * gap_minutes, None).otherwise(
        F.col("first")
    )
    slots = (
        activity.groupBy("user_id", "slot")
        .agg(F.min("first_booked").alias("first"), F.max("last_booked").alias("last"))
        .withColumn("opening", new_session_start)
        .select(
            "user_id", "slot", F.max("opening").over(user_window).alias("session_start")
        )
    )
    return (
        activity.join(slots, ["user_id", "slot"])
        .groupBy("user_id", "session_start")
        .agg(
            F.max("last_booked").alias("last_booked"),
            F.sum("booking_count").alias("booking_count"),
            F.count_distinct("hotel_id").alias("hotel_count"),
        )
    )


class GuestSessions:
    """A persisted session table that stays correct with arbitrarily late-arriving bookings."""

    def __init__(self, spark: SparkSession, folder: Files, gap_minutes: int = 30):
        self.pause_minutes = gap_minutes
        self.table = KeyedTable(spark, folder / "sessions", SESSION_SCHEMA, ["user_id"])
        merge_funcs = {
            "first_booked": F.min,
            "last_booked": F.max,
            "booking_count": F.sum,
        }
        self._activity = SummaryTable(
            spark,
            folder / "activity",
            ACTIVITY_SCHEMA,
            merge_funcs,
            bucket_by="user_id",
        )

    def add(self, bookings: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch idempotently and recompute the sessions of affected guests.

        All of a guest's existing sessions are replaced, because a late booking may merge them or
        shift their boundaries. Can be used as a `foreachBatch` callback.
        """
        if self.table.has(batch_id):
            return
        self._activity.add(aggregate_activity(bookings, self.pause_minutes), batch_id)
        activity = self._activity.groups_touched_by(batch_id)
        self.table.upsert(sessionize(activity, self.pause_minutes), batch_id)
