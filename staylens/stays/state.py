"""Per-hotel stay state: booking counts by stay type, and the most popular type.

The initial state covers a base year. The final state adds the next year's bookings to it. All
aggregations accept batch or streaming DataFrames; streams keep one small state row per group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens import schemas
from staylens.bookings.dates import filter_valid_booking_times, with_stay_dates
from staylens.functions.dates import in_year
from staylens.functions.stays import (
    STAY_COUNT_COLUMNS,
    STAY_TYPES,
    count_stay_types,
    has_children,
    dominant_stay_type,
    sum_stay_counts,
)
from staylens.operators.joins import stream_lookup_join
from staylens.sources.batch_folder import BATCH_ID_COL, BatchFolder

# The two years that jobs compare by default.
BASE_YEAR = 2016
NEXT_YEAR = 2017


def _with_most_popular(
    df: DataFrame, count_columns: Sequence[str], suffix: str = ""
) -> DataFrame:
    return df.withColumns(
        {
            f"most_popular_stay_cnt{suffix}": F.greatest(*count_columns),
            f"most_popular_stay_type{suffix}": dominant_stay_type(count_columns),
        }
    )


def _count_stays(
    stays: DataFrame, keys: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    nights = F.col("nights")
    counts = stays.groupBy(*keys).agg(
        F.sum(nights).alias("durationSum"), *count_stay_types(nights), *extra_aggs
    )
    return _with_most_popular(counts, STAY_COUNT_COLUMNS)


def _with_processing_time(df: DataFrame, duration: str) -> tuple[DataFrame, Column]:
    """Add the batch timestamp as `seen_at` and return the DataFrame with its window expression.

    In update mode, the watermark evicts expired windows from the state store.
    """
    timestamped = df.withColumn("seen_at", F.current_timestamp()).withWatermark(
        "seen_at", duration
    )
    return timestamped, F.window("seen_at", duration)


def _with_window_start(windowed: DataFrame) -> DataFrame:
    return windowed.withColumn("window", F.col("window.start")).withColumnRenamed(
        "window", "window_start"
    )


def initial_state(
    enriched: DataFrame, base_year: int, window_duration: str | None = None
) -> DataFrame:
    """Compute each hotel's state from bookings that check in during the base year.

    With a `window_duration` such as "10 minutes", return one row per hotel and processing-time
    window, including the time at which the window's last booking was processed.
    """
    bookings = enriched.filter(in_year("srch_ci", base_year))
    if window_duration:
        counts = counts_by_processing_time(bookings, window_duration)
    else:
        counts = _count_stays(with_stay_dates(bookings), ["hotel_id"])
    return counts.withColumnRenamed("hotel_id", "group_hotel_id")


def sum_over_windows(windowed: DataFrame) -> DataFrame:
    """Aggregate a windowed `initial_state` to one row per hotel, with its window count and range."""
    return windowed.groupBy("group_hotel_id").agg(
        F.sum("durationSum").alias("durationSum"),
        *sum_stay_counts(),
        F.count("*").alias("window_count"),
        F.min("window_start").alias("first_window_start"),
        F.max("window_start").alias("last_window_start"),
    )


def state_bookings(bookings: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Inner join bookings with one snapshot of the initial state on `hotel_id`."""
    state = snapshot.withColumn("hotel_id", F.col("group_hotel_id"))
    projected = bookings.select(schemas.field_names(schemas.NARROW_BOOKING))
    joined = stream_lookup_join(projected, state, "hotel_id")
    return joined.select(schemas.field_names(schemas.STATE_BOOKING))


def final_state(bookings: DataFrame, window_duration: str | None = None) -> DataFrame:
    """Count each hotel's `state_bookings` rows by stay type and add its base-year counts once.

    With a `window_duration` such as "2 minutes", return one row per hotel and processing-time
    window, adding only the bookings processed in that window to the base-year counts.
    """
    keys = [F.col("hotel_id")]
    if window_duration:
        bookings, window = _with_processing_time(bookings, window_duration)
        keys.append(window)
    merged_counts = [
        (F.max(base) + streamed).alias(name)
        for name, base, streamed in zip(
            STAY_TYPES, STAY_COUNT_COLUMNS, count_stay_types(F.col("nights"))
        )
    ]
    children_count = F.sum("srch_children_cnt")
    merged = (
        with_stay_dates(bookings)
        .groupBy(*keys)
        .agg(
            *merged_counts,
            children_count.alias("children_cnt"),
            has_children(children_count).alias("with_children"),
        )
    )
    state = _with_most_popular(merged, STAY_TYPES, "_new")
    return _with_window_start(state) if window_duration else state


def read_state_snapshots(snapshots: BatchFolder) -> DataFrame:
    """Read all state snapshots with their `batch_id`, flagging the latest with `is_latest`."""
    batch_ids = snapshots.batch_ids()
    is_latest = F.col(BATCH_ID_COL) == max(batch_ids, default=0)
    return snapshots.read(batch_ids).withColumn("is_latest", is_latest)


def counts_by_booking_time(
    bookings: DataFrame, duration: str = "10 minutes"
) -> DataFrame:
    """Count stays per hotel and tumbling booking-time window. Late data is never dropped."""
    stays = with_stay_dates(
        filter_valid_booking_times(bookings.filter(F.col("hotel_id").isNotNull()))
    )
    keys = ["hotel_id", F.window("booked_at", duration)]
    return _with_window_start(
        _count_stays(stays, keys, F.max("booked_at").alias("last_booked"))
    )


def counts_by_processing_time(
    bookings: DataFrame, duration: str = "10 minutes"
) -> DataFrame:
    """Count stays per hotel and tumbling processing-time window."""
    timestamped, window = _with_processing_time(
        bookings.filter(F.col("hotel_id").isNotNull()), duration
    )
    last_seen = F.max("seen_at").alias("last_seen")
    return _with_window_start(
        _count_stays(with_stay_dates(timestamped), ["hotel_id", window], last_seen)
    )
