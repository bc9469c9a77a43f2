"""Structured Streaming jobs over raw bookings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylens.bookings.dates import is_checkin, filter_valid_booking_times
from staylens.operators.frequent import merge_counts
from staylens.operators.joins import stream_lookup_join
from staylens.scratch import cached
from staylens.sources.batch_folder import BatchFolder
from staylens.sources.files import Files
from staylens.streaming.runner import StreamRunner

_COUNTER_SCHEMA = "hotel_id bigint, estimate bigint, total bigint"


def start_deduplication(
    bookings: DataFrame, target: BatchFolder, runner: StreamRunner
) -> StreamingQuery:
    """Write each distinct row to `target` once, no matter how late its duplicates arrive.

    `dropDuplicates` would shuffle every duplicate of a row to the same task, whereas an aggregation
    combines them before the shuffle. A row is new if its first and last batch timestamps are equal.
    There is no watermark, so the on-disk state retains one entry per distinct row.
    """
    distinct_rows = (
        bookings.withColumn("batch_time", F.current_timestamp())
        .groupBy(bookings.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )

    def append_new_rows(batch_df: DataFrame, batch_id: int) -> None:
        target.write(batch_df.filter("is_new").drop("is_new"), batch_id)

    return runner.on_changed_rows(distinct_rows, append_new_rows)


def sliding_country_checkins(
    bookings: DataFrame,
    hotels: DataFrame,
    backlog: DataFrame | None = None,
    window_duration: str = "7 days",
    slide_duration: str = "1 day",
) -> DataFrame:
    """Count check-ins per hotel country in sliding windows of booking time, keeping late data.

    `backlog` is a static DataFrame of existing bookings. It is read only if `hotels` is too large
    to broadcast, to detect skewed hotel ids that must be spread across multiple tasks.
    """
    checkins = filter_valid_booking_times(bookings.filter(is_checkin())).select(
        "hotel_id", "booked_at"
    )
    hotel_countries = hotels.select(F.col("id").alias("hotel_id"), "country")
    return (
        stream_lookup_join(checkins, hotel_countries, "hotel_id", backlog)
        .groupBy(F.window("booked_at", window_duration, slide_duration), "country")
        .agg(F.count("*").alias("checkin_count"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "country",
            "checkin_count",
        )
    )


class HeavyHitterHotels:
    """Tracks heavy-hitter hotels by booking count using a fixed number of counters.

    Hotels with at least `2 * share` of all bookings are always reported, and those below `share`
    never are. Estimates undercount by at most `share / 2` of all bookings.
    """

    def __init__(self, spark: SparkSession, folder: Files, share: float = 0.001):
        self.share = share
        self.counters = int(2 / share) + 1
        self.summaries = BatchFolder(spark, folder, _COUNTER_SCHEMA)

    def add(self, bookings: DataFrame, batch_id: int) -> None:
        """Idempotently merge a micro-batch into the summary. Compatible with `foreachBatch`."""
        if self.summaries.has(batch_id):
            return
        previous = self.summaries.latest(up_to=batch_id - 1)
        hotel_counts = (
            bookings.filter(F.col("hotel_id").isNotNull()).groupBy("hotel_id").count()
        )
        with cached(hotel_counts) as counts:
            self.summaries.write(
                merge_counts(previous, counts, "hotel_id", self.counters), batch_id
            )

    def report(self) -> DataFrame:
        """Return the heavy-hitter hotels across all batches processed so far."""
        heavy_hitters = self.summaries.latest().filter(
            F.col("estimate") >= self.share * F.col("total")
        )
        return heavy_hitters.toDF("hotel_id", "booking_estimate", "total_bookings")
