"""Individual stay-state stages, each reading the persisted output of upstream stages.

The joins append to a folder and re-read their static side in every micro-batch. The initial and
final states are saved as one snapshot per batch. Appended rows are never updated;
`plans.stay_state` runs all stages in a form that also propagates updates.
"""

from contextlib import ExitStack
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from staylens import schemas
from staylens.scratch import scratch_table
from staylens.sources.batch_folder import BatchFolder
from staylens.sources.files import Files
from staylens.sources.topics import Topic
from staylens.stays import enrichment, state
from staylens.stays.hotel_weather import HotelWeather
from staylens.stays.recent_weather import (
    END_OF_STREAM,
    CompletenessWatermark,
    matchable_means,
    means_after_messages,
    message_coverage_spans,
)
from staylens.streaming.runner import StreamRunner

# Minimum shards per cell in a stream-stream join, as any cell may become a hot key after startup.
MIN_SHARDS = 4


def start_recent_weather(
    spark: SparkSession,
    hotel_topic: Topic,
    averages_topic: Topic,
    target: Files,
    runner: StreamRunner,
    days: int = 30,
    complete_until: date | None = None,
    min_shards: int = MIN_SHARDS,
) -> StreamingQuery:
    """Append each hotel message joined with the final daily means of the next `days` days.

    `complete_until` declares that the topics already contain all data before that day. The backlog
    is then processed before the watermark advances, so none of it is dropped as late. A first run
    thus sees all messages for that period and keeps no state for means that none of them can match.
    A restart cannot prune this way: its state may hold messages that have expired from the topic.
    """
    completeness = CompletenessWatermark(
        spark, Files(runner.checkpoint) / "complete_until"
    )
    backlog = enrichment.located_hotels(hotel_topic.read(spark))
    hot_keys = runner.hot_keys(backlog, "geoHash", min_shards)
    streams = hotel_topic.stream(spark), averages_topic.stream(spark)
    build_join = partial(means_after_messages, *streams, hot_keys, completeness, days)
    if complete_until:
        with ExitStack() as stack:
            if runner.batches_done(spark):
                catch_up = build_join()
            else:
                spans = stack.enter_context(
                    scratch_table(message_coverage_spans(backlog, days), "spans")
                )
                catch_up = build_join(
                    lambda means: matchable_means(means, spans, days, complete_until)
                )
            if complete_until == END_OF_STREAM and not runner.interval:
                return _append_and_finalize(catch_up, completeness, target, runner)
            replace(runner, interval=None).append(catch_up, target).awaitTermination()
        completeness.declare(complete_until)
    return runner.append(build_join(), target)


def _append_and_finalize(
    joined: DataFrame,
    completeness: CompletenessWatermark,
    target: Files,
    runner: StreamRunner,
) -> StreamingQuery:
    """Drain bounded input and declare end of stream in one run, so state is loaded only once."""
    query = replace(runner, interval="0 seconds").append(joined, target)
    try:
        query.processAllAvailable()
        completeness.declare(END_OF_STREAM)
        query.processAllAvailable()
    finally:
        query.stop()
    return query


def start_booking_weather(
    bookings: DataFrame,
    hotel_weather: HotelWeather,
    target: BatchFolder,
    runner: StreamRunner,
) -> StreamingQuery:
    """Append streamed clean bookings enriched with their hotel and check-in day mean temperature."""

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        target.write(
            enrichment.booking_weather(batch, hotel_weather.for_bookings(batch)),
            batch_id,
        )

    return runner.on_new_rows(bookings, append_batch)


def initial_state(
    spark: SparkSession,
    enriched: Files,
    base_year: int,
    window_duration: str | None = None,
) -> DataFrame:
    """Compute each hotel's base-year stay counts from the output of `start_booking_weather`."""
    bookings = enriched.stream(spark, schemas.BOOKING_WEATHER, nested=True)
    return state.initial_state(bookings, base_year, window_duration)


def start_state_bookings(
    bookings: DataFrame,
    snapshots: BatchFolder,
    target: BatchFolder,
    runner: StreamRunner,
) -> StreamingQuery:
    """Append streamed clean bookings joined with the latest snapshot of `initial_state`."""

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        target.write(state.state_bookings(batch, snapshots.latest()), batch_id)

    return runner.on_new_rows(bookings, append_batch)


def final_state(
    spark: SparkSession, joined: Files, window_duration: str | None = None
) -> DataFrame:
    """Compute each hotel's two-year stay counts from the output of `start_state_bookings`."""
    return state.final_state(
        joined.stream(spark, schemas.STATE_BOOKING, nested=True), window_duration
    )
