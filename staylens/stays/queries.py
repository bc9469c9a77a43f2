"""Entry points for running the stay jobs on a data directory.

Output and streaming checkpoints are written to `work_dir`, or to a scratch directory by default.

A query for a single stay-state stage runs that stage as a stream. Its input, normally persisted by
upstream stages, is backfilled in one batch run of the same transformations.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens import schemas
from staylens.functions.dates import real_date
from staylens.hotels.messages import hotel_messages
from staylens.session import get_shuffle_partitions, run_concurrently
from staylens.sources import paths
from staylens.sources.batch_folder import BATCH_ID_COL, BatchFolder
from staylens.sources.tables import Tables
from staylens.sources.topics import MESSAGE_ORDER, MessageTable
from staylens.stays import mix, stages, state, temperature
from staylens.stays.backfill import BackfillInputs
from staylens.stays.current_weather import CurrentHotelWeather
from staylens.stays.recent_weather import END_OF_STREAM, MESSAGE_DAY
from staylens.stays.state import BASE_YEAR, NEXT_YEAR
from staylens.stays.waiting import PendingBookingBuffer
from staylens.streaming.backlog import snapshot_and_read, upsert_and_read
from staylens.streaming.workspace import Workspace
from staylens.weather.messages import daily_means, start_averaging, means_above_freezing
from staylens.weather.series import daily_weather

_STAY_COLUMNS = ["id", "hotel_id", "srch_ci", "srch_co"]


def _backfill(spark: SparkSession, data_dir: str) -> BackfillInputs:
    tables = Tables(spark, data_dir)
    return BackfillInputs(
        tables.read("bookings"),
        tables.messages("hotel_topic"),
        tables.messages("weather_topic"),
    )


def _publish_means(tables: Tables, workspace: Workspace) -> MessageTable:
    averages = MessageTable(workspace / "weather_averages")
    readings = tables.topic("weather_topic").stream(tables.spark)
    start_averaging(
        readings, averages, workspace.runner("weather_averages")
    ).awaitTermination()
    return averages


def initial_stay_state_stream(
    spark: SparkSession, data_dir: str, base_year: int = BASE_YEAR
) -> DataFrame:
    """Compute each hotel's base-year stay counts from the stream of weather-enriched bookings."""
    workspace = Workspace.open(spark)
    enriched = workspace / "booking_weather"
    enriched.overwrite(_backfill(spark, data_dir).booking_weather(base_year))
    return snapshot_and_read(
        stages.initial_state(spark, enriched, base_year), workspace, "initial_state"
    )


def initial_state_avro_window_stream(
    spark: SparkSession,
    data_dir: str,
    base_year: int = BASE_YEAR,
    batches: int = 3,
    work_dir: str | None = None,
) -> DataFrame:
    """Stream base-year state from Avro to Avro in 10-minute processing-time windows and sum it."""
    workspace = Workspace.open(spark, work_dir, "avro")
    num_partitions = get_shuffle_partitions(spark)
    enriched = replace(workspace / "booking_weather", files_per_batch=num_partitions)
    if not paths.is_write_complete(spark, enriched.path):
        bookings = _backfill(spark, data_dir).booking_weather()
        enriched.overwrite(bookings.repartition(batches * num_partitions))
    windowed = stages.initial_state(spark, enriched, base_year, "10 minutes")
    return state.sum_over_windows(
        snapshot_and_read(windowed, workspace, "initial_state")
    )


def final_stay_state_stream(
    spark: SparkSession,
    data_dir: str,
    base_year: int = BASE_YEAR,
    next_year: int = NEXT_YEAR,
) -> DataFrame:
    """Merge the next year's streamed bookings into each hotel's base-year stay counts."""
    workspace = Workspace.open(spark)
    joined = workspace / "state_bookings"
    joined.overwrite(_backfill(spark, data_dir).state_bookings(base_year, next_year))
    return snapshot_and_read(
        stages.final_state(spark, joined), workspace, "final_state"
    )


def final_stay_state_clock_window_stream(
    spark: SparkSession, data_dir: str, window: str = "2 minutes"
) -> DataFrame:
    """Compute the final stay state per processing-time window, to monitor a running stream."""
    workspace = Workspace.open(spark)
    joined = workspace / "state_bookings"
    joined.overwrite(_backfill(spark, data_dir).state_bookings(BASE_YEAR, NEXT_YEAR))
    windowed = stages.final_state(spark, joined, window)
    return upsert_and_read(
        windowed, ["hotel_id", "window_start"], workspace, "final_state"
    )


def final_stay_state_backfill(
    spark: SparkSession,
    data_dir: str,
    base_year: int = BASE_YEAR,
    next_year: int = NEXT_YEAR,
) -> DataFrame:
    """Compute the final stay state from the raw inputs in batch mode, to rebuild or audit it."""
    return state.final_state(
        _backfill(spark, data_dir).state_bookings(base_year, next_year)
    )


def stay_counts_event_window_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count stays per hotel in 10-minute windows of booking time."""
    workspace = Workspace.open(spark, work_dir)
    counts = state.counts_by_booking_time(Tables(spark, data_dir).stream("bookings"))
    return upsert_and_read(counts, ["hotel_id", "window_start"], workspace, "counts")


def stay_counts_clock_window_stream(
    spark: SparkSession,
    data_dir: str,
    window: str = "10 minutes",
    work_dir: str | None = None,
) -> DataFrame:
    """Count stays per hotel in processing-time windows, to monitor a running stream."""
    workspace = Workspace.open(spark, work_dir)
    counts = state.counts_by_processing_time(
        Tables(spark, data_dir).stream("bookings"), window
    )
    return upsert_and_read(counts, ["hotel_id", "window_start"], workspace, "counts")


def hotel_weather_interval_stream(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Join each hotel message with the next `days` daily means, running both streams to the end."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.open(spark)
    topics = tables.topic("hotel_topic"), _publish_means(tables, workspace)
    target = workspace / "recent_weather"
    runner = workspace.runner("recent_weather")
    stages.start_recent_weather(
        spark, *topics, target, runner, days, END_OF_STREAM
    ).awaitTermination()
    return target.read(spark, MESSAGE_DAY)


def booking_stay_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every booking with its number of nights, stay type flags and children flag."""
    bookings = (
        Tables(spark, data_dir)
        .read("bookings")
        .select(*_STAY_COLUMNS, "srch_children_cnt")
    )
    return mix.flag_stay_types(bookings).drop("srch_children_cnt")


def stay_mix_year_shift(
    spark: SparkSession,
    data_dir: str,
    base_year: int = BASE_YEAR,
    next_year: int = NEXT_YEAR,
) -> DataFrame:
    """Compute the year-over-year shift in each hotel's mix of stay types."""
    return mix.year_over_year_mix_shift(
        Tables(spark, data_dir).read("bookings"), base_year, next_year
    )


def family_stay_mix_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stays by country, check-in year and presence of children, with all subtotals."""
    tables = Tables(spark, data_dir)
    return mix.family_cube(tables.read("bookings"), tables.read("hotels"))


def stay_weather_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each booking with the published daily mean temperatures from check-in to check-out."""
    tables = Tables(spark, data_dir)
    return temperature.means_during_stays(
        tables.read("bookings").select(_STAY_COLUMNS),
        hotel_messages(tables.messages("hotel_topic")),
        means_above_freezing(tables.messages("weather_topic")),
    )


def _bookings_hotels_daily(spark: SparkSession, data_dir: str) -> tuple[DataFrame, ...]:
    tables = Tables(spark, data_dir)
    return (
        tables.read("bookings"),
        tables.read("hotels"),
        daily_weather(tables.read("weather")),
    )


def stay_temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stay's mean temperature and the change from its first to its last day."""
    bookings, hotels, daily = _bookings_hotels_daily(spark, data_dir)
    return temperature.temperature_trends(bookings.select(_STAY_COLUMNS), hotels, daily)


def checkin_weather_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each booking with its hotel's latest temperature in the week up to check-in."""
    bookings, hotels, daily = _bookings_hotels_daily(spark, data_dir)
    checkins = bookings.select("id", "hotel_id", "srch_ci")
    return temperature.latest_known_temperature(checkins, hotels, daily)


def stay_mix_by_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stays per country and five-degree bucket of check-in temperature."""
    return temperature.mix_by_temperature(*_bookings_hotels_daily(spark, data_dir))


def demand_temperature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate daily check-ins with daily temperature in each geohash cell."""
    return temperature.demand_by_temperature(*_bookings_hotels_daily(spark, data_dir))
