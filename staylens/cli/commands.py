"""CLI command handlers. Each one sets up its sources and sinks and runs a job."""

from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from staylens import schemas
from staylens.bookings import by_month
from staylens.bookings.clean import CleanBookingStore, stream_clean_bookings
from staylens.bookings.idle import IdleDaysLedger
from staylens.hotels.register import publish_sample
from staylens.plans.booking_batch import LOCATION_COLUMNS, BookingBatchJob
from staylens.plans.stay_state import StayStateJob, StayStateSettings
from staylens.plans.warehouse import profile_tables, set_up_warehouse
from staylens.registry import all_queries
from staylens.sources.avro_deliveries import load_deliveries
from staylens.sources.batch_folder import BATCH_ID_COL, BatchFolder
from staylens.sources.catalog import Database
from staylens.sources.files import Files
from staylens.sources.keyed_table import KeyedTable
from staylens.sources.lines import read_lines, stream_lines
from staylens.sources.topics import open_topic
from staylens.stays import stages, state
from staylens.stays.current_weather import CurrentHotelWeather
from staylens.stays.hotel_weather import HotelWeather
from staylens.stays.waiting import PendingBookingBuffer
from staylens.streaming.runner import StreamRunner
from staylens.streaming.workspace import Workspace
from staylens.ticks import feed, windows
from staylens.weather import messages, storage

Action = Callable[[SparkSession, Namespace], None]

_BOOKING_FORMAT_OPTIONS = ("--bookings-format", "--bookings-schema")
_STREAM_SINK_OPTIONS = ("--output", "--checkpoint")
_SNAPSHOT_OPTIONS = ("--format", "--max-files")
_TRIGGER_OPTIONS = ("--interval", "--files-per-batch")


@dataclass(frozen=True)
class Command:
    """A command handler and the shared CLI options it accepts."""

    run: Action
    required: Sequence[str]
    optional: Sequence[str]

    @property
    def name(self) -> str:
        """The name used on the command line."""
        return self.run.__name__.replace("_", "-")


COMMANDS: list[Command] = []


def _command(
    *required: str, optional: Sequence[str] = ()
) -> Callable[[Action], Action]:
    def register(handler: Action) -> Action:
        COMMANDS.append(Command(handler, required, optional))
        return handler

    return register


def _booking_files(args: Namespace) -> Files:
    return Files(args.bookings, args.bookings_format, args.bookings_schema)


def _output(args: Namespace) -> Files:
    return Files(args.output, args.format)


def _runner(args: Namespace) -> StreamRunner:
    return StreamRunner(args.checkpoint, args.interval)


def _input_files(path: str, args: Namespace) -> Files:
    return Files(path, args.format, files_per_batch=args.files_per_batch)


def _save_snapshots(stream: DataFrame, args: Namespace) -> None:
    snapshots = BatchFolder(
        stream.sparkSession, _output(args), stream.schema, args.max_files
    )
    _runner(args).on_all_rows(stream, snapshots.write).awaitTermination()


@_command(
    "--hotel-csv",
    "--bookings",
    "--weather",
    "--location",
    optional=[*_BOOKING_FORMAT_OPTIONS, "--database", "--rows"],
)
def warehouse(spark: SparkSession, args: Namespace) -> None:
    """Create catalog tables for hotels, bookings, weather and date-partitioned weather."""
    database = Database(spark, args.database, args.location)
    hotel_lines = read_lines(spark, args.hotel_csv)
    set_up_warehouse(database, hotel_lines, _booking_files(args), Files(args.weather))
    profile_tables(database).show(args.rows)


@_command(
    "--bookings", "--bookings-schema", "--location", optional=["--database", "--rows"]
)
def load_avro(spark: SparkSession, args: Namespace) -> None:
    """Load Avro booking deliveries with a reader schema and show incompatible files."""
    database = Database(spark, args.database, args.location)
    load_deliveries(database, "delivered_booking", args.bookings, args.bookings_schema)
    database.table("delivered_booking_rejected").show(args.rows, truncate=False)


@_command("--weather", "--day", "--topic")
def publish_weather_day(spark: SparkSession, args: Namespace) -> None:
    """Publish one day of the date-partitioned weather table."""
    weather = storage.read_date_partitions(spark, Files(args.weather))
    messages.publish_day(weather, args.day, open_topic(args.topic))


@_command("--weather", "--topic", "--rejects")
def publish_weather_feed(spark: SparkSession, args: Namespace) -> None:
    """Publish weather records with their geohash in the format weather-averages expects."""
    weather = storage.read_weather_files(spark, Files(args.weather))
    messages.publish_as_feed(weather, open_topic(args.topic), Files(args.rejects))


@_command("--hotels", "--topic", optional=["--size"])
def publish_hotels(spark: SparkSession, args: Namespace) -> None:
    """Publish the hotels with the lowest IDs."""
    publish_sample(
        Files(args.hotels).read(spark, schemas.HOTEL), open_topic(args.topic), args.size
    )


@_command(
    "--bookings",
    "--hotel-topic",
    "--output",
    optional=[*_BOOKING_FORMAT_OPTIONS, "--format", "--rows"],
)
def booking_batch(spark: SparkSession, args: Namespace) -> None:
    """Write idle days, check-ins by city and country, and the clean bookings."""
    job = BookingBatchJob(
        _booking_files(args), open_topic(args.hotel_topic), _output(args)
    )
    job.run(spark)
    for location_col in LOCATION_COLUMNS:
        job.report(spark, location_col).orderBy("checkin_count", ascending=False).show(
            args.rows
        )


@_command(
    "--delivery",
    "--delivery-no",
    "--output",
    optional=[*_BOOKING_FORMAT_OPTIONS, "--format", "--rows"],
)
def booking_delivery(spark: SparkSession, args: Namespace) -> None:
    """Merge a delivery into the stored idle days and clean bookings, and show affected hotels."""
    files = Files(args.delivery, args.bookings_format, args.bookings_schema)
    delivery = files.read(spark, schemas.BOOKING, nested=True)
    CleanBookingStore(spark, _output(args)).apply(delivery, args.delivery_no).show(
        args.rows
    )


@_command(
    "--bookings",
    *_STREAM_SINK_OPTIONS,
    optional=[*_BOOKING_FORMAT_OPTIONS, "--format", *_TRIGGER_OPTIONS],
)
def idle_days(spark: SparkSession, args: Namespace) -> None:
    """Stream booking files and incrementally update each hotel's idle days."""
    files = replace(_booking_files(args), files_per_batch=args.files_per_batch)
    bookings = files.stream(spark, schemas.NARROW_BOOKING, nested=True)
    _runner(args).on_new_rows(
        bookings, IdleDaysLedger(spark, _output(args)).add
    ).awaitTermination()


@_command(
    "--bookings",
    *_STREAM_SINK_OPTIONS,
    optional=[
        *_BOOKING_FORMAT_OPTIONS,
        "--files-per-batch",
        "--rows-per-file",
        "--rows",
    ],
)
def booking_months(spark: SparkSession, args: Namespace) -> None:
    """Ingest new booking files into a folder partitioned by check-in month, then compact it."""
    files = replace(_booking_files(args), files_per_batch=args.files_per_batch)
    bookings = files.stream(spark, schemas.BOOKING, nested=True)
    folder = by_month.month_partitioned_folder(spark, args.output)
    by_month.start_ingestion(
        bookings, folder, StreamRunner(args.checkpoint)
    ).awaitTermination()
    by_month.compact_and_report(folder, args.rows_per_file).show(args.rows)


@_command(
    "--weather-topic", "--averages-topic", "--checkpoint", optional=_TRIGGER_OPTIONS
)
def weather_averages(spark: SparkSession, args: Namespace) -> None:
    """Consume the weather topic and publish the daily averages that are above zero."""
    readings = open_topic(args.weather_topic, args.files_per_batch).stream(spark)
    target = open_topic(args.averages_topic)
    messages.start_averaging(readings, target, _runner(args)).awaitTermination()


@_command(
    "--hotel-topic",
    "--averages-topic",
    *_STREAM_SINK_OPTIONS,
    optional=[
        "--days",
        "--complete-until",
        "--end",
        "--least-shards",
        "--format",
        *_TRIGGER_OPTIONS,
    ],
)
def hotel_weather(spark: SparkSession, args: Namespace) -> None:
    """Join hotel messages to daily weather averages by grid cell, optionally bounded by --days."""
    hotels = open_topic(args.hotel_topic, args.files_per_batch)
    averages = open_topic(args.averages_topic, args.files_per_batch)
    target, runner = _output(args), _runner(args)
    if args.days:
        join_args = args.days, args.complete_until, args.least_shards
        stream = stages.start_recent_weather(
            spark, hotels, averages, target, runner, *join_args
        )
    else:
        weather_store = HotelWeather(spark, target)
        stream = weather_store.follow(
            hotels.stream(spark), averages.stream(spark), runner
        )
    stream.awaitTermination()


@_command(
    "--hotel-topic",
    "--weather-topic",
    *_STREAM_SINK_OPTIONS,
    optional=["--format", *_TRIGGER_OPTIONS],
)
def current_weather(spark: SparkSession, args: Namespace) -> None:
    """Consume the hotel and weather topics and maintain one row per current hotel and warm day."""
    hotels = open_topic(args.hotel_topic, args.files_per_batch).stream(spark)
    readings = open_topic(args.weather_topic, args.files_per_batch).stream(spark)
    weather_store = CurrentHotelWeather(spark, _output(args))
    weather_store.follow(hotels, readings, _runner(args)).awaitTermination()


@_command(
    "--bookings",
    "--hotel-topic",
    "--weather-topic",
    "--output",
    "--checkpoints",
    optional=[
        *_BOOKING_FORMAT_OPTIONS,
        "--averages-topic",
        "--format",
        "--base-year",
        "--next-year",
        "--last-stage",
        "--interval",
    ],
)
def stay_state(spark: SparkSession, args: Namespace) -> None:
    """Run the pipeline from raw bookings and topics to the final stay state."""
    settings = StayStateSettings(
        bookings=_booking_files(args),
        hotel_topic=open_topic(args.hotel_topic),
        weather_topic=open_topic(args.weather_topic),
        workspace=Workspace(_output(args), args.checkpoints),
        base_year=args.base_year,
        next_year=args.next_year,
        averages_topic=args.averages_topic and open_topic(args.averages_topic),
    )
    job = StayStateJob(spark, settings)
    if args.interval:
        job.follow(args.interval, args.last_stage)
        spark.streams.awaitAnyTermination()
    else:
        job.run(args.last_stage)
        job.final_state.read().show()


@_command(
    "--clean-bookings",
    "--hotel-weather",
    *_STREAM_SINK_OPTIONS,
    optional=["--format", *_TRIGGER_OPTIONS],
)
def booking_weather(spark: SparkSession, args: Namespace) -> None:
    """Append clean bookings enriched with their hotel and its check-in day weather average."""
    bookings = stream_clean_bookings(spark, _input_files(args.clean_bookings, args))
    weather_store = HotelWeather(spark, Files(args.hotel_weather, args.format))
    target = BatchFolder(spark, _output(args), schemas.BOOKING_WEATHER)
    stages.start_booking_weather(
        bookings, weather_store, target, _runner(args)
    ).awaitTermination()


@_command(
    "--booking-weather",
    *_STREAM_SINK_OPTIONS,
    optional=["--base-year", "--clock-window", *_SNAPSHOT_OPTIONS, *_TRIGGER_OPTIONS],
)
def initial_state(spark: SparkSession, args: Namespace) -> None:
    """Stream weather-enriched bookings and save snapshots of the base year's stay state."""
    enriched = _input_files(args.booking_weather, args)
    _save_snapshots(
        stages.initial_state(spark, enriched, args.base_year, args.clock_window), args
    )


@_command(
    "--clean-bookings",
    "--snapshots",
    *_STREAM_SINK_OPTIONS,
    optional=["--next-year", "--wait", "--format", *_TRIGGER_OPTIONS],
)
def state_bookings(spark: SparkSession, args: Namespace) -> None:
    """Append the next year's clean bookings, joined to their hotel's latest initial state."""
    bookings = stream_clean_bookings(
        spark, _input_files(args.clean_bookings, args), args.next_year
    )
    snapshots = BatchFolder(
        spark, _input_files(args.snapshots, args), schemas.INITIAL_STATE
    )
    target = BatchFolder(spark, _output(args), schemas.STATE_BOOKING)
    if args.wait:
        buffer = PendingBookingBuffer(spark, Files(args.checkpoint) / "held", target)
        stream = buffer.follow(bookings, snapshots.stream(), _runner(args))
    else:
        stream = stages.start_state_bookings(bookings, snapshots, target, _runner(args))
    stream.awaitTermination()


@_command(
    "--state-bookings",
    *_STREAM_SINK_OPTIONS,
    optional=["--clock-window", *_SNAPSHOT_OPTIONS, *_TRIGGER_OPTIONS],
)
def final_state(spark: SparkSession, args: Namespace) -> None:
    """Stream state-enriched bookings and save the final stay state as snapshots or upserts."""
    merged = stages.final_state(
        spark, _input_files(args.state_bookings, args), args.clock_window
    )
    if args.clock_window:
        table = KeyedTable(
            spark, _output(args), merged.schema, ["hotel_id", "window_start"]
        )
        _runner(args).on_changed_rows(merged, table.upsert).awaitTermination()
    else:
        _save_snapshots(merged, args)


@_command("--snapshots", optional=["--format", "--rows"])
def show_state(spark: SparkSession, args: Namespace) -> None:
    """Show the saved snapshots of the final stay state, newest first."""
    snapshots = BatchFolder(
        spark, Files(args.snapshots, args.format), schemas.FINAL_STATE
    )
    state.read_state_snapshots(snapshots).orderBy(BATCH_ID_COL, ascending=False).show(
        args.rows
    )


@_command("--lines", "--checkpoint", optional=["--output", "--format", "--interval"])
def tick_totals(spark: SparkSession, args: Namespace) -> None:
    """Sum a tick stream over 10-second windows and write the totals to a table or the console."""
    totals = windows.window_totals(feed.parse_ticks(stream_lines(spark, args.lines)))
    table = windows.totals_table(spark, _output(args)) if args.output else None
    windows.start_totals(totals, table, _runner(args)).awaitTermination()


@_command("--data", optional=["--set", "--output", "--format", "--rows"])
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a folder of Parquet tables, and write or show its result."""
    result = all_queries()[args.name](spark, args.data, **dict(args.set))
    if args.output:
        _output(args).overwrite(result)
    else:
        result.show(args.rows)
