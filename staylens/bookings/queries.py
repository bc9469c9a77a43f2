"""Entry points for running the booking jobs on a data directory.

Outputs and streaming checkpoints go to `work_dir`, or to a scratch directory if none is given.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylens import schemas
from staylens.bookings import (
    by_month,
    checkins,
    drift,
    lead_time,
    occupancy,
    pace,
    quality,
    sales,
    streams,
)
from staylens.functions.dates import parse_timestamp
from staylens.hotels.messages import hotel_messages
from staylens.operators.shards import assign_shard
from staylens.sources import paths
from staylens.sources.batch_folder import BATCH_ID_COL, BatchFolder
from staylens.sources.catalog import Database
from staylens.sources.files import Files
from staylens.sources.tables import Tables
from staylens.streaming.backlog import append_and_read, upsert_and_read
from staylens.streaming.workspace import Workspace


def load_bookings(
    spark: SparkSession,
    data_dir: str,
    file_format: str = "parquet",
    pattern: str | None = None,
) -> DataFrame:
    """Validate the booking files against the declared schema and register them as a table.

    Reads the files in `data_dir` that match `pattern`, or `bookings.<format>` by default.
    """
    files = Files(str(data_dir).rstrip("/"), file_format) / (
        pattern or f"bookings.{file_format}"
    )
    return Database.temporary(spark).expose("booking", files, schemas.BOOKING)


def _checkins_by(tables: Tables, group_col: str) -> DataFrame:
    counts = checkins.checkin_counts(tables.read("bookings"))
    return checkins.checkins_by(
        counts, hotel_messages(tables.messages("hotel_topic")), group_col
    )


def checkins_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum check-ins per city, counting each hotel once per message on the hotel topic."""
    return _checkins_by(Tables(spark, data_dir), "city")


def checkins_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum check-ins per country, counting each hotel once per message on the hotel topic."""
    return _checkins_by(Tables(spark, data_dir), "country")


def top_hotels_per_city(
    spark: SparkSession, data_dir: str, top_n: int = 3
) -> DataFrame:
    """Return each city's top hotels by check-ins, with their share of the city total."""
    tables = Tables(spark, data_dir)
    counts = checkins.checkin_counts(tables.read("bookings"))
    return checkins.busiest_per_city(counts, tables.read("hotels"), top_n)


def booking_latest_versions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the latest record per booking id, with its row count before deduplication."""
    workspace = Workspace.open(spark, work_dir)
    bookings = Tables(spark, data_dir).read("bookings")
    return quality.write_latest_versions(
        bookings, workspace / "latest", workspace / "without_id"
    )


def booking_validation(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Split bookings into accepted and quarantine tables and return each booking's status."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.open(spark, work_dir)
    validated = quality.validate(tables.read("bookings"), tables.read("hotels"))
    stored = quality.write_validated(
        validated, workspace / "bookings", workspace / "status_counts"
    )
    return stored.select("id", "hotel_id", "srch_ci", "srch_co", "status")


def hotel_nightly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stay, room and guest counts per hotel and night."""
    return occupancy.nightly_occupancy(Tables(spark, data_dir).read("bookings"))


def hotel_vacancy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hotel's periods of consecutive nights with no stays."""
    return occupancy.vacancy_periods(Tables(spark, data_dir).read("bookings"))


def lead_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of booking lead time, in days, for each hotel."""
    return lead_time.lead_time_profile(Tables(spark, data_dir).read("bookings"))


def booking_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hotel's booked nights as of 90, 30, 7 and 0 days before each check-in month."""
    return pace.pace_by_month(Tables(spark, data_dir).read("bookings"))


def sales_channel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly stays, room nights and year-over-year growth by site and marketing channel."""
    return sales.sales_by_channel(Tables(spark, data_dir).read("bookings"))


def booking_drift_monitor(
    spark: SparkSession, data_dir: str, base_year: int = 2016
) -> DataFrame:
    """Profile each categorical column by month and measure its drift from the baseline year."""
    return drift.monthly_drift(Tables(spark, data_dir).read("bookings"), base_year)


def booking_dedup_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate the booking stream by dropping redelivered rows."""
    workspace = Workspace.open(spark, work_dir)
    target = BatchFolder(spark, workspace / "distinct", schemas.BOOKING)
    bookings = Tables(spark, data_dir).stream("bookings")
    streams.start_deduplication(
        bookings, target, workspace.runner("distinct")
    ).awaitTermination()
    return target.read().drop(BATCH_ID_COL)


def country_checkins_sliding_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count check-ins per country over 7-day sliding windows of booking time."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.open(spark, work_dir)
    windowed_counts = streams.sliding_country_checkins(
        tables.stream("bookings"),
        tables.read("hotels"),
        backlog=tables.read("bookings"),
    )
    return upsert_and_read(
        windowed_counts, ["window_start", "country"], workspace, "weeks"
    )


def heavy_hotels_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find heavy-hitter hotels in the booking stream using bounded state."""
    workspace = Workspace.open(spark, work_dir)
    heavy_hitters = streams.HeavyHitterHotels(spark, workspace / "counters")
    bookings = Tables(spark, data_dir).stream("bookings").select("hotel_id")
    workspace.runner("counters").on_new_rows(
        bookings, heavy_hitters.add
    ).awaitTermination()
    return heavy_hitters.report()
