"""Entry points for running the multi-step jobs against a data directory."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.dates import parse_timestamp, utc_midnight
from staylens.plans.booking_batch import BookingBatchJob
from staylens.plans.warehouse import profile_tables, set_up_warehouse
from staylens.sources.batch_folder import BATCH_ID_COL, BatchFolder
from staylens.sources.catalog import Database
from staylens.sources.tables import Tables
from staylens.sources.topics import MessageTable
from staylens.streaming.workspace import Workspace

# UTC start dates of the second and subsequent input batches for the live stay state.
_LATER_DELIVERIES = (
    date(2016, 10, 25),
    date(2016, 12, 1),
    date(2017, 1, 1),
    date(2017, 7, 1),
)


def booking_batch_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the batch job and return both check-in reports and monthly clean booking counts."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.open(spark, work_dir)
    job = BookingBatchJob(
        tables.files("bookings"), tables.topic("hotel_topic"), workspace.output
    )
    job.run(spark)
    return job.summary(spark)


def warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up the four warehouse tables and return row and null counts for each column."""
    tables = Tables(spark, data_dir)
    database = Database.temporary(spark)
    set_up_warehouse(
        database,
        tables.read("hotel_lines"),
        tables.files("bookings"),
        tables.files("weather"),
    )
    return profile_tables(database)
