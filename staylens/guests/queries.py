"""Entry points for running guest queries on a data folder.

Queries persist their data in `work_dir`, or in a scratch folder if none is given. Streaming queries
also resume from the checkpoints in `work_dir`.
"""

from pyspark.sql import DataFrame, SparkSession

from staylens.guests import counts, retention, rivals
from staylens.guests.sessions import GuestSessions
from staylens.sources.tables import Tables
from staylens.stays.state import BASE_YEAR, NEXT_YEAR
from staylens.streaming.workspace import Workspace


def guest_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly guest retention, with cohorts defined by first booking month."""
    return retention.cohort_retention(Tables(spark, data_dir).read("bookings"))


def approx_guests_rollup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate distinct guests per hotel, per country and overall from stored hotel sketches."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.open(spark, work_dir)
    sketches = counts.guest_sketches(tables.read("bookings"), tables.read("hotels"))
    return counts.roll_up_guests((workspace / "guest_sketches").write(sketches))


def approx_returning_guests(
    spark: SparkSession,
    data_dir: str,
    base_year: int = BASE_YEAR,
    next_year: int = NEXT_YEAR,
) -> DataFrame:
    """Estimate how many of each hotel's base-year guests returned in the next year."""
    return counts.returning_guests(
        Tables(spark, data_dir).read("bookings"), base_year, next_year
    )


def guest_sessions_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sessionize the booking stream by guest with a 30-minute inactivity gap."""
    workspace = Workspace.open(spark, work_dir)
    sessions = GuestSessions(spark, workspace / "sessions")
    bookings = (
        Tables(spark, data_dir)
        .stream("bookings")
        .select("user_id", "hotel_id", "date_time")
    )
    workspace.runner("sessions").on_new_rows(bookings, sessions.add).awaitTermination()
    return sessions.table.read()


def hotel_closest_rivals(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Find each hotel's closest rivals by the Jaccard similarity of their guest sets."""
    return rivals.closest_rivals(Tables(spark, data_dir).read("bookings"), top)
