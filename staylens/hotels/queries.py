"""Entry points for running the hotel jobs on a data directory.

Outputs and streaming checkpoints go to `work_dir`, or to a temporary directory if it is not set.
"""

from pyspark.sql import DataFrame, SparkSession

from staylens import schemas
from staylens.hotels import groups, history, messages, register
from staylens.sources.batch_folder import BatchFolder
from staylens.sources.tables import Tables
from staylens.sources.topics import MessageTable, decode_messages
from staylens.streaming.workspace import Workspace


def load_hotels_csv(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the hotel CSV into a typed table and quarantine malformed lines."""
    workspace = Workspace.open(spark, work_dir)
    lines = Tables(spark, data_dir).read("hotel_lines")
    return register.load_hotel_lines(
        lines, workspace / "hotel", workspace / "rejected_lines"
    )


def hotel_register_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert a CSV batch into the register and return every hotel with its merge outcome."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.open(spark, work_dir)
    versions = BatchFolder(spark, workspace / "register", register.MERGED_HOTEL_SCHEMA)
    hotels = tables.read("hotels")
    lines = tables.read("hotel_lines")
    if versions.batch_ids():
        hotels = versions.latest().select(hotels.columns)
    return register.upsert_hotel_lines(
        hotels, lines, versions, workspace / "rejected_lines"
    )


def publish_hotel_sample(
    spark: SparkSession, data_dir: str, size: int = 100
) -> DataFrame:
    """Publish the `size` hotels with the lowest ids as JSON messages and read them back."""
    topic = MessageTable(Workspace.open(spark) / "hotel_sample")
    register.publish_sample(Tables(spark, data_dir).read("hotels"), topic, size)
    return decode_messages(topic.read(spark), schemas.HOTEL)


def hotel_topic_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every hotel message into typed columns with a validation status."""
    decoded = messages.decode_hotels(Tables(spark, data_dir).messages("hotel_topic"))
    return decoded.select(
        "msg_partition", "msg_offset", "status", "id", *messages.DETAIL_COLUMNS
    )


def hotel_current_upsert_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream changes from the hotel topic into the current hotels table and return the table."""
    workspace = Workspace.open(spark, work_dir)
    current_hotels = messages.CurrentHotels(spark, workspace / "hotels")
    stream = Tables(spark, data_dir).topic("hotel_topic").stream(spark)
    current_hotels.follow(stream, workspace.runner("hotels")).awaitTermination()
    return current_hotels.table.read()


def hotel_version_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write and return each hotel's versions from the topic with validity periods (SCD Type 2)."""
    events = messages.hotel_events(Tables(spark, data_dir).messages("hotel_topic"))
    return (Workspace.open(spark, work_dir) / "history").write(
        history.version_history(events)
    )


def booking_hotel_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each booking to its hotel's published details as of the booking time."""
    tables = Tables(spark, data_dir)
    bookings = tables.read("bookings").select("id", "hotel_id", "date_time")
    events = messages.hotel_events(tables.messages("hotel_topic"))
    return history.with_hotel_as_of_booking(bookings, events).drop("address")


def hotel_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile hotel ids across the register, the hotel topic and the bookings."""
    tables = Tables(spark, data_dir)
    published = messages.hotel_messages(tables.messages("hotel_topic"))
    return register.reconcile(tables.read("hotels"), published, tables.read("bookings"))


def hotel_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the ids in the register that refer to the same physical hotel."""
    return groups.find_duplicate_groups(Tables(spark, data_dir).read("hotels"))


def hotel_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hotels into districts by transitively linking hotels at most 1 km apart."""
    return groups.cluster_districts(Tables(spark, data_dir).read("hotels"))
