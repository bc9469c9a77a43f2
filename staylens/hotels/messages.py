"""Decode the hotel topic: JSON messages with hotel details, and tombstones that delete hotels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylens.functions.numbers import parse_long
from staylens.functions.records import extract_json_integer
from staylens.operators.rows import with_computed
from staylens.sources.files import Files
from staylens.sources.keyed_table import KeyedTable
from staylens.sources.topics import MESSAGE_ORDER, with_parsed_record
from staylens.streaming.runner import StreamRunner

# String fields of a hotel message. The payload also has an integer `id`.
DETAIL_COLUMNS = ["name", "country", "city", "address", "geoHash"]
DETAILS_SCHEMA = ", ".join(f"{name} string" for name in DETAIL_COLUMNS)

CURRENT_HOTEL_SCHEMA = f"id bigint, {DETAILS_SCHEMA}, updated_at timestamp"


def decode_hotels(messages: DataFrame) -> DataFrame:
    """Add `id`, the detail columns and a `status`: 'withdrawn', 'malformed', 'no_id' or 'ok'."""
    parsed = with_computed(
        with_parsed_record(messages, f"id variant, {DETAILS_SCHEMA}"),
        id=extract_json_integer(F.col("record.id")),
    )
    status = (
        F.when(F.col("msg_value").isNull(), "withdrawn")
        .when(F.col("record").isNull(), "malformed")
        .when(F.col("id").isNull(), "no_id")
        .otherwise("ok")
    )
    detail_fields = (f"record.{name}" for name in DETAIL_COLUMNS)
    return parsed.select(
        *messages.columns, status.alias("status"), "id", *detail_fields
    )


def hotel_messages(messages: DataFrame) -> DataFrame:
    """Return the decoded messages that have a hotel id, including old versions and duplicates."""
    return decode_hotels(messages).filter(F.col("id").isNotNull())


def hotel_events(messages: DataFrame) -> DataFrame:
    """Return change events by `id`, with a struct of new `details`, or null for a tombstone."""
    key = F.col("msg_key").cast("string")
    tombstone_id = F.when(F.isnull("msg_value") & ~key.startswith("+"), parse_long(key))
    events = decode_hotels(messages).select(
        F.coalesce("id", tombstone_id).alias("id"),
        *MESSAGE_ORDER,
        F.when(F.col("status") == "ok", F.struct(*DETAIL_COLUMNS)).alias("details"),
    )
    return events.filter(F.col("id").isNotNull())


def latest_events(events: DataFrame) -> DataFrame:
    """Return the latest state of each hotel, with `is_withdrawn`. Supports batch and streaming.

    Tombstones stay in the streaming state, so a late-arriving older message cannot undo a delete.
    """
    latest = events.groupBy("id").agg(
        F.max(F.struct(*MESSAGE_ORDER, "details")).alias("last")
    )
    return latest.select(
        "id",
        "last.details.*",
        F.col("last.msg_time").alias("updated_at"),
        F.col("last.details").isNull().alias("is_withdrawn"),
    )


class CurrentHotels:
    """A materialized table of the hotels on the topic, excluding withdrawn ones."""

    def __init__(self, spark: SparkSession, folder: Files):
        self.table = KeyedTable(spark, folder, CURRENT_HOTEL_SCHEMA, ["id"])

    def follow(self, messages: DataFrame, runner: StreamRunner) -> StreamingQuery:
        """Start a streaming query that applies hotel upserts and deletes to the table."""
        return runner.on_changed_rows(
            latest_events(hotel_events(messages)), self._apply
        )

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        self.table.upsert(changes, batch_id, delete_if=F.col("is_withdrawn"))
