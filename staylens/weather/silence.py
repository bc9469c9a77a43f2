"""Inactivity alerts for geohash cells that stop receiving weather messages."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.functions.dates import time_bucket
from staylens.sources.buckets import BatchKeys
from staylens.sources.files import Files
from staylens.sources.keyed_table import KeyedTable, SummaryTable
from staylens.sources.topics import with_parsed_record

ALERT = "geoHash string, silent_from timestamp, heard_again timestamp"
_ACTIVITY_SPAN = (
    "geoHash string, slot bigint, first_heard timestamp, last_heard timestamp"
)
_LAST_SEEN = "geoHash string, last_heard timestamp"


def activity_spans(messages: DataFrame, hours: int) -> DataFrame:
    """Return the first and last message timestamps per cell and time bucket of `hours`.

    A gap longer than `hours` cannot fit within one bucket, so only these two timestamps need to be
    stored. Messages without a geohash are grouped under null and only advance the feed's event time.
    """
    return (
        with_parsed_record(messages, "geoHash string")
        .groupBy(
            "record.geoHash", time_bucket(F.col("msg_time"), hours * 3600).alias("slot")
        )
        .agg(
            F.min("msg_time").alias("first_heard"),
            F.max("msg_time").alias("last_heard"),
        )
    )


class InactivityAlerts:
    """Maintains a persisted `table` of inactivity gaps longer than `hours`.

    An alert is open if its gap extends to the feed's latest message. Late data can shorten, split or
    retract an alert. Each batch recomputes alerts for the cells it contains and any newly timed-out cells.
    """

    def __init__(self, spark: SparkSession, state_dir: Files, hours: int = 72):
        self.hours = hours
        self.table = KeyedTable(spark, state_dir / "alerts", ALERT, ["geoHash"])
        merge_aggs = {"first_heard": F.min, "last_heard": F.max}
        self._spans = SummaryTable(
            spark, state_dir / "spans", _ACTIVITY_SPAN, merge_aggs, bucket_by="geoHash"
        )
        self._cells = SummaryTable(
            spark, state_dir / "cells", _LAST_SEEN, {"last_heard": F.max}
        )

    def add(self, messages: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of weather messages idempotently. Compatible with `foreachBatch`."""
        if self.table.has(batch_id):
            return
        self._spans.add(activity_spans(messages, self.hours), batch_id)
        last_seen = F.max("last_heard").alias("last_heard")
        self._cells.add(
            self._spans.changes(batch_id).groupBy("geoHash").agg(last_seen), batch_id
        )

        previous_time = self._newest_time(batch_id - 1)
        current_time = self._newest_time(batch_id)
        is_newly_inactive = self._is_silent_until(
            current_time
        ) & ~self._is_silent_until(previous_time)
        timed_out_cells = self._cells.read(batch_id).filter(is_newly_inactive)
        affected_cells = self._cells.changes(batch_id).union(timed_out_cells)
        next_seen = F.lead("first_heard").over(
            Window.partitionBy("geoHash").orderBy("slot")
        )
        alerts = (
            self._spans.matching(BatchKeys(affected_cells, "geoHash"), batch_id)
            .withColumn("heard_again", next_seen)
            .filter(
                self._is_silent_until(
                    F.coalesce(F.unix_micros("heard_again"), current_time)
                )
            )
            .withColumnRenamed("last_heard", "silent_from")
        )
        self.table.replace(affected_cells, alerts, batch_id)

    def _newest_time(self, batch_id: int) -> Column:
        max_time_df = self._cells.read(batch_id).select(
            F.unix_micros(F.max("last_heard"))
        )
        return F.lit(max_time_df.first()[0]).cast("bigint")

    def _is_silent_until(self, end_micros: Column) -> Column:
        return end_micros - F.unix_micros("last_heard") > self.hours * 3600 * 10**6
