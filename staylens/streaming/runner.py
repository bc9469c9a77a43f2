"""Start checkpointed streaming queries with the sinks used by the jobs."""

import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from staylens.operators.shards import HotKeys, count_hot_key_shards
from staylens.session import (
    SHARED_CODEGEN_CONF,
    preferred_settings,
    required_settings,
    get_shuffle_partitions,
)
from staylens.sources import paths
from staylens.sources.files import Files

BatchHandler = Callable[[DataFrame, int], None]

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

# RocksDB state is off-heap and can exceed memory; each commit uploads only the changelog.
_ROCKSDB_STATE_CONF = {
    _STATE_PROVIDER_KEY: f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# Renames are atomic on a local file system, and Hadoop already keeps checksums for its files.
_LOCAL_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

# A query copies the session config when it starts, so queries must start one at a time.
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamRunner:
    """Starts a streaming query with a checkpoint location and trigger interval.

    Without an `interval` (such as "30 seconds") the query processes all available input and stops.
    Restarting it with the same checkpoint resumes where it left off. `settings` holds Spark SQL
    config for this query only.
    """

    checkpoint: str
    interval: str | None = None
    settings: Mapping[str, str] = field(default_factory=dict)

    def batches_done(self, spark: SparkSession) -> int:
        """Return the number of committed batches across all runs of the query."""
        return (
            max(
                paths.list_entry_numbers(spark, f"{self.checkpoint}/commits"),
                default=-1,
            )
            + 1
        )

    def hot_keys(self, backlog: DataFrame, key: str, least_shards: int) -> HotKeys:
        """Return the hot keys detected in the backlog when the query first started.

        A stream-stream join keys its state by shard, so they are fixed for the checkpoint's
        lifetime. So is `least_shards`, the minimum shard count, which covers keys that skew later.
        """
        spark = backlog.sparkSession
        hot_key_files = Files(f"{self.checkpoint}/hot_keys/{key}")
        shard_counts = count_hot_key_shards(backlog, key)
        if not paths.is_write_complete(spark, hot_key_files.path):
            hot_key_files.overwrite(
                shard_counts.union(
                    spark.range(1).select(F.lit(None), F.lit(least_shards))
                )
            )
        return HotKeys.of(hot_key_files.read(spark, shard_counts.schema))

    def append(self, df: DataFrame, target: Files) -> StreamingQuery:
        """Append every row to a file sink exactly once."""
        writer = df.writeStream.format(target.provider).option("path", target.path)
        return self._start(df.sparkSession, writer.outputMode("append"))

    def on_new_rows(self, df: DataFrame, handler: BatchHandler) -> StreamingQuery:
        """Call `handler` with each batch's new rows and batch ID (append mode)."""
        return self._for_each_batch(df, handler, "append")

    def on_changed_rows(self, df: DataFrame, handler: BatchHandler) -> StreamingQuery:
        """Call `handler` with the aggregation rows updated by each batch (update mode)."""
        return self._for_each_batch(df, handler, "update")

    def on_all_rows(self, df: DataFrame, handler: BatchHandler) -> StreamingQuery:
        """Call `handler` with the full aggregation result after each batch (complete mode)."""
        return self._for_each_batch(df, handler, "complete")

    def print_changes(self, df: DataFrame) -> StreamingQuery:
        """Print each batch's first updated rows to the console without truncating values."""
        writer = df.writeStream.format("console").option("truncate", False)
        return self._start(df.sparkSession, writer.outputMode("update"))

    def _for_each_batch(
        self, df: DataFrame, handler: BatchHandler, mode: str
    ) -> StreamingQuery:
        writer = df.writeStream.foreachBatch(handler).outputMode(mode)
        return self._start(df.sparkSession, writer)

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with (
            _START_LOCK,
            required_settings(spark, self.settings),
            preferred_settings(spark, self._defaults(spark)),
        ):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )

    def _defaults(self, spark: SparkSession) -> dict[str, str]:
        defaults = {"spark.sql.shuffle.partitions": str(get_shuffle_partitions(spark))}
        if spark.conf.get(_STATE_PROVIDER_KEY, None) is None:
            defaults |= _ROCKSDB_STATE_CONF
        if paths.is_on_local_disk(spark, self.checkpoint):
            defaults |= _LOCAL_CHECKPOINT_CONF
        return defaults | SHARED_CODEGEN_CONF
