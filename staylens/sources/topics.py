"""Message topics backed by Kafka or by files.

Both backends return `schemas.MESSAGE` rows and accept rows with `msg_key` and `msg_value`, so jobs
can use them interchangeably.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens import schemas
from staylens.functions.records import extract_json_record, parse_json_with_sentinel
from staylens.operators.rows import with_computed
from staylens.sources import paths
from staylens.sources.batch_folder import BatchFolder
from staylens.sources.files import Files

# Sort columns for the messages in a topic, most significant first.
MESSAGE_ORDER = schemas.field_names(schemas.MESSAGE_ORDER)

# The number of IDs that `monotonically_increasing_id` reserves for each partition.
_OFFSETS_PER_PUBLICATION = 1 << 33


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the `spark-sql-kafka-0-10` package on Spark's classpath."""

    servers: str
    name: str
    options: tuple[tuple[str, str], ...] = ()

    def read_options(self) -> dict[str, str]:
        """Return the connector's read options, defaulting to the earliest offset."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **dict(self.options),
        }

    def write_options(self) -> dict[str, str]:
        """Return the connector's write options."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **dict(self.options),
        }

    def read(self, spark: SparkSession) -> DataFrame:
        """Read messages up to the latest offsets as a batch DataFrame."""
        return from_kafka_records(
            spark.read.load(format="kafka", **self.read_options())
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read messages as a stream."""
        return from_kafka_records(
            spark.readStream.load(format="kafka", **self.read_options())
        )

    def publish(self, messages: DataFrame, batch_id: int | None = None) -> None:
        """Publish messages with at-least-once delivery: a replayed batch is sent again."""
        records = messages.select(
            F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
        )
        records.write.save(format="kafka", **self.write_options())


@dataclass(frozen=True)
class MessageTable:
    """A file-backed topic. Set `min_partitions` to parallelize decoding of a few large files."""

    files: Files
    min_partitions: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages as a batch DataFrame."""
        return self._spread(self.files.read(spark, schemas.MESSAGE, nested=True))

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read messages as a stream, starting from the earliest."""
        return self._spread(self.files.stream(spark, schemas.MESSAGE, nested=True))

    def publications(self, spark: SparkSession) -> BatchFolder:
        """Return the folder of published batches, one per `publish` call."""
        return BatchFolder(spark, self.files, schemas.MESSAGE)

    def publish(self, messages: DataFrame, batch_id: int | None = None) -> None:
        """Append messages to the topic. Idempotent for a given `batch_id`."""
        batch_folder = self.publications(messages.sparkSession)
        if batch_id is None:
            batch_id = batch_folder.next_id()
        row_index = F.monotonically_increasing_id() % _OFFSETS_PER_PUBLICATION
        records = messages.select(
            (row_index + batch_id * _OFFSETS_PER_PUBLICATION).alias("msg_offset"),
            F.spark_partition_id().alias("msg_partition"),
            F.lit(self.files.path.rstrip("/").rpartition("/")[2]).alias("topic"),
            F.current_timestamp().alias("msg_time"),
            "msg_key",
            "msg_value",
        )
        batch_folder.write(records, batch_id)

    def last_publication(self, spark: SparkSession) -> "MessageTable":
        """Return a table of only the latest published batch, empty if nothing was published."""
        batch_folder = self.publications(spark)
        latest_id = batch_folder.latest_id()
        if latest_id is None:
            paths.make_folder(spark, self.files.path)
            return self
        return replace(self, files=batch_folder.location(latest_id))

    def _spread(self, messages: DataFrame) -> DataFrame:
        if not self.min_partitions:
            return messages
        return messages.repartition(self.min_partitions, "msg_partition", "msg_offset")


Topic = KafkaTopic | MessageTable


def open_topic(location: str, files_per_batch: int | None = None) -> Topic:
    """Open a Kafka topic at `kafka://host:port/name?option=value`, or a message table at a path."""
    url = urlsplit(location)
    if url.scheme == "kafka":
        return KafkaTopic(url.netloc, url.path.lstrip("/"), tuple(parse_qsl(url.query)))
    return MessageTable(Files(location, files_per_batch=files_per_batch))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Rename the Kafka connector's columns to match `schemas.MESSAGE`."""
    selected = records.select(
        "offset", "partition", "topic", "timestamp", "key", "value"
    )
    return selected.toDF(*schemas.field_names(schemas.MESSAGE))


def encode_messages(df: DataFrame, key: Column | None = None) -> DataFrame:
    """Serialize each row as a message whose value is a JSON object."""
    return df.select(
        (F.lit(None) if key is None else key)
        .cast("string")
        .cast("binary")
        .alias("msg_key"),
        F.to_json(F.struct(*df.columns)).cast("binary").alias("msg_value"),
    )


def with_parsed_record(messages: DataFrame, schema: str) -> DataFrame:
    """Add a `record` struct with the DDL `schema`; null unless the value is one full JSON object."""
    parsed = with_computed(
        messages, record=parse_json_with_sentinel(F.col("msg_value"), schema)
    )
    return parsed.withColumn("record", extract_json_record(F.col("record")))


def decode_messages(
    messages: DataFrame, schema: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Decode `encode_messages` output to a string key, DDL `schema` fields and `keep` columns."""
    parsed = with_computed(
        messages, record=F.from_json(F.col("msg_value").cast("string"), schema)
    )
    return parsed.select(F.col("msg_key").cast("string"), "record.*", *keep)
