"""Input tables, stored as `<name>.parquet` files or directories under one data directory."""

from pyspark.sql import DataFrame, SparkSession

from staylens import schemas
from staylens.sources.files import Files
from staylens.sources.topics import MessageTable

TABLE_SCHEMAS = {
    "bookings": schemas.BOOKING,
    "hotels": schemas.HOTEL,
    "hotel_lines": schemas.HOTEL_LINE,
    "hotel_topic": schemas.MESSAGE,
    "weather": schemas.WEATHER,
    "weather_reissues": schemas.WEATHER,
    "weather_topic": schemas.MESSAGE,
    "tick_lines": schemas.TICK_LINE,
}

# Config key for the number of tasks that decode a topic with too few row groups to split its scan.
MIN_PARTITIONS = "spark.staylens.{topic}.minPartitions"


class Tables:
    """Reads the tables in a data directory using their declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def files(self, name: str) -> Files:
        """Return a table's storage location."""
        return Files(f"{self.data_dir}/{name}.parquet")

    def read(self, name: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            self.files(name).path
        )

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream, starting with all existing rows."""
        return self.files(name).stream(self.spark, TABLE_SCHEMAS[name])

    def topic(self, name: str) -> MessageTable:
        """Open a message table as a topic, repartitioned if `MIN_PARTITIONS` is set for it."""
        min_partitions = self.spark.conf.get(MIN_PARTITIONS.format(topic=name), None)
        return MessageTable(
            self.files(name), int(min_partitions) if min_partitions else None
        )

    def messages(self, name: str) -> DataFrame:
        """Read all messages in a topic as a batch DataFrame."""
        return self.topic(name).read(self.spark)
