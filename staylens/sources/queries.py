"""Data quality checks for the source tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.rows import union_all
from staylens.sources.audit import audit_partitions
from staylens.sources.tables import Tables


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps, out-of-order timestamps and redeliveries per partition of both topics."""
    tables = Tables(spark, data_dir)
    messages_df = union_all(
        tables.read(name).withColumn("source_table", F.lit(name))
        for name in ("hotel_topic", "weather_topic")
    )
    return audit_partitions(messages_df, "source_table")
