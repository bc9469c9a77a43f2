"""Batch and streaming text sources. Each produces a `raw_line` column."""

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.ordered import with_row_number
from staylens.sources.files import streamable_path


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from text files, with a sequential `line_id` across files in path order."""
    lines_df = spark.read.text(path).select(
        F.col("value").alias("raw_line"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("read_order"),
    )
    order_cols = ["file_path", "file_block_start", "read_order"]
    return with_row_number(lines_df, [], order_cols, "line_id").select(
        "line_id", "raw_line"
    )


def stream_lines(spark: SparkSession, location: str) -> DataFrame:
    """Stream lines from `socket://host:port` or from a folder of text files.

    A socket source is not replayable, so only a folder lets a stream restart without data loss.
    """
    url = urlsplit(location)
    if url.scheme == "socket":
        lines_df = spark.readStream.load(
            format="socket", host=url.hostname, port=url.port
        )
    else:
        lines_df = spark.readStream.text(streamable_path(spark, location))
    return lines_df.select(F.col("value").alias("raw_line"))
