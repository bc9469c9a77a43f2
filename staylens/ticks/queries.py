"""Entry points for running the tick jobs on a data folder.

Outputs and checkpoints are written to `work_dir`, or to a temporary folder if it is not set.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.dates import time_bucket
from staylens.sources.tables import Tables
from staylens.streaming.backlog import append_and_read, upsert_and_read
from staylens.streaming.workspace import Workspace
from staylens.ticks import feed, windows


def _tick_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.parse_ticks(Tables(spark, data_dir).stream("tick_lines"))


def tick_parse_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Parse the stream of text lines into typed ticks."""
    ticks = _tick_stream(spark, data_dir).drop("received_at")
    return append_and_read(ticks, Workspace.open(spark, work_dir), "ticks")


def tick_window_totals_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sum values per 10-second window. All lines are processed as one backlog, so none is late."""
    workspace = Workspace.open(spark, work_dir)
    table = windows.totals_table(spark, workspace / "totals")
    totals = windows.window_totals(_tick_stream(spark, data_dir))
    windows.start_totals(totals, table, workspace.runner("totals")).awaitTermination()
    return table.read().drop("tick_count")


def tick_bars_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute one-minute open, high, low and close (OHLC) bars per symbol."""
    workspace = Workspace.open(spark, work_dir)
    bars = windows.minute_bars(_tick_stream(spark, data_dir))
    return upsert_and_read(bars, ["symbol", "minute_start"], workspace, "bars")


def tick_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ticks that would be late under each candidate watermark delay."""
    return feed.lateness_profile(
        feed.parse_ticks(Tables(spark, data_dir).read("tick_lines"))
    )
