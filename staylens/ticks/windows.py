"""Aggregate ticks in tumbling event-time windows."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylens.sources.files import Files
from staylens.sources.keyed_table import KeyedTable
from staylens.streaming.runner import StreamRunner

WINDOW_TOTAL = (
    "window_start timestamp, window_end timestamp, total double, tick_count bigint"
)

# By default Spark filters late rows using the previous batch's watermark, so whether a tick is
# dropped would depend on whether a no-data batch ran in between. With a single stateful operator
# it can use the current watermark, which makes no-data batches unnecessary.
_CURRENT_WATERMARK_CONF = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def window_totals(
    ticks: DataFrame,
    window_duration: str = "10 seconds",
    watermark_delay: str = "500 milliseconds",
) -> DataFrame:
    """Compute the sum and count of values per window.

    On a stream, a window closes once an earlier batch contains a tick `watermark_delay` past its
    end. Its state is then evicted, and late ticks for it are dropped.
    """
    return (
        ticks.withWatermark("time", watermark_delay)
        .groupBy(F.window("time", window_duration))
        .agg(F.sum("value").alias("total"), F.count("*").alias("tick_count"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "total",
            "tick_count",
        )
    )


def totals_table(spark: SparkSession, folder: Files) -> KeyedTable:
    """Return the keyed table that stores the output of `window_totals`."""
    return KeyedTable(spark, folder, WINDOW_TOTAL, ["window_start"])


def start_totals(
    totals: DataFrame, table: KeyedTable | None, runner: StreamRunner
) -> StreamingQuery:
    """After each batch, upsert the changed `window_totals`, or print them if there is no table."""
    runner = replace(runner, settings={**runner.settings, **_CURRENT_WATERMARK_CONF})
    if table is None:
        return runner.print_changes(totals)
    return runner.on_changed_rows(totals, table.upsert)


def minute_bars(ticks: DataFrame) -> DataFrame:
    """Compute OHLC bars per symbol and minute, breaking timestamp ties by `line_id`."""
    sort_key = F.struct("time", "line_id")
    return (
        ticks.groupBy("symbol", F.window("time", "1 minute"))
        .agg(
            F.col("window.start").alias("minute_start"),
            F.min_by("value", sort_key).alias("open_value"),
            F.max("value").alias("high_value"),
            F.min("value").alias("low_value"),
            F.max_by("value", sort_key).alias("close_value"),
            F.count("*").alias("tick_count"),
        )
        .drop("window")
    )
