"""Entry points for running the weather jobs on a data folder.

Outputs and checkpoints are written to `work_dir`, or to a temporary folder if it is not set.
"""

from pyspark.sql import DataFrame, SparkSession

from staylens.sources.batch_folder import BATCH_ID_COL, BatchFolder
from staylens.sources.tables import Tables
from staylens.sources.topics import MessageTable, decode_messages
from staylens.streaming.workspace import Workspace
from staylens.weather import coverage, messages, series, silence, storage


def _read_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.daily_weather(Tables(spark, data_dir).read("weather"))


def _load_by_date(
    tables: Tables, work_dir: str | None, *source_names: str
) -> DataFrame:
    spark = tables.spark
    table = Workspace.open(spark, work_dir) / "weather_by_date"
    for name in source_names:
        storage.overwrite_date_partitions(
            storage.read_weather_files(spark, tables.files(name)), table
        )
    return storage.read_date_partitions(spark, table)


def load_weather_by_date(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the weather files into a date-partitioned table, dropping the Fahrenheit column."""
    return _load_by_date(Tables(spark, data_dir), work_dir, "weather")


def weather_days_overwrite(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the date-partitioned weather table, then overwrite the partitions of reissued dates."""
    return _load_by_date(
        Tables(spark, data_dir), work_dir, "weather", "weather_reissues"
    )


def weather_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid rows in the weather files per date."""
    return storage.quality_by_day(Tables(spark, data_dir).read("weather"))


def publish_weather_day(
    spark: SparkSession, data_dir: str, day: str = "2016-10-01"
) -> DataFrame:
    """Publish one day's readings as JSON messages and read them back."""
    topic = MessageTable(Workspace.open(spark) / "weather_day")
    messages.publish_day(Tables(spark, data_dir).read("weather"), day, topic)
    schema = "temperature double, lng double, lat double, weather_date string"
    return decode_messages(topic.read(spark), schema)


def weather_geohash_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich weather rows with a geohash, publish them in the feed's schema and read them back."""
    workspace = Workspace.open(spark)
    topic = MessageTable(workspace / "weather_feed")
    messages.publish_as_feed(
        Tables(spark, data_dir).read("weather"), topic, workspace / "unplaced"
    )
    readings = messages.decode_readings(topic.read(spark))
    return readings.select("geoHash", "lng", "lat", "weather_date", "temperature")


def weather_topic_decode_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Decode the feed and return both valid and quarantined readings with their status."""
    workspace = Workspace.open(spark, work_dir)
    readings = BatchFolder(spark, workspace / "readings", messages.READING)
    quarantine = BatchFolder(
        spark, workspace / "quarantine", messages.QUARANTINED_READING
    )
    feed = Tables(spark, data_dir).topic("weather_topic").stream(spark)
    messages.start_decoding(
        feed, readings, quarantine, workspace.runner("readings")
    ).awaitTermination()
    return (
        readings.read()
        .unionByName(quarantine.read().drop("msg_value"))
        .drop(BATCH_ID_COL)
    )


def weather_average_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the feed's daily means above zero and return the last published batch, decoded."""
    workspace = Workspace.open(spark, work_dir)
    topic = MessageTable(workspace / "weather_averages")
    feed = Tables(spark, data_dir).topic("weather_topic").stream(spark)
    messages.start_averaging(
        feed, topic, workspace.runner("weather_averages")
    ).awaitTermination()
    averages = messages.decode_averages(topic.last_publication(spark).read(spark))
    return averages.select("msg_key", "geoHash", "weatherDate", "averageTemperature")


def weather_silence_alerts_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return alerts for periods when a cell's feed was inactive for more than 72 hours."""
    workspace = Workspace.open(spark, work_dir)
    alerts = silence.InactivityAlerts(spark, workspace / "alerts")
    feed = Tables(spark, data_dir).topic("weather_topic").stream(spark)
    workspace.runner("alerts").on_new_rows(feed, alerts.add).awaitTermination()
    return alerts.table.read()


def weather_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's daily temperature with its seven-day rolling mean."""
    return series.rolling_means(_read_daily_weather(spark, data_dir))


def warm_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each cell's streaks of consecutive days with a mean above zero."""
    return series.warm_streaks(_read_daily_weather(spark, data_dir))


def weather_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's daily temperatures with missing days interpolated."""
    return series.interpolate_gaps(_read_daily_weather(spark, data_dir))


def temperature_season_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an annual temperature curve for each cell with readings on at least 90 days."""
    return series.fit_seasonal_curves(_read_daily_weather(spark, data_dir))


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th temperature percentiles per month and latitude band."""
    return series.monthly_quantiles(Tables(spark, data_dir).read("weather"))


def hotel_weather_backfill(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill a daily weather table for all registered hotels, including days at or below zero."""
    hotels = Tables(spark, data_dir).read("hotels")
    table = Workspace.open(spark, work_dir) / "hotel_daily_weather"
    return table.write(
        coverage.daily_weather_per_hotel(hotels, _read_daily_weather(spark, data_dir))
    )


def hotel_nearest_weather_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each hotel's nearest weather point within 50 km."""
    tables = Tables(spark, data_dir)
    return coverage.nearest_points(tables.read("hotels"), tables.read("weather"))


def weather_neighbour_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily temperatures for hotel cells, imputing missing values from their neighbours."""
    hotels = Tables(spark, data_dir).read("hotels")
    return coverage.fill_from_neighbours(hotels, _read_daily_weather(spark, data_dir))
