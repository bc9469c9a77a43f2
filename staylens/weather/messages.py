"""Encode, decode and aggregate the weather feed's JSON station readings and their daily averages.

The transformations support both batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylens import schemas
from staylens.functions.dates import real_date
from staylens.functions.geo import grid_cell, geohash, is_valid_position
from staylens.functions.numbers import is_positive, parse_double, finite_or_null
from staylens.operators.rows import with_computed
from staylens.scratch import cached
from staylens.sources import paths
from staylens.sources.batch_folder import BatchFolder
from staylens.sources.files import Files
from staylens.sources.topics import (
    MESSAGE_ORDER,
    MessageTable,
    Topic,
    decode_messages,
    encode_messages,
    with_parsed_record,
)
from staylens.streaming.runner import StreamRunner

READING = """
    msg_partition int, msg_offset bigint, status string,
    lng double, lat double, weather_date string, geoHash string, temperature double
"""
QUARANTINED_READING = f"{READING}, msg_value binary"
CELL_DAY = ["geoHash", "weatherDate"]

# Read the temperature as a string so quoted and unquoted JSON values parse the same way.
_MEASUREMENT_FIELDS = "weather_date string, geoHash string, temperature string"


def _parse_temperature(text: Column) -> Column:
    return parse_double(F.trim(text))


def decode_readings(messages: DataFrame) -> DataFrame:
    """Decode to `QUARANTINED_READING` rows. `status` is the first validation failure, or 'ok'."""
    record = F.col("record")
    parsed = with_computed(
        with_parsed_record(messages, f"lng double, lat double, {_MEASUREMENT_FIELDS}"),
        lng=finite_or_null(record["lng"]),
        lat=finite_or_null(record["lat"]),
        weather_date=record["weather_date"],
        geoHash=record["geoHash"],
        temperature=_parse_temperature(record["temperature"]),
    )
    status = (
        F.when(record.isNull(), "malformed")
        .when(F.ifnull("geoHash", F.lit("")) == "", "no_cell")
        .when(real_date("weather_date").isNull(), "bad_date")
        .when(F.col("temperature").isNull(), "bad_temperature")
        .otherwise("ok")
    )
    return parsed.withColumn("status", status).select(
        schemas.field_names(QUARANTINED_READING)
    )


def start_decoding(
    messages: DataFrame,
    readings: BatchFolder,
    quarantine: BatchFolder,
    runner: StreamRunner,
) -> StreamingQuery:
    """Append valid rows to `readings`, and invalid rows with their raw value to `quarantine`."""

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_valid = F.col("status") == "ok"
        with cached(batch_df):
            readings.write(batch_df.filter(is_valid).drop("msg_value"), batch_id)
            quarantine.write(batch_df.filter(~is_valid), batch_id)

    return runner.on_new_rows(decode_readings(messages), route_batch)


def daily_means(messages: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the mean temperature per geohash and date. Both keys are raw, unvalidated strings."""
    record = F.col("record")
    parsed = with_parsed_record(messages, _MEASUREMENT_FIELDS)
    return (
        with_computed(parsed, temperature=_parse_temperature(record["temperature"]))
        .filter(F.col("temperature").isNotNull())
        .groupBy(
            record["weather_date"].alias("weatherDate"),
            record["geoHash"].alias("geoHash"),
        )
        .agg(F.avg("temperature").alias("averageTemperature"), *extra_aggs)
    )


def is_above_freezing() -> Column:
    """Return whether a daily mean is above zero and therefore eligible for publishing."""
    return is_positive(F.col("averageTemperature"))


def means_above_freezing(messages: DataFrame) -> DataFrame:
    """Return the daily means above zero."""
    return daily_means(messages).filter(is_above_freezing())


def encode_averages(averages: DataFrame) -> DataFrame:
    """Encode daily means as JSON messages keyed by geohash."""
    return encode_messages(averages, key=F.col("geoHash"))


def decode_average_changes(messages: DataFrame) -> DataFrame:
    """Decode published means with their topic position. The latest per cell and day is current.

    A null `averageTemperature` retracts the earlier values.
    """
    return decode_messages(messages, schemas.WEATHER_AVERAGE, keep=MESSAGE_ORDER)


def decode_averages(messages: DataFrame) -> DataFrame:
    """Decode `encode_averages` output, keeping the key as `msg_key` and dropping retractions."""
    return (
        decode_average_changes(messages)
        .drop(*MESSAGE_ORDER)
        .dropna(subset="averageTemperature")
    )


def start_averaging(
    messages: DataFrame, target: Topic, runner: StreamRunner
) -> StreamingQuery:
    """After each batch of readings, publish all means that are currently above zero.

    Consumers cannot detect that a mean has been omitted. When a batch revises a mean to zero or
    below, a single retraction (the cell and day with a null temperature) is therefore published.
    """
    if isinstance(target, MessageTable):
        paths.make_folder(messages.sparkSession, target.files.path)
    now = F.current_timestamp()
    means = daily_means(
        messages.withColumn("batch_time", now),
        F.min("batch_time").alias("first_batch"),
        F.max("batch_time").alias("last_batch"),
    )
    is_updated = (F.col("first_batch") < now) & (F.col("last_batch") == now)
    temperature = F.when(is_above_freezing(), F.col("averageTemperature")).alias(
        "averageTemperature"
    )
    published = means.filter(is_above_freezing() | is_updated).select(
        "weatherDate", "geoHash", temperature
    )
    return runner.on_all_rows(encode_averages(published), target.publish)


def publish_day(weather: DataFrame, day: str, topic: Topic) -> None:
    """Publish the weather rows for one date as JSON messages without a key."""
    readings = weather.filter(F.col("wthr_date") == day).select(
        F.col("avg_tmpr_c").alias("temperature"),
        "lng",
        "lat",
        F.col("wthr_date").alias("weather_date"),
    )
    topic.publish(encode_messages(readings))


def publish_as_feed(weather: DataFrame, topic: Topic, quarantine: Files) -> None:
    """Publish weather rows in the feed's schema, quarantining those with invalid coordinates."""
    lat, lng = F.col("lat"), F.col("lng")
    quarantine.write(weather.filter(~is_valid_position(lat, lng)))
    valid_df = with_computed(
        weather.filter(is_valid_position(lat, lng)), cell=grid_cell(lat, lng)
    )
    readings = with_computed(valid_df, geoHash=geohash(F.col("cell"))).select(
        lng,
        lat,
        F.col("wthr_date").alias("weather_date"),
        "geoHash",
        finite_or_null(F.col("avg_tmpr_c")).cast("string").alias("temperature"),
    )
    topic.publish(encode_messages(readings, key=F.col("geoHash")))
