"""Stream-stream interval join of hotel messages and final daily means, with bounded state.

A topic partition may lag arbitrarily far behind the others, so event times cannot show which input
is complete. The watermark therefore advances only when the input's owner declares a period
complete. No rows are dropped before that, and the state for the period is evicted afterwards.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.dates import SECONDS_PER_DAY, real_date, utc_midnight
from staylens.hotels.messages import hotel_messages
from staylens.operators.rows import with_computed
from staylens.operators.shards import SHARD_COL, HotKeys
from staylens.sources.batch_folder import BatchFolder
from staylens.sources.files import Files
from staylens.sources.topics import MESSAGE_ORDER
from staylens.weather.messages import CELL_DAY, decode_average_changes

MESSAGE_DAY = """
    msg_partition int, msg_offset bigint, idPk bigint, geoHash string,
    weatherDate string, averageTemperature double
"""

# Sentinel date: declaring the input complete until this day means no more input will arrive.
END_OF_STREAM = date.max

_MICROS_PER_DAY = SECONDS_PER_DAY * 10**6
_INTERVALS_PER_PERIOD = 8

# A stream's initial watermark is 1970, so earlier rows would be dropped as late. To avoid this,
# event times are shifted about 2000 years forward. The end-of-stream day is later than any date in
# the data, and the watermark delay is so large that only a completeness marker, offset by the same
# delay, can advance the watermark.
_EVENT_TIME_OFFSET_MICROS = 730_000 * _MICROS_PER_DAY
_LAST_DAY = 4_000_000
_TRAILING_DAYS = 5_000_000


class CompletenessWatermark:
    """A watermark driven by explicit markers that declare a join's input complete up to a date."""

    def __init__(self, spark: SparkSession, folder: Files):
        self._declarations = BatchFolder(spark, folder, "micros bigint")

    def declare(self, until: date = END_OF_STREAM) -> None:
        """Declare that the join has read all hotel messages and final means dated before `until`.

        Any earlier rows that arrive afterwards are dropped as late data.
        """
        epoch_day = (
            _LAST_DAY if until == END_OF_STREAM else (until - date(1970, 1, 1)).days
        )
        micros = F.lit((epoch_day + _TRAILING_DAYS) * _MICROS_PER_DAY - 1).alias(
            "micros"
        )
        marker = self._declarations.spark.range(1, numPartitions=1).select(micros)
        self._declarations.write(marker, self._declarations.next_id())

    def watermarked(self, df: DataFrame) -> DataFrame:
        """Add event time `clock`, watermarked by the markers. Requires `geoHash` and `micros`."""
        # A placeholder geohash keeps markers from being filtered out before the watermark operator.
        markers = self._declarations.stream().select(
            "micros", F.lit("").alias("geoHash")
        )
        return (
            df.unionByName(markers, allowMissingColumns=True)
            .withColumn("clock", _shifted_event_time(F.col("micros")))
            .withWatermark("clock", f"{_TRAILING_DAYS} days")
            .filter(
                F.col("clock") < _shifted_event_time(F.lit(_LAST_DAY * _MICROS_PER_DAY))
            )
        )


def _shifted_event_time(micros: Column) -> Column:
    return F.timestamp_micros(micros + _EVENT_TIME_OFFSET_MICROS)


def message_coverage_spans(messages: DataFrame, days: int) -> DataFrame:
    """Compute the time ranges that messages cover, per `geoHash` and time bucket of `days` days.

    A bucket is covered from its earliest `msg_time` onward, and up to the end of the join interval
    of the previous bucket's last message. So a cell has one row per bucket at any message volume.
    """
    interval_micros = days * _MICROS_PER_DAY
    msg_micros = F.unix_micros("msg_time")
    msg_bucket = F.floor(msg_micros / interval_micros)
    bucket = F.col("block")
    return (
        messages.withColumn("block", F.explode(F.array(msg_bucket, msg_bucket + 1)))
        .groupBy("geoHash", "block")
        .agg(
            F.min(F.when(bucket == msg_bucket, msg_micros)).alias("reached_from"),
            F.max(F.when(bucket > msg_bucket, msg_micros + interval_micros)).alias(
                "reached_until"
            ),
        )
    )


def matchable_means(
    means: DataFrame, spans: DataFrame, days: int, until: date
) -> DataFrame:
    """Filter to the daily means that can still match a message.

    `spans` must be the `message_coverage_spans` of all messages before `until`.
    """
    micros = F.col("micros")
    is_incomplete = micros >= F.unix_micros(
        utc_midnight(F.lit(until.isoformat()).cast("date"))
    )
    is_covered = (micros >= F.col("reached_from")) | (micros < F.col("reached_until"))
    return (
        means.withColumn("block", F.floor(micros / (days * _MICROS_PER_DAY)))
        .join(spans.hint("shuffle_hash"), ["geoHash", "block"], "left")
        .filter(is_incomplete | is_covered)
        .select(means.columns)
    )


def _final_means(
    averages_topic: DataFrame,
    completeness: CompletenessWatermark,
    prefilter: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Emit the latest published mean for each cell and day, once that day is complete."""
    midnight = F.unix_micros(utc_midnight(real_date("weatherDate")))
    timestamped = with_computed(decode_average_changes(averages_topic), micros=midnight)
    latest_mean = F.max_by("averageTemperature", F.struct(*MESSAGE_ORDER))
    return (
        completeness.watermarked(
            prefilter(timestamped.dropna(subset=["geoHash", "micros"]))
        )
        .groupBy(*CELL_DAY, "micros", "clock")
        .agg(latest_mean.alias("averageTemperature"))
        .filter(F.col("averageTemperature").isNotNull())
    )


def means_after_messages(
    hotel_topic: DataFrame,
    averages_topic: DataFrame,
    hot_keys: HotKeys,
    completeness: CompletenessWatermark,
    days: int = 30,
    prefilter: Callable[[DataFrame], DataFrame] = lambda means: means,
) -> DataFrame:
    """Left join each streamed hotel message with its cell's daily means for the next `days` days.

    A mean's event time is UTC midnight on its date. A match is emitted once its mean is final. An
    unmatched message is emitted as one null-padded row once its whole interval is complete. The
    `period` join key avoids comparing a mean with messages from other years in a large backlog.
    Only the means that `prefilter` retains, based on `geoHash` and `micros`, enter the state store.
    """
    messages = hotel_messages(hotel_topic).select(
        "msg_partition",
        "msg_offset",
        F.col("id").alias("idPk"),
        "geoHash",
        F.unix_micros("msg_time").alias("micros"),
    )
    interval_micros = days * _MICROS_PER_DAY
    micros = F.col("micros")

    def to_period(event_micros: Column) -> Column:
        return F.floor(event_micros / (_INTERVALS_PER_PERIOD * interval_micros))

    # Messages with a null geohash never match, so salt them by offset to avoid skew.
    msg_period = F.when(F.col("geoHash").isNull(), F.col("msg_offset")).otherwise(
        to_period(micros)
    )
    lookback_periods = F.explode(
        F.sequence(to_period(micros - interval_micros), to_period(micros))
    )
    salted_messages = hot_keys.deal(
        completeness.watermarked(messages), "msg_partition", "msg_offset"
    )
    replicated_means = hot_keys.copy(
        _final_means(averages_topic, completeness, prefilter)
    )
    join_conditions = [
        *(
            F.col(f"sent.{key}") == F.col(f"mean.{key}")
            for key in ("geoHash", SHARD_COL, "period")
        ),
        F.floor((F.col("mean.micros") - F.col("sent.micros")) / interval_micros) == 0,
        # Spark derives state retention from these bounds. Day intervals use the session time zone.
        F.col("mean.clock") >= F.col("sent.clock"),
        F.col("mean.clock") < F.col("sent.clock") + F.expr(f"INTERVAL {days + 1} DAYS"),
    ]
    message_columns = ["msg_partition", "msg_offset", "idPk", "sent.geoHash"]
    return (
        salted_messages.withColumn("period", msg_period)
        .alias("sent")
        .join(
            replicated_means.withColumn("period", lookback_periods).alias("mean"),
            join_conditions,
            "left",
        )
        .select(*message_columns, "weatherDate", "averageTemperature")
    )
