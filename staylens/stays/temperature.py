"""Join stays with daily temperatures.

Every join to weather data has a date or a date bucket in its key, which spreads a skewed hotel or
cell across partitions. `daily_df` is the output of `weather.series.daily_weather`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.bookings.dates import (
    filter_valid_stay_dates,
    is_checkin,
    filter_valid_stays,
    with_check_in,
)
from staylens.functions.dates import day_bucket, real_date
from staylens.functions.numbers import ZERO_TOLERANCE, snap_to_zero
from staylens.functions.stays import (
    MAX_STAY_NIGHTS,
    count_stay_types,
    has_children,
    sum_stay_counts,
)
from staylens.operators.joins import lookup_join
from staylens.operators.rows import latest_per_key, with_computed
from staylens.scratch import materialize
from staylens.sources.topics import MESSAGE_ORDER
from staylens.weather.coverage import hotel_cells
from staylens.weather.series import cell_to_geohash, forward_fill_daily

# Roughly a typical stay length, so a stay spans few buckets and few joined days are filtered out.
_JOIN_BLOCK_DAYS = 8


def means_during_stays(
    bookings: DataFrame, hotel_messages: DataFrame, averages: DataFrame
) -> DataFrame:
    """Return one row per booking and published mean of its cell, from check-in to check-out.

    Stays may have any length. Each is first clamped to the date range of its cell's means, so a
    check-out with a mistyped century cannot explode beyond that range.
    """
    day = F.col("day")
    parsed = with_computed(averages, day=real_date("weatherDate"))
    means = materialize(
        parsed.filter(day.isNotNull() & F.col("geoHash").isNotNull()), "means"
    )
    date_ranges = means.groupBy("geoHash").agg(
        F.min(day).alias("first_day"), F.max(day).alias("last_day")
    )
    cells = latest_per_key(hotel_messages, ["id"], MESSAGE_ORDER).select(
        F.col("id").alias("hotel_id"), "geoHash"
    )
    start = F.greatest("check_in", "first_day")
    end = F.least("check_out", "last_day")
    buckets = F.sequence(
        day_bucket(start, _JOIN_BLOCK_DAYS), day_bucket(end, _JOIN_BLOCK_DAYS)
    )
    return (
        lookup_join(
            filter_valid_stay_dates(bookings),
            lookup_join(cells, date_ranges, "geoHash"),
            "hotel_id",
        )
        .filter(start <= end)
        .withColumn("block", F.explode(buckets))
        .join(
            means.withColumn("block", day_bucket(day, _JOIN_BLOCK_DAYS)),
            ["geoHash", "block"],
        )
        .filter(day.between(F.col("check_in"), F.col("check_out")))
        .select(
            *bookings.columns,
            "weatherDate",
            "averageTemperature",
            F.datediff(day, "check_in").alias("stay_day"),
        )
    )


def _build_temperature_arrays(daily_df: DataFrame, bucket_days: int) -> DataFrame:
    """Build a two-bucket array of daily temperatures per cell and start bucket, null if missing."""
    day = F.col("weather_date")
    bucket = F.col("block")
    offset = F.pmod(F.unix_date(day), bucket_days)
    temps = F.array(
        *(F.max(F.when(offset == i, F.col("mean_c"))) for i in range(bucket_days))
    )
    null_array = F.array_repeat(F.lit(None).cast("double"), bucket_days)

    def get_bucket_temps(index: int) -> Column:
        return F.coalesce(
            F.max(F.when(F.col("half") == index, F.col("days"))), null_array
        )

    return (
        daily_df.repartition("cell")
        .groupBy("cell", day_bucket(day, bucket_days).alias("block"))
        .agg(temps.alias("days"))
        .select(
            "cell",
            "days",
            F.posexplode(F.array(bucket, bucket - 1)).alias("half", "block"),
        )
        .groupBy("cell", "block")
        .agg(F.concat(get_bucket_temps(0), get_bucket_temps(1)).alias("calendar"))
    )


def temperature_trends(
    bookings: DataFrame, hotels: DataFrame, daily_df: DataFrame
) -> DataFrame:
    """Return each valid stay's mean temperature and the change from first to last observed day.

    A stay fits within the temperature array of its check-in bucket, so it joins to a single row
    and does not need to be exploded by day and re-aggregated.
    """
    bucket_days = MAX_STAY_NIGHTS + 1
    stays = (
        filter_valid_stays(bookings)
        .join(hotel_cells(hotels), "hotel_id")
        .withColumn("block", day_bucket(F.col("check_in"), bucket_days))
    )
    start_index = F.unix_date("check_in") - F.col("block") * bucket_days + 1
    stays_with_temps = with_computed(
        lookup_join(
            stays, _build_temperature_arrays(daily_df, bucket_days), ["cell", "block"]
        ),
        known=F.array_compact(F.slice("calendar", start_index, F.col("nights") + 1)),
    )
    temps = F.col("known")
    total = F.aggregate(temps, F.lit(0.0), lambda acc, x: acc + x)
    return stays_with_temps.filter(F.size(temps) > 0).select(
        *bookings.columns,
        F.size(temps).alias("weather_days"),
        snap_to_zero(total / F.size(temps)).alias("mean_c"),
        snap_to_zero(F.element_at(temps, -1) - F.element_at(temps, 1)).alias("trend_c"),
    )


def latest_known_temperature(
    bookings: DataFrame, hotels: DataFrame, daily_df: DataFrame, max_age_days: int = 7
) -> DataFrame:
    """Left join bookings to the latest temperature as of check-in, at most `max_age_days` old."""
    forward_filled = forward_fill_daily(daily_df, max_age_days).select(
        "cell",
        F.date_add("weather_date", "age_days").alias("check_in"),
        "weather_date",
        "mean_c",
        "age_days",
    )
    return (
        with_check_in(bookings)
        .join(hotel_cells(hotels), "hotel_id", "left")
        .join(forward_filled, ["cell", "check_in"], "left")
        .select(*bookings.columns, "weather_date", "mean_c", "age_days")
    )


def mix_by_temperature(
    bookings: DataFrame, hotels: DataFrame, daily_df: DataFrame, band_width: int = 5
) -> DataFrame:
    """Count stays by type and with children, per hotel country and check-in temperature band."""
    daily_counts = (
        filter_valid_stay_dates(bookings)
        .join(hotel_cells(hotels, "country"), "hotel_id")
        .groupBy("country", "cell", F.col("check_in").alias("weather_date"))
        .agg(
            *count_stay_types(F.col("nights")),
            F.count_if(has_children(F.col("srch_children_cnt"))).alias(
                "with_children_cnt"
            ),
        )
    )
    band = F.floor((F.col("mean_c") + ZERO_TOLERANCE) / band_width)
    return (
        daily_counts.join(daily_df, ["cell", "weather_date"])
        .groupBy(
            "country",
            F.try_multiply(band, F.lit(band_width)).try_cast("int").alias("band_c"),
        )
        .agg(*sum_stay_counts(), F.sum("with_children_cnt").alias("with_children_cnt"))
    )


def demand_by_temperature(
    bookings: DataFrame, hotels: DataFrame, daily_df: DataFrame
) -> DataFrame:
    """Compute the correlation and slope of daily check-ins on temperature per cell with hotels.

    Days with weather but no check-ins count as 0. Both are null if either series is constant.
    """
    cells = hotel_cells(hotels)
    checkins_with_cell = bookings.filter(is_checkin()).join(cells, "hotel_id")
    daily_counts = checkins_with_cell.groupBy("cell", "srch_ci").count()
    checkins = with_check_in(daily_counts).withColumnRenamed("check_in", "weather_date")
    x, y = F.col("mean_c"), F.zeroifnull("count")
    has_variance = (F.max(y) > F.min(y)) & (F.max(x) - F.min(x) >= ZERO_TOLERANCE)
    correlation = F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))
    slope = F.try_divide(F.covar_pop(x, y), F.var_pop(x))
    return (
        daily_df.join(cells.select("cell").distinct(), "cell", "semi")
        .join(checkins, ["cell", "weather_date"], "left")
        .groupBy("cell")
        .agg(
            cell_to_geohash(),
            F.count("*").alias("weather_days"),
            F.sum(y).alias("checkin_count"),
            F.when(has_variance, snap_to_zero(correlation)).alias("correlation"),
            F.when(has_variance, snap_to_zero(slope)).alias("checkins_per_degree"),
        )
        .drop("cell")
    )
