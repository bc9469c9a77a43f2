"""Data quality checks and date-partitioned storage for weather data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens import schemas
from staylens.functions.dates import real_date
from staylens.functions.geo import is_valid_position
from staylens.functions.numbers import finite_or_null
from staylens.sources.files import Files

PARTITION_COLUMNS = ["wthr_date"]

# Celsius and Fahrenheit are both reported to 0.1 degrees, so allow for rounding error.
_UNIT_TOLERANCE_F = 0.25


def read_weather_files(spark: SparkSession, files: Files) -> DataFrame:
    """Read the raw weather files, searching subdirectories recursively."""
    return files.read(spark, schemas.WEATHER, nested=True)


def overwrite_date_partitions(weather: DataFrame, table: Files) -> None:
    """Fully overwrite the date partitions present in `weather`, leaving all others untouched.

    Dates are not validated. Null and empty dates go to the default partition and read back as null.
    """
    celsius_df = weather.select(schemas.field_names(schemas.WEATHER_BY_DATE))
    normalized_df = celsius_df.withColumn("wthr_date", F.nullif("wthr_date", F.lit("")))
    table.write_partitioned(normalized_df, PARTITION_COLUMNS, keep_others=True)


def read_date_partitions(spark: SparkSession, table: Files) -> DataFrame:
    """Read the table written by `overwrite_date_partitions`. Filters on `wthr_date` prune partitions."""
    return table.read(spark, schemas.WEATHER_BY_DATE)


def quality_by_day(weather: DataFrame) -> DataFrame:
    """Count invalid positions, duplicates, missing temperatures and unit mismatches per date string."""
    has_valid_position = is_valid_position(F.col("lat"), F.col("lng"))
    celsius = finite_or_null(F.col("avg_tmpr_c"))
    fahrenheit = finite_or_null(F.col("avg_tmpr_f"))
    point_count = F.count_distinct(
        F.when(has_valid_position, F.col("lng")), F.col("lat")
    )
    has_unit_mismatch = F.abs(fahrenheit - (celsius * 1.8 + 32)) > _UNIT_TOLERANCE_F
    return weather.groupBy("wthr_date").agg(
        real_date("wthr_date").isNotNull().alias("real_date"),
        F.count("*").alias("row_count"),
        F.count_if(~has_valid_position).alias("bad_position"),
        point_count.alias("points"),
        (F.count_if(has_valid_position) - point_count).alias("surplus_rows"),
        F.count_if(celsius.isNull()).alias("no_celsius"),
        F.count_if(has_unit_mismatch).alias("unit_mismatch"),
    )
