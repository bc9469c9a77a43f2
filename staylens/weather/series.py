"""Daily temperature series per geohash cell, from the weather files.

Readings are pre-aggregated per cell and day, so a cell's window partition has at most one row per
calendar day, regardless of how many points the cell contains.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.dates import real_date
from staylens.functions.geo import grid_cell, geohash, is_valid_position
from staylens.functions.numbers import is_positive, finite_or_null, snap_to_zero
from staylens.operators.rows import with_computed

_DAYS_PER_YEAR = 365.25


def _filter_valid_readings(weather: DataFrame) -> DataFrame:
    is_valid = (
        is_valid_position(F.col("lat"), F.col("lng"))
        & finite_or_null(F.col("avg_tmpr_c")).isNotNull()
    )
    return weather.filter(is_valid)


def _filter_valid_dates(df: DataFrame) -> DataFrame:
    parsed = with_computed(df, weather_date=real_date("wthr_date"))
    return parsed.filter(F.col("weather_date").isNotNull()).drop("wthr_date")


def cell_to_geohash() -> Column:
    """Encode the `cell` column as a `geoHash` string."""
    return geohash(F.col("cell")).alias("geoHash")


def daily_weather(weather: DataFrame) -> DataFrame:
    """Compute the `readings` count, `mean_c`, `min_c` and `max_c` per `cell` and date."""
    celsius = F.col("avg_tmpr_c")
    cell = grid_cell(F.col("lat"), F.col("lng")).alias("cell")
    stats_by_raw_date = (
        _filter_valid_readings(weather)
        .groupBy(cell, "wthr_date")
        .agg(
            F.count("*").alias("readings"),
            snap_to_zero(F.avg(celsius)).alias("mean_c"),
            snap_to_zero(F.min(celsius)).alias("min_c"),
            snap_to_zero(F.max(celsius)).alias("max_c"),
        )
    )
    return _filter_valid_dates(stats_by_raw_date)


def rolling_means(daily_df: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute the mean over the last `window_days` calendar days and each day's deviation."""
    date_window = Window.partitionBy("cell").orderBy(F.unix_date("weather_date"))
    rolling_window = date_window.rangeBetween(1 - window_days, 0)
    smoothed = daily_df.withColumns(
        {
            "window_days": F.count("*").over(rolling_window),
            "rolling": F.avg("mean_c").over(rolling_window),
        }
    )
    return smoothed.select(
        cell_to_geohash(),
        "weather_date",
        "mean_c",
        F.col("window_days").cast("int"),
        snap_to_zero(F.col("rolling")).alias("rolling_c"),
        snap_to_zero(F.col("mean_c") - F.col("rolling")).alias("departure_c"),
    )


def warm_streaks(daily_df: DataFrame) -> DataFrame:
    """Find streaks of consecutive days with a mean above zero. A missing day ends a streak."""
    # Gaps and islands: the date minus the row number is constant within a streak.
    row_number = F.row_number().over(Window.partitionBy("cell").orderBy("weather_date"))
    return (
        daily_df.filter(is_positive(F.col("mean_c")))
        .withColumn("run", F.unix_date("weather_date") - row_number)
        .groupBy("cell", "run")
        .agg(
            F.min("weather_date").alias("first_day"),
            F.max("weather_date").alias("last_day"),
            F.count("*").cast("int").alias("spell_days"),
            F.max("mean_c").alias("peak_c"),
        )
        .select(cell_to_geohash(), "first_day", "last_day", "spell_days", "peak_c")
    )


def forward_fill_daily(
    daily_df: DataFrame, max_age_days: int | None = None
) -> DataFrame:
    """Forward-fill each row until the cell's next reading, with `age_days` counting from 0.

    Also adds `days_to_next` and `next_c`, which are null on a cell's last day. If `max_age_days` is
    set, no row is filled beyond that age, and the last day's row is filled up to it.
    """
    date_window = Window.partitionBy("cell").orderBy("weather_date")
    with_next = daily_df.withColumns(
        {
            "days_to_next": F.datediff(
                F.lead("weather_date").over(date_window), "weather_date"
            ),
            "next_c": F.lead("mean_c").over(date_window),
        }
    )
    days_to_fill = F.zeroifnull(F.least(F.col("days_to_next") - 1, F.lit(max_age_days)))
    return with_next.withColumn(
        "age_days", F.explode(F.sequence(F.lit(0), days_to_fill))
    )


def interpolate_gaps(daily_df: DataFrame) -> DataFrame:
    """Fill missing days between each cell's first and last reading by linear interpolation."""
    mean, age = F.col("mean_c"), F.col("age_days")
    interpolated = mean + (F.col("next_c") - mean) * age / F.col("days_to_next")
    return forward_fill_daily(daily_df).select(
        cell_to_geohash(),
        F.date_add("weather_date", age).alias("weather_date"),
        F.when(age > 0, snap_to_zero(interpolated)).otherwise(mean).alias("mean_c"),
        (age > 0).alias("interpolated"),
    )


def fit_seasonal_curves(daily_df: DataFrame, min_days: int = 90) -> DataFrame:
    """Fit level + a cos(t) + b sin(t), with a period of one year, by least squares per cell."""
    angle = F.unix_date("weather_date") * (2 * math.pi / _DAYS_PER_YEAR)
    cell_window = Window.partitionBy("cell")
    variables = {"c": F.cos(angle), "s": F.sin(angle), "y": F.col("mean_c")}
    means = {f"mean_{name}": F.avg(name).over(cell_window) for name in variables}
    covariances = {
        pair: F.covar_pop(*pair).over(cell_window)
        for pair in ("cc", "cs", "ss", "cy", "sy")
    }
    c, s, y, cc, cs, ss, cy, sy = map(F.col, [*variables, *covariances])

    # Mean-centring reduces the normal equations to a 2x2 system.
    determinant = cc * ss - cs * cs
    a, b = F.col("a"), F.col("b")
    fitted = (
        daily_df.select(
            "cell", *(value.alias(name) for name, value in variables.items())
        )
        .withColumns(
            {"weather_days": F.count("*").over(cell_window), **means, **covariances}
        )
        .filter(F.col("weather_days") >= min_days)
        .withColumn("a", F.try_divide(cy * ss - sy * cs, determinant))
        .withColumn("b", F.try_divide(sy * cc - cy * cs, determinant))
        .withColumn(
            "level", F.col("mean_y") - a * F.col("mean_c") - b * F.col("mean_s")
        )
    )
    residual = y - F.col("level") - a * c - b * s
    aliases = {"level": "level_c", "a": "cos_c", "b": "sin_c", "rmse": "rmse_c"}
    return (
        fitted.groupBy("cell")
        .agg(
            *(
                F.first(name).alias(name)
                for name in ("weather_days", "level", "a", "b")
            ),
            F.sqrt(F.avg(residual * residual)).alias("rmse"),
        )
        .select(
            cell_to_geohash(),
            "weather_days",
            *(
                snap_to_zero(F.col(name)).alias(alias)
                for name, alias in aliases.items()
            ),
        )
    )


def monthly_quantiles(
    weather: DataFrame, percentiles: Sequence[int] = (5, 50, 95)
) -> DataFrame:
    """Estimate temperature quantiles per month and 10-degree latitude band (0.1% rank error)."""
    month = F.trunc("weather_date", "month").alias("month_start")
    band = (F.floor(F.col("lat") / 10) * 10).cast("int").alias("lat_band")
    quantiles = F.percentile_approx(
        "avg_tmpr_c", [pct / 100 for pct in percentiles], 1000
    )
    return (
        _filter_valid_dates(_filter_valid_readings(weather))
        .groupBy(month, band)
        .agg(
            F.count("*").alias("readings"),
            *(quantiles[i].alias(f"p{pct:02}_c") for i, pct in enumerate(percentiles)),
        )
    )
