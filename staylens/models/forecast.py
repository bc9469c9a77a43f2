"""Daily check-in forecasts per country, modeled as level x seasonal factor x weekday factor.

The level is an exponentially weighted mean of past weeks, and the seasonal factor comes from the
same weeks of the previous year. Weekly and weekday averages use trimmed means, so an outlier day,
such as one inflated by duplicate bookings, does not distort the forecast.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.bookings.dates import is_checkin, with_check_in
from staylens.operators.joins import null_safe_join
from staylens.scratch import materialize

_WEEKS_PER_YEAR = 52

# Half-life of the exponential weights used to estimate the level.
HALF_LIFE_WEEKS = 2.0

# Fraction of values that the trimmed mean drops from each tail: one day out of seven.
_TRIM_FRACTION = 0.15

# Daily pseudocounts added to a ratio's numerator and denominator to shrink it to 1 at low counts.
_SEASON_PRIOR = 40.0
_WEEKDAY_PRIOR = 0.5


def daily_checkins(bookings: DataFrame, hotels: DataFrame) -> DataFrame:
    """Count `checkins` per hotel `country` and `check_in` date."""
    hotel_countries = hotels.select(F.col("id").alias("hotel_id"), "country")
    counts = (
        bookings.filter(is_checkin())
        .join(hotel_countries, "hotel_id")
        .groupBy("country", "srch_ci")
        .agg(F.count("*").alias("checkins"))
    )
    return with_check_in(counts).filter(F.col("check_in").isNotNull()).drop("srch_ci")


def forecast_checkins(
    daily_counts: DataFrame,
    first_day: date,
    horizon_weeks: int = 4,
    half_life: float = HALF_LIFE_WEEKS,
) -> DataFrame:
    """Fit on data before `first_day` and return a `forecast` and `actual_count` per horizon day."""
    offset = F.datediff("check_in", F.lit(first_day))
    calendar_cols = {
        "week": F.floor(offset / 7).cast("int"),
        "weekday": F.pmod(offset, 7),
    }
    actuals = materialize(daily_counts.withColumns(calendar_cols), "daily-checkins")
    history = _weekly_history(actuals)
    levels = _forecast_levels(history, horizon_weeks, half_life)
    forecast_days = null_safe_join(levels, _weekday_factors(history), ["country"])
    return null_safe_join(
        forecast_days, actuals, ["country", *calendar_cols], "left"
    ).select(
        "country",
        F.date_add(F.lit(first_day), F.col("week") * 7 + F.col("weekday")).alias(
            "checkin_date"
        ),
        F.zeroifnull("checkins").alias("actual_count"),
        (F.col("level") * F.col("factor")).alias("forecast"),
    )


def _trimmed_mean(values: Column) -> Column:
    trim_count = F.floor(F.size(values) * _TRIM_FRACTION).cast("int")
    trimmed = F.slice(
        F.sort_array(values), trim_count + 1, F.size(values) - 2 * trim_count
    )
    return F.aggregate(
        trimmed, F.lit(0.0), lambda total, value: total + value
    ) / F.size(trimmed)


def _weekly_history(actuals: DataFrame) -> DataFrame:
    """Return the seven daily `counts` for each country and past `week` with any check-ins."""
    weekday_sums = (
        F.sum(F.when(F.col("weekday") == day, F.col("checkins"))) for day in range(7)
    )
    counts = F.array(*map(F.zeroifnull, weekday_sums)).alias("counts")
    return actuals.filter(F.col("week") < 0).groupBy("country", "week").agg(counts)


def _forecast_levels(
    history: DataFrame, horizon_weeks: int, half_life: float
) -> DataFrame:
    """Forecast the daily check-in `level` per country and zero-based horizon `week`."""
    week = F.col("week")
    daily_mean = F.col("typical")
    decay = 0.5 ** (1 / half_life)

    def estimate_level_before(end_week: int) -> Column:
        """Compute the EWMA. Weights sum to 1 from a country's first week, including empty weeks."""
        weighted_sum = F.sum(
            F.when(
                week < end_week, daily_mean * F.pow(F.lit(decay), end_week - 1 - week)
            )
        )
        return F.try_divide(
            weighted_sum * (1 - decay), 1 - F.pow(F.lit(decay), end_week - F.min(week))
        )

    def forecast_level(target_week: int) -> Column:
        in_seasonal_window = F.abs(week - (target_week - _WEEKS_PER_YEAR)) <= 2
        last_year_mean = F.sum(F.when(in_seasonal_window, daily_mean).otherwise(0)) / 5
        seasonal_factor = (last_year_mean + _SEASON_PRIOR) / (
            estimate_level_before(-_WEEKS_PER_YEAR) + _SEASON_PRIOR
        )
        return estimate_level_before(0) * F.coalesce(seasonal_factor, F.lit(1.0))

    return (
        history.withColumn("typical", _trimmed_mean(F.col("counts")))
        .groupBy("country")
        .agg(F.array(*map(forecast_level, range(horizon_weeks))).alias("levels"))
        .select("country", F.posexplode("levels").alias("week", "level"))
    )


def _weekday_factors(history: DataFrame) -> DataFrame:
    """Compute the multiplicative `factor` of each `weekday` relative to the weekly level."""
    weekday_counts = (F.collect_list(F.col("counts")[day]) for day in range(7))
    means = F.array(
        *(_trimmed_mean(counts) + _WEEKDAY_PRIOR for counts in weekday_counts)
    )
    return (
        history.groupBy("country")
        .agg(means.alias("means"))
        .select("country", "means", F.posexplode("means").alias("weekday", "mean"))
        .withColumn("factor", F.col("mean") / _trimmed_mean(F.col("means")))
    )
