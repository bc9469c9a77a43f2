"""Entry points that train and apply each model on a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.bookings.dates import filter_valid_booking_times
from staylens.models import (
    anomalies,
    distances,
    forecast,
    recommendations,
    segments,
    stay_types,
)
from staylens.sources.tables import Tables
from staylens.stays.state import BASE_YEAR, NEXT_YEAR


def stay_type_model(
    spark: SparkSession,
    data_dir: str,
    base_year: int = BASE_YEAR,
    next_year: int = NEXT_YEAR,
) -> DataFrame:
    """Train on the base year and predict stay types for the next year's bookings."""
    tables = Tables(spark, data_dir)
    predictions = stay_types.predict_stay_types(
        tables.read("bookings"), tables.read("hotels"), base_year, next_year
    )
    return predictions.select(
        "id", "hotel_id", "srch_ci", "stay_type", "predicted_type"
    )


def distance_imputation(
    spark: SparkSession, data_dir: str, cutoff: str = "2017-07-01"
) -> DataFrame:
    """Estimate guest-to-hotel distances for bookings on or after `cutoff` from earlier bookings."""
    tables = Tables(spark, data_dir)
    estimated = distances.estimate_distances(
        tables.read("bookings"), tables.read("hotels"), cutoff
    )
    return estimated.select(
        "id", "user_id", "hotel_id", "orig_destination_distance", "predicted_distance"
    )


def checkin_forecast(
    spark: SparkSession, data_dir: str, first_day: str = "2017-10-01"
) -> DataFrame:
    """Forecast four weeks of daily check-ins per country, alongside the actual counts."""
    tables = Tables(spark, data_dir)
    daily_counts = forecast.daily_checkins(
        tables.read("bookings"), tables.read("hotels")
    )
    return forecast.forecast_checkins(daily_counts, date.fromisoformat(first_day))


def hotel_recommendations(
    spark: SparkSession, data_dir: str, cutoff: str = "2017-07-01"
) -> DataFrame:
    """Recommend five new hotels per guest, based on bookings made before `cutoff`."""
    bookings = Tables(spark, data_dir).read("bookings")
    training_bookings = filter_valid_booking_times(
        bookings.filter(F.col("date_time") < cutoff)
    )
    return recommendations.recommend_hotels(training_bookings)


def hotel_stay_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hotels into five segments by stay type distribution."""
    return segments.segment_hotels(Tables(spark, data_dir).read("bookings"))


def booking_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-hotel anomaly score and top contributing feature of each valid-length stay."""
    tables = Tables(spark, data_dir)
    scored = anomalies.score_bookings(tables.read("bookings"), tables.read("hotels"))
    return scored.select(
        "id", "hotel_id", "srch_ci", "srch_co", "nights", "anomaly_score", "main_reason"
    )
