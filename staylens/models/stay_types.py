"""Stay type prediction without using the booking's check-out date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.bookings.dates import with_stay_dates
from staylens.functions.dates import in_year
from staylens.functions.stays import STAY_TYPES, dominant_stay_type, stay_type
from staylens.models.profiles import hotel_profiles
from staylens.operators.joins import null_safe_join


def predict_stay_types(
    bookings: DataFrame, hotels: DataFrame, training_year: int, target_year: int
) -> DataFrame:
    """Return target-year bookings with their actual `stay_type`, if known, and a `predicted_type`.

    The prediction is the most likely type at the booking's hotel in the training year. Package and
    non-package bookings are modeled separately because package stays tend to be longer.
    """
    year = F.year("check_in")
    labelled = (
        with_stay_dates(bookings.filter(in_year("srch_ci", training_year, target_year)))
        .withColumn("stay_type", stay_type(F.col("nights")))
        .withColumn("in_package", F.col("is_package").eqNullSafe(1))
    )
    profiles = hotel_profiles(
        labelled,
        hotels,
        classes=[F.col("stay_type") == name for name in STAY_TYPES],
        is_evidence=(year == training_year) & F.col("nights").isNotNull(),
        within=["in_package"],
        prior_weight=4.0,
    )
    most_likely_type = dominant_stay_type(
        [F.col("profile")[i] for i in range(len(STAY_TYPES))]
    )
    model = profiles.withColumn("predicted_type", most_likely_type).drop("profile")
    predictions = null_safe_join(
        labelled.filter(year == target_year), model, ["hotel_id", "in_package"]
    )
    return predictions.select(*bookings.columns, "stay_type", "predicted_type")
