"""Per-hotel anomaly scoring for bookings that pass the rule-based stay length check.

Uses the histogram-based outlier score (HBOS; Goldstein and Dengel, 2012): each feature is binned,
and the rarer a booking's bins are at its hotel, the higher its score.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.bookings.dates import filter_valid_stays, with_booked_at
from staylens.bookings.lead_time import lead_days
from staylens.models.profiles import hotel_profiles
from staylens.operators.rows import with_computed

# Inclusive lower bin edges per feature. Invalid values, such as a booking made after check-in or
# one with no adults, fall below the first edge and so get their own low-frequency bin.
BIN_STARTS = {
    "nights": (2, 4, 8, 15, 22),
    "lead_days": (0, 7, 30, 90, 180, 365),
    "adults": (1, 3, 5),
    "children": (0, 1, 3),
    "rooms": (1, 2, 4),
    "guests_per_room": (1, 3, 5),
}


def _feature_columns() -> dict[str, Column]:
    adults, children, rooms = map(
        F.col, ("srch_adults_cnt", "srch_children_cnt", "srch_rm_cnt")
    )
    return {
        "nights": F.col("nights"),
        "lead_days": lead_days(),
        "adults": adults,
        "children": children,
        "rooms": rooms,
        "guests_per_room": F.try_divide(
            adults.cast("bigint") + F.zeroifnull(children), rooms
        ),
    }


def score_bookings(bookings: DataFrame, hotels: DataFrame) -> DataFrame:
    """Return each valid stay that has a hotel id, with `nights`, `anomaly_score` and `main_reason`.

    The score is in bits: the sum over features of log2(share of the hotel's most frequent bin /
    share of the booking's bin). A booking in the most frequent bin of every feature scores 0 and
    has a null reason. Null features contribute 0.
    """
    bin_cols, bin_ranges, offset = {}, {}, 0
    for name, value in _feature_columns().items():
        edges_reached = ((value >= edge).cast("int") for edge in BIN_STARTS[name])
        bin_cols[f"{name}_bin"] = reduce(operator.add, edges_reached) + offset
        bin_ranges[name] = range(offset, offset + len(BIN_STARTS[name]) + 1)
        offset = bin_ranges[name].stop

    stays = with_booked_at(
        filter_valid_stays(bookings.filter(F.col("hotel_id").isNotNull()))
    )
    binned = with_computed(stays, **bin_cols)
    classes = [
        F.col(f"{name}_bin") == index
        for name in bin_ranges
        for index in bin_ranges[name]
    ]
    profiles = hotel_profiles(binned, hotels, classes, F.lit(True), prior_weight=20.0)

    def score_bins(bin_range: range) -> Column:
        shares = F.slice("profile", bin_range.start + 1, len(bin_range))
        return F.transform(shares, lambda share: F.log2(F.array_max(shares) / share))

    model = profiles.select(
        "hotel_id", F.concat(*map(score_bins, bin_ranges.values())).alias("bits")
    )
    scores = {name: F.zeroifnull(F.get("bits", f"{name}_bin")) for name in bin_ranges}
    max_score = F.col("worst")
    reason = F.coalesce(
        *(F.when(value == max_score, name) for name, value in scores.items())
    )
    return (
        binned.join(model, "hotel_id")
        .withColumn("worst", F.greatest(*scores.values()))
        .select(
            *bookings.columns,
            "nights",
            reduce(operator.add, scores.values()).alias("anomaly_score"),
            F.when(max_score > 0, reason).alias("main_reason"),
        )
    )
