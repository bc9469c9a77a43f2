"""Per-hotel class distributions, with hierarchical smoothing for hotels with few or no bookings.

A profile is an array holding the share of bookings in each class. A hotel's counts are smoothed
toward its city's profile, each city toward its country, and each country toward the global profile.
The fewer bookings a level has, the more it shrinks toward its parent.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.hotels.groups import normalize_text
from staylens.operators.joins import null_safe_join
from staylens.scratch import materialize


def hotel_profiles(
    bookings: DataFrame,
    hotels: DataFrame,
    classes: Sequence[Column],
    is_evidence: Column,
    within: Sequence[str] = (),
    prior_weight: float = 10.0,
) -> DataFrame:
    """Materialize a `profile` for each combination of `hotel_id` and `within` values in `bookings`.

    `classes` are predicates on a booking. Only bookings matching `is_evidence` are used for
    training. The parent level acts as a prior equivalent to `prior_weight` bookings.
    """
    class_counts = F.array(
        *(F.count_if(is_evidence & in_class) for in_class in classes)
    )
    locations = hotels.select(
        F.col("id").alias("hotel_id"),
        *(normalize_text(name).alias(name) for name in ("country", "city")),
    )
    hotel_counts = materialize(
        bookings.groupBy(*within, "hotel_id")
        .agg(class_counts.alias("hits"), F.count_if(is_evidence).alias("seen"))
        .join(locations, "hotel_id", "left"),
        "counts",
    )

    class_totals = F.array(*(F.sum(F.col("hits")[i]) for i in range(len(classes))))

    def smooth(counts: Column, sample_size: Column, prior: Column) -> Column:
        total = sample_size + prior_weight
        return F.zip_with(counts, prior, lambda n, p: (n + prior_weight * p) / total)

    def aggregate_counts(keys: Sequence[str]) -> DataFrame:
        return hotel_counts.groupBy(*keys).agg(
            class_totals.alias("hits"), F.sum("seen").alias("seen")
        )

    def build_profiles(df: DataFrame, keys: Sequence[str], prior: Column) -> DataFrame:
        return df.select(
            *keys, smooth(F.col("hits"), F.col("seen"), prior).alias("profile")
        )

    global_profile = build_profiles(
        aggregate_counts([]), [], F.lit([1 / len(classes)] * len(classes))
    )
    keys = [*within, "country"]
    profiles = build_profiles(
        aggregate_counts(keys).withColumn("above", global_profile.scalar()),
        keys,
        F.col("above"),
    )
    for level_key, level_counts in (
        ("city", aggregate_counts([*keys, "city"])),
        ("hotel_id", hotel_counts),
    ):
        with_prior = null_safe_join(level_counts, profiles, keys)
        keys = [*keys, level_key]
        profiles = build_profiles(with_prior, keys, F.col("profile"))
    return materialize(profiles.drop("country", "city"), "profiles")
