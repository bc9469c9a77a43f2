"""Top-N rivals per hotel, ranked by the exact Jaccard similarity of their guest sets.

Regular guests visit few hotels, so their hotel pairs are enumerated directly. Doing the same for
agencies would cause a quadratic blowup. Instead, hotels are grouped by their set of agencies. When
the overlap consists only of agencies, similarity to hotels in a group varies only with their guest
count, so only the few with the fewest guests need to be considered as candidates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.guests.travel import guest_bookings
from staylens.operators.joins import fan_out_join, lookup_join
from staylens.operators.rows import top_n_per_key
from staylens.operators.shards import HotKeys
from staylens.scratch import materialize

_MIN_SHARED_GUESTS = 2


def closest_rivals(
    bookings: DataFrame, top: int = 5, agency_threshold: int = 64
) -> DataFrame:
    """Return up to `top` rivals per hotel with at least two shared guests, ranked by similarity.

    Ties go to the lower `rival_id`. A guest with more than `agency_threshold` distinct hotels is
    treated as an agency. The threshold affects performance but not the result.
    """
    visits = guest_bookings(bookings).select("user_id", "hotel_id").distinct()
    guests = visits.groupBy("user_id").agg(
        (F.count("*") > agency_threshold).alias("is_agency")
    )
    visits = materialize(lookup_join(visits, guests, "user_id"), "visits")
    agency_id = F.when(F.col("is_agency"), F.col("user_id"))
    hotels = visits.groupBy("hotel_id").agg(
        F.count("*").alias("guests"),
        F.sort_array(F.collect_list(agency_id)).alias("agencies"),
    )
    hotels = materialize(hotels, "hotel-guests")

    direct_pairs = (
        visits.filter(~F.col("is_agency"))
        .groupBy("user_id")
        .agg(F.collect_list("hotel_id").alias("visited"))
        .select(F.explode("visited").alias("hotel_id"), "visited")
        .select(
            "hotel_id",
            F.explode("visited").alias("rival_id"),
            F.lit(1).alias("ordinary"),
        )
    )
    intersection_size = F.col("ordinary") + F.size(
        F.array_intersect("agencies", "rival_agencies")
    )
    union_size = F.col("guests") + F.col("rival_guests") - F.col("shared_guests")
    pairs = (
        direct_pairs.union(
            _agency_candidate_pairs(hotels, top).withColumn("ordinary", F.lit(0))
        )
        .filter(F.col("hotel_id") != F.col("rival_id"))
        .groupBy("hotel_id", "rival_id")
        .agg(F.sum("ordinary").alias("ordinary"))
        .join(hotels, "hotel_id")
        .join(hotels.toDF("rival_id", "rival_guests", "rival_agencies"), "rival_id")
        .withColumn("shared_guests", intersection_size)
        .filter(F.col("shared_guests") >= _MIN_SHARED_GUESTS)
        .withColumn("similarity", F.col("shared_guests") / union_size)
    )
    ranked = top_n_per_key(
        pairs, ["hotel_id"], [F.desc("similarity"), "rival_id"], top, "rival_rank"
    )
    return ranked.select(
        "hotel_id", "rival_rank", "rival_id", "shared_guests", "similarity"
    )


def _agency_candidate_pairs(hotels: DataFrame, top: int) -> DataFrame:
    """Pair each hotel with the smallest hotels of every group it may share two agencies with.

    Uses prefix filtering: if two hotels share two agencies, at least one is not the most frequent
    agency of either hotel. Each hotel can therefore drop its most frequent agency, and the most
    frequent agency overall generates no pairs.
    """
    eligible = hotels.filter(F.size("agencies") >= _MIN_SHARED_GUESTS)
    exploded = eligible.select("hotel_id", F.explode("agencies").alias("agency"))
    with_counts = lookup_join(exploded, exploded.groupBy("agency").count(), "agency")
    sorted_agencies = F.sort_array(F.collect_list(F.struct("count", "agency")))[
        "agency"
    ]
    prefix_agency = F.explode(
        F.slice("by_size", 1, F.size("by_size") - (_MIN_SHARED_GUESTS - 1))
    )
    prefixes = with_counts.groupBy("hotel_id").agg(sorted_agencies.alias("by_size"))
    prefixes = materialize(
        prefixes.select("hotel_id", prefix_agency.alias("agency")), "agency-hotels"
    )

    # Keep `top + 1` because a hotel may itself be among the smallest in its group.
    smallest = top_n_per_key(
        eligible, ["agencies"], ["guests", "hotel_id"], top + 1, "place"
    )
    candidates = prefixes.join(smallest, "hotel_id", "semi").toDF("rival_id", "agency")
    pairs = fan_out_join(
        prefixes, candidates, HotKeys.measure(prefixes, "agency"), ["hotel_id"]
    )
    return pairs.select("hotel_id", "rival_id")
