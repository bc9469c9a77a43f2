"""Popularity-based recommendations of hotels that a guest has not booked yet.

Hotels are ranked by guest count in one list per destination and one global list. A guest's interest
in a list is the number of its hotels they have booked. A hotel's score is the maximum, across its
lists, of that interest times the hotel's share of the list's guests.

The top k is exact without a guest-hotel cross join: scores decrease with rank, so if a guest has
booked n hotels in a list, their top k unbooked hotels from it are among its first n + k entries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.guests.travel import guest_bookings
from staylens.operators.joins import lookup_join
from staylens.operators.ordered import with_row_number
from staylens.operators.rows import repeat_rows, top_n_per_key
from staylens.scratch import materialize

# Destination ids are 32-bit, so the global list's id cannot collide with them.
_GLOBAL_LIST_ID = 1 << 32

# Interest per booked hotel in the global list, which models travel to a new destination.
_GLOBAL_LIST_WEIGHT = 0.25


def recommend_hotels(bookings: DataFrame, top_k: int = 5) -> DataFrame:
    """Return up to `top_k` highest-scoring hotels per guest, excluding those already booked."""
    visit_keys = ["user_id", "hotel_id"]
    destination = F.min("srch_destination_id").cast("bigint").alias("destination")
    visits = materialize(
        guest_bookings(bookings).groupBy(visit_keys).agg(destination), "visits"
    )
    rankings = _popularity_rankings(visits)

    booked_count = F.count("*")
    interest = booked_count * F.when(
        F.col("list_id") == _GLOBAL_LIST_ID, _GLOBAL_LIST_WEIGHT
    ).otherwise(1.0)
    guest_interests = (
        visits.join(rankings, "hotel_id")
        .groupBy("user_id", "list_id")
        .agg(interest.alias("interest"), (booked_count + top_k).alias("depth"))
    )
    candidates = (
        repeat_rows(guest_interests, "depth", "place")
        .join(rankings, ["list_id", "place"])
        .select(*visit_keys, (F.col("interest") * F.col("share")).alias("score"))
    )
    unbooked = (
        candidates.unionByName(visits.select(visit_keys), allowMissingColumns=True)
        .groupBy(visit_keys)
        .agg(
            F.max("score").alias("score"),
            F.bool_and(F.col("score").isNotNull()).alias("is_new"),
        )
        .filter("is_new")
    )
    top_hotels = top_n_per_key(
        unbooked, ["user_id"], [F.desc("score"), "hotel_id"], top_k, "rec_rank"
    )
    return top_hotels.select("user_id", "rec_rank", "hotel_id", "score")


def _popularity_rankings(visits: DataFrame) -> DataFrame:
    """Compute each hotel's rank (`place`) and guest `share` globally and in its main destination."""
    destination_count = F.when(
        F.col("destination").isNotNull(), F.struct("count", "destination")
    )
    list_ids = F.array_compact(
        F.array(F.max(destination_count)["destination"], F.lit(_GLOBAL_LIST_ID))
    )
    entries = (
        visits.groupBy("hotel_id", "destination")
        .count()
        .groupBy("hotel_id")
        .agg(F.sum("count").alias("guests"), list_ids.alias("list_ids"))
        .select("hotel_id", "guests", F.explode("list_ids").alias("list_id"))
    )
    totals = entries.groupBy("list_id").agg(F.sum("guests").alias("all_guests"))
    with_shares = lookup_join(entries, totals, "list_id").withColumns(
        {"share": F.col("guests") / F.col("all_guests"), "order": -F.col("guests")}
    )
    ranked = with_row_number(with_shares, ["list_id"], ["order", "hotel_id"], "place")
    return materialize(ranked.select("list_id", "place", "hotel_id", "share"), "lists")
