"""Check-in reports by hotel, city and country. Bookings are aggregated per hotel before joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.bookings.dates import is_checkin
from staylens.operators.joins import lookup_join, null_safe_join
from staylens.operators.ordered import SLICE_COL, sum_of, with_preceding_aggregate
from staylens.operators.rows import top_n_per_key
from staylens.scratch import materialize
from staylens.sources.files import Files

_COUNTS_PER_BUCKET = 4096


def checkin_counts(bookings: DataFrame) -> DataFrame:
    """Return `checkin_count` for each `hotel_id` with at least one check-in."""
    checkins = bookings.filter(F.col("hotel_id").isNotNull() & is_checkin())
    return checkins.groupBy("hotel_id").agg(F.count("*").alias("checkin_count"))


def checkins_by(counts: DataFrame, hotels: DataFrame, *group_cols: str) -> DataFrame:
    """Sum check-ins by the given `hotels` columns. Duplicate hotel rows are each counted."""
    joined = lookup_join(
        hotels.select(F.col("id").alias("hotel_id"), *group_cols), counts, "hotel_id"
    )
    return joined.groupBy(*group_cols).agg(
        F.sum("checkin_count").alias("checkin_count")
    )


def rank_hotels(idle_days: DataFrame, hotels: DataFrame) -> DataFrame:
    """Rank hotels by check-in count. Ties share a rank and leave a gap, as with SQL `RANK`.

    Ranks are derived from a histogram of check-in counts to avoid a global sort of the hotels.
    """
    totals = materialize(
        idle_days.withColumnRenamed("clean_hotel_id", "hotel_id"), "idle-days"
    )
    histogram = (
        totals.groupBy("checkin_count")
        .count()
        .withColumn("place", -F.col("checkin_count"))
        .withColumn(SLICE_COL, F.floor(F.col("place") / _COUNTS_PER_BUCKET))
    )
    ranks = with_preceding_aggregate(
        histogram, [], ["place"], "busier", sum_of(F.col("count"))
    ).select("checkin_count", (F.col("busier") + 1).alias("checkin_rank"))
    hotel_names = hotels.select(F.col("id").alias("hotel_id"), "hotel_name")
    return (
        lookup_join(totals, ranks, "checkin_count")
        .join(hotel_names, "hotel_id", "left")
        .select("hotel_id", "hotel_name", "checkin_count", "idle_days", "checkin_rank")
    )


def export_ranking(ranking: DataFrame, folder: Files, num_files: int = 1) -> DataFrame:
    """Write the ranking to one or more files, range-partitioned and sorted by rank.

    Only this final sort and write is limited to `num_files` tasks, and it has one row per hotel.
    """
    partitioned = ranking.repartitionByRange(num_files, "checkin_rank", "hotel_id")
    return folder.write(partitioned.sortWithinPartitions("checkin_rank", "hotel_id"))


def area_rollup(idle_days: DataFrame, hotels: DataFrame) -> DataFrame:
    """Roll up registered hotel counts, check-ins and idle days by city, country and grand total."""
    level = F.when(F.grouping("country") == 1, "all").when(
        F.grouping("city") == 1, "country"
    )
    return (
        hotels.join(idle_days, F.col("id") == F.col("clean_hotel_id"))
        .rollup("country", "city")
        .agg(
            level.otherwise("city").alias("area_level"),
            F.count("*").alias("hotel_count"),
            F.sum("checkin_count").alias("checkin_count"),
            F.sum("idle_days").alias("idle_days"),
        )
        .select(
            "area_level", "country", "city", "hotel_count", "checkin_count", "idle_days"
        )
    )


def busiest_per_city(counts: DataFrame, hotels: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each city's top hotels and their share of its check-ins. Break ties by lowest id."""
    city_keys = ["country", "city"]
    joined = hotels.select(
        F.col("id").alias("hotel_id"), "hotel_name", *city_keys
    ).join(counts, "hotel_id")
    top_hotels = top_n_per_key(
        joined, city_keys, [F.desc("checkin_count"), "hotel_id"], top_n, "city_rank"
    )
    city_totals = joined.groupBy(city_keys).agg(
        F.sum("checkin_count").alias("city_total")
    )
    return null_safe_join(top_hotels, city_totals, city_keys).select(
        *city_keys,
        "city_rank",
        "hotel_id",
        "hotel_name",
        "checkin_count",
        (F.col("checkin_count") / F.col("city_total")).alias("city_share"),
    )
