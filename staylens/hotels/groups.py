"""Duplicate listing detection and spatial clustering of hotels into districts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.geo import is_valid_position
from staylens.operators.clusters import cluster_within
from staylens.operators.components import label_components
from staylens.operators.joins import lookup_join


def normalize_text(col_name: str) -> Column:
    """Trim and lowercase a string column, converting empty strings to null."""
    return F.nullif(F.lower(F.trim(col_name)), F.lit(""))


def hotel_positions(hotels: DataFrame) -> DataFrame:
    """Return `id`, `lat` and `lng` for hotels with valid coordinates."""
    positions = hotels.select(
        "id", F.col("latitude").alias("lat"), F.col("longitude").alias("lng")
    )
    return positions.filter(is_valid_position(F.col("lat"), F.col("lng")))


def find_duplicate_groups(hotels: DataFrame) -> DataFrame:
    """Find connected components of listings in the same city that share a name or an address.

    Each listing gets an edge to the lowest ID with the same match key, avoiding all-pairs edges.
    """
    key_cols = ["country", "city", "kind", "text"]
    match_values = F.array(normalize_text("hotel_name"), normalize_text("address"))
    match_keys = hotels.select(
        "id",
        normalize_text("country").alias("country"),
        normalize_text("city").alias("city"),
        F.posexplode(match_values).alias("kind", "text"),
    ).dropna()
    duplicate_keys = (
        match_keys.groupBy(key_cols)
        .agg(F.min("id").alias("first_id"), F.count("*").alias("listings"))
        .filter(F.col("listings") > 1)
    )
    edges = lookup_join(match_keys, duplicate_keys, key_cols).select("id", "first_id")
    groups = label_components(
        hotels.select(F.col("id").alias("hotel_id")), "hotel_id", edges
    )
    return groups.select("hotel_id", "group_id", "group_size")


def cluster_districts(hotels: DataFrame, radius_km: float = 1.0) -> DataFrame:
    """Group hotels into districts by single-linkage clustering, with links up to `radius_km`."""
    clusters = cluster_within(hotel_positions(hotels), radius_km)
    return clusters.toDF("hotel_id", "district_id", "district_size")
