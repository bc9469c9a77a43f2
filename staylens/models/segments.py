"""Hotel segmentation by stay type distribution."""

import operator
from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.bookings.dates import filter_valid_stay_dates
from staylens.functions.stays import STAY_TYPES, count_stay_types
from staylens.scratch import materialize


def segment_hotels(
    bookings: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster hotels by k-means on their five stay type shares.

    `centre_distance` is the Euclidean distance from a hotel's shares to its `segment` centroid.
    """
    total = F.count("*")
    counts = count_stay_types(F.col("nights"))
    profiles = materialize(
        filter_valid_stay_dates(bookings.filter(F.col("hotel_id").isNotNull()))
        .groupBy("hotel_id")
        .agg(
            total.alias("booking_count"),
            *((count / total).alias(name) for name, count in zip(STAY_TYPES, counts)),
        )
        # K-means initialization depends on row order, so sort to make runs reproducible.
        .sortWithinPartitions("hotel_id"),
        "profiles",
    )
    if profiles.isEmpty():
        clustered = profiles.withColumn("segment", F.lit(0))
    else:
        vectors = profiles.withColumn("features", array_to_vector(F.array(*STAY_TYPES)))
        # The block solver fails when there are fewer distinct profiles than segments.
        k_means = KMeans(
            k=num_segments, seed=seed, predictionCol="segment", tol=1e-3, solver="row"
        )
        clustered = k_means.fit(vectors).transform(vectors)

    centroids = clustered.groupBy("segment").agg(
        *(F.avg(name).alias(f"mean_{name}") for name in STAY_TYPES)
    )
    squared_diffs = (
        F.pow(F.col(name) - F.col(f"mean_{name}"), 2) for name in STAY_TYPES
    )
    # Safe to broadcast: there is only one centroid per segment.
    return clustered.join(F.broadcast(centroids), "segment").select(
        "hotel_id",
        "booking_count",
        "segment",
        F.sqrt(reduce(operator.add, squared_diffs)).alias("centre_distance"),
    )
