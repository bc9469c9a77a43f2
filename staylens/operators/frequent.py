"""Heavy-hitter detection with a fixed-size summary.

This is the mergeable form of the Misra-Gries summary (Agarwal et al., "Mergeable Summaries",
2012). With `capacity` counters, an estimate never exceeds the true count and is at most
`total / capacity` below it, regardless of how the rows were batched.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_counts(
    summary: DataFrame, batch_counts: DataFrame, key: str, capacity: int
) -> DataFrame:
    """Merge a batch's exact `count` per key into a summary of `estimate` and `total` per key."""
    merged = (
        summary.select(key, "estimate")
        .union(batch_counts.select(key, "count"))
        .groupBy(key)
        .agg(F.sum("estimate").alias("estimate"))
    )
    top_keys = merged.orderBy(F.desc("estimate"), key).limit(capacity)
    # No evicted counter exceeds the smallest retained one, so subtract that from every counter.
    decrement = top_keys.select(
        F.when(F.count("*") == capacity, F.min("estimate")).otherwise(0)
    ).scalar()
    previous_total = summary.select(F.zeroifnull(F.max("total"))).scalar()
    batch_total = batch_counts.select(F.zeroifnull(F.sum("count"))).scalar()
    return top_keys.withColumns(
        {
            "estimate": F.col("estimate") - decrement,
            "total": previous_total + batch_total,
        }
    )
