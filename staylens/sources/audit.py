"""Health checks for topic partitions, to run before a replay or a restart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.ordered import SLICE_COL, max_of, with_preceding_aggregate

# Offsets are unique within a partition, so a slice holds at most this many messages.
_OFFSETS_PER_SLICE = 1 << 18


def audit_partitions(messages: DataFrame, source_col: str = "topic") -> DataFrame:
    """Report offset gaps, out-of-order timestamps and duplicate values per source and partition."""
    keys = [source_col, "msg_partition"]
    offset = F.col("msg_offset")
    sliced = messages.select(
        *keys, offset, "msg_time", F.floor(offset / _OFFSETS_PER_SLICE).alias(SLICE_COL)
    )
    ordering_stats = (
        with_preceding_aggregate(
            sliced, keys, ["msg_offset"], "newest_before", max_of(F.col("msg_time"))
        )
        .groupBy(keys)
        .agg(
            F.count("*").alias("messages"),
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
            (F.max(offset) - F.min(offset) - F.count("*") + 1).alias("missing_offsets"),
            F.count_if(F.col("msg_time") < F.col("newest_before")).alias(
                "out_of_order"
            ),
        )
    )
    # Payloads can be large, so shuffle their SHA-256 digests instead.
    digests = messages.select(*keys, F.unhex(F.sha2("msg_value", 256)).alias("digest"))
    payload_stats = digests.groupBy(keys).agg(
        (F.count("digest") - F.count_distinct("digest")).alias("redelivered"),
        F.count_if(F.col("digest").isNull()).alias("null_values"),
    )
    return ordering_stats.join(payload_stats, keys)
