"""Hash bucketing on a single key, so that a batch reads only the buckets containing its keys."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from staylens.operators.joins import BROADCAST_THRESHOLD_BYTES, lookup_join
from staylens.operators.shards import assign_shard

BUCKET_COL = "bucket"

# A query plan may broadcast many key sets, so each gets only a fraction of the broadcast threshold.
KEY_BROADCAST_THRESHOLD_BYTES = BROADCAST_THRESHOLD_BYTES // 4
_KEY_OVERHEAD_BYTES = 40

# With n buckets, bucket IDs start at n. Each write can therefore use any of these counts, and
# readers do not need to know which one was used.
_BUCKET_COUNTS = [1 << bits for bits in range(13)]


def assign_bucket(key: str, max_buckets: int) -> Column:
    """Return each row's bucket ID, using at most `max_buckets` buckets."""
    num_buckets = max(count for count in _BUCKET_COUNTS if count <= max(max_buckets, 1))
    return num_buckets + assign_shard(num_buckets, F.col(key).cast("string"))


class BatchKeys:
    """The distinct `values` of a key column in a batch."""

    def __init__(self, rows: DataFrame, key: Column | str):
        self.values = rows.select(key).toDF("key").distinct()

    @cached_property
    def _measures(self) -> Row:
        key_str = F.col("key").cast("string")
        return self.values.select(
            F.collect_set(assign_shard(_BUCKET_COUNTS[-1], key_str)).alias("hashes"),
            F.zeroifnull(F.sum(F.octet_length(key_str) + _KEY_OVERHEAD_BYTES)).alias(
                "bytes"
            ),
        ).first()

    @property
    def are_few(self) -> bool:
        """Whether the key set is small enough to broadcast."""
        return self._measures.bytes <= KEY_BROADCAST_THRESHOLD_BYTES

    @cached_property
    def in_buckets(self) -> Column:
        """A predicate on `BUCKET_COL` that matches the buckets that may contain any of the keys."""
        hashes = self._measures.hashes
        bucket_ids = {
            count + key_hash % count for key_hash in hashes for count in _BUCKET_COUNTS
        }
        bitmap = "".join(
            "01"[bucket_id in bucket_ids]
            for bucket_id in range(1, 2 * _BUCKET_COUNTS[-1])
        )
        return F.substring(F.lit(bitmap), F.col(BUCKET_COL), 1) == "1"

    def select(self, rows: DataFrame, key: str) -> DataFrame:
        """Semi-join `rows` with the batch's keys on `key`. Null keys never match."""
        keys_df = self.values.toDF(key).hint(
            "broadcast" if self.are_few else "shuffle_hash"
        )
        return lookup_join(rows, keys_df, key, "semi").select(rows.columns)
