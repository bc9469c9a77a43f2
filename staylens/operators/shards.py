"""Key salting: split a hot key's rows into shards that can be processed in parallel."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.session import get_shuffle_partitions

SHARD_COL = "shard"

# Only the most frequent keys are salted. Any other key has under 1 / _MAX_HOT_KEYS of the rows.
_MAX_HOT_KEYS = 2000


def assign_shard(num_shards: Column | int, *columns: Column | str) -> Column:
    """Hash `columns` to a shard ID in the range [0, `num_shards`)."""
    return F.pmod(F.xxhash64(*columns), num_shards).cast("int")


def explode_shards(num_shards: Column | int) -> Column:
    """Replicate a row to every shard, so that it joins with rows salted by `assign_shard`."""
    return F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))


def count_hot_key_shards(
    df: DataFrame, key: str, min_shard_size: int = 500
) -> DataFrame:
    """Return the keys that need more than one shard, with their shard count in `shards`.

    The target shard size is a quarter of the average shuffle partition, so the total shard count
    across all hot keys scales with the number of partitions rather than with data volume.
    """
    count = F.col("count")
    key_counts = df.filter(F.col(key).isNotNull()).groupBy(key).count()
    rows_per_partition = key_counts.select(
        F.sum(count)
    ).scalar() / get_shuffle_partitions(df.sparkSession)
    num_shards = F.ceil(
        count / F.greatest(rows_per_partition / 4, F.lit(min_shard_size))
    )
    return (
        key_counts.select(key, num_shards.alias("shards"))
        .filter(F.col("shards") > 1)
        .orderBy(F.desc("shards"), key)
        .limit(_MAX_HOT_KEYS)
    )


@dataclass(frozen=True)
class HotKeys:
    """Shard counts for the hot values of a string or integer `key` column.

    `least` is the minimum for any value. The counts affect only partitioning, never join results.
    """

    key: str
    shards: Mapping[str | int, int] = field(default_factory=dict)
    least: int = 1

    @classmethod
    def of(cls, shard_counts: DataFrame) -> "HotKeys":
        """Collect the small result of `count_hot_key_shards`. A null-key row sets `least`."""
        shards = dict(shard_counts.collect())
        min_shards = shards.pop(None, 1)
        return cls(shard_counts.columns[0], shards, min_shards)

    @classmethod
    def measure(cls, df: DataFrame, key: str) -> "HotKeys":
        """Detect the hot keys in a batch DataFrame."""
        return cls.of(count_hot_key_shards(df, key))

    def deal(self, df: DataFrame, *hash_cols: Column | str) -> DataFrame:
        """Add the salt column `SHARD_COL`, assigning each row to one of its key's shards."""
        return df.withColumn(SHARD_COL, assign_shard(self._shard_count(), *hash_cols))

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row to all of its key's shards, with the shard ID in `SHARD_COL`."""
        return df.withColumn(SHARD_COL, explode_shards(self._shard_count()))

    def _shard_count(self) -> Column:
        key = F.col(self.key)
        shards_by_key = F.from_json(F.lit(json.dumps(self.shards)), "map<string, int>")
        # Map lookups are linear scans, so run the cheap set membership check first.
        hot_key_shards = F.when(
            key.isin(*self.shards), shards_by_key[key.cast("string")]
        )
        return F.greatest(hot_key_shards, F.lit(self.least))
