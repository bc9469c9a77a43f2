"""Equi-joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.shards import SHARD_COL, HotKeys
from staylens.session import get_shuffle_partitions

BROADCAST_THRESHOLD_BYTES = 64 << 20


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join facts to a lookup table that has just been aggregated by the join key.

    Adaptive query execution (AQE) splits skewed partitions only if both sides come directly from a
    shuffle, and an aggregated side would reuse its existing partitioning. Passing the keys through
    a generator makes Spark treat them as new columns, which forces a shuffle on that side too.
    """
    keys = [on] if isinstance(on, str) else list(on)
    value_cols = (name for name in lookup.columns if name not in keys)
    return facts.join(
        lookup.select(F.inline(F.array(F.struct(*keys))), *value_cols), keys, how
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    hot_keys: HotKeys,
    left_id_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform a many-to-many inner or left join on `hot_keys.key`.

    The output is larger than the input. AQE sees only input sizes, so it would miss the skew and
    coalesce to too few partitions. Instead, hot keys on the left are salted by a hash of
    `left_id_cols`, and the partition count is fixed.
    """
    keys = [hot_keys.key, SHARD_COL]
    num_partitions = get_shuffle_partitions(left.sparkSession)
    left = hot_keys.deal(left, *left_id_cols).repartition(num_partitions, *keys)
    return left.join(
        hot_keys.copy(right).repartition(num_partitions, *keys).hint("merge"), keys, how
    ).drop(SHARD_COL)


def salted_join(facts: DataFrame, lookup: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Inner join on `hot_keys.key`, salting the hot keys in `facts`. Also supports streams."""
    # Hash the partition ID too, so that duplicate rows do not all land in the same shard.
    salted = hot_keys.deal(facts, F.spark_partition_id(), *facts.columns)
    return salted.join(hot_keys.copy(lookup), [hot_keys.key, SHARD_COL]).drop(SHARD_COL)


def stream_lookup_join(
    stream: DataFrame,
    lookup: DataFrame,
    key: str,
    backlog: DataFrame | None = None,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Inner join a stream to a static lookup table with a flat schema.

    The table is broadcast if its estimated size is small enough, and shuffled otherwise. AQE then
    handles skew, but only for stateless streams. For a stateful stream, pass `backlog`: a batch of
    the stream's rows used to detect the keys that need salting.
    """
    if fits_broadcast(lookup, broadcast_bytes):
        return stream.join(F.broadcast(lookup), key)
    if backlog is None:
        return stream.join(lookup.hint("merge"), key)
    return salted_join(stream, lookup.hint("merge"), HotKeys.measure(backlog, key))


def fits_broadcast(
    df: DataFrame, broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> bool:
    """Return whether a flat DataFrame's estimated in-memory size is within `broadcast_bytes`.

    Compressed file size is not a reliable proxy. Each row is estimated as one 8-byte word per
    field, a few words of hash table overhead, and the length of its string and binary values.
    """
    var_length_cols = (
        name for name, dtype in df.dtypes if dtype in ("string", "binary")
    )
    fixed_bytes = F.lit(8 * (len(df.columns) + 4))
    row_bytes = sum(
        (F.zeroifnull(F.octet_length(name)) for name in var_length_cols), fixed_bytes
    )
    return df.select(F.zeroifnull(F.sum(row_bytes))).first()[0] <= broadcast_bytes
