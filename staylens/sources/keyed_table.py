"""File-based merge-on-read tables that are updated by each micro-batch of a stream.

Each batch writes only its changes, which readers merge with the latest snapshot. Replays are
therefore idempotent, and a failed batch leaves the previous version readable. A new snapshot is
written once the cumulative cost of reading the changes reaches the cost of a snapshot, and at most
once every `compact_every` batches. Older snapshots and changes are then needed only for history
and can be expired by a storage retention policy.

Tables used for per-batch lookups set `bucket_by` to a key column. They are then hash-bucketed on
that column, and `matching` reads only the buckets for a batch's keys.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from staylens.operators.joins import fits_broadcast
from staylens.session import get_shuffle_partitions
from staylens.sources.batch_folder import BATCH_ID_COL, BatchFolder
from staylens.sources.buckets import (
    BUCKET_COL,
    KEY_BROADCAST_THRESHOLD_BYTES,
    BatchKeys,
    assign_bucket,
)
from staylens.sources.files import (
    Files,
    Schema,
    to_struct_type,
    repartition_for_write,
    empty_dataframe,
)

IS_DELETED_COL = "is_deleted"
IS_NEW_KEY_COL = "is_new_key"

# Estimated cost of opening a batch, in bytes scanned. Matches Spark's default file open cost.
_FILE_OPEN_COST_BYTES = 4 << 20


class _IncrementalTable(ABC):
    def __init__(
        self,
        spark: SparkSession,
        files: Files,
        storage_schema: StructType,
        compact_every: int,
        bucket_by: str | None,
        partitioned_by: Sequence[str] = (),
    ):
        self.spark = spark
        self._compact_every = compact_every
        self._bucket_by = bucket_by
        parallelism = min(
            get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
        self._buckets = parallelism // 2 if partitioned_by else 2 * parallelism
        if bucket_by:
            storage_schema = StructType(
                [*storage_schema, StructField(BUCKET_COL, IntegerType())]
            )
            partitioned_by = [*partitioned_by, BUCKET_COL]
        self._changes, self._copies = (
            BatchFolder(
                spark, files / subfolder, storage_schema, partitioned_by=partitioned_by
            )
            for subfolder in ("changes", "copies")
        )

    @abstractmethod
    def read(self, up_to: int | None = None, where: Column | bool = True) -> DataFrame:
        """Read the current table, or the table as of batch `up_to`.

        `where` is pushed down to the stored files and may reference only key columns.
        """

    def matching(
        self, keys: BatchKeys, up_to: int | None = None, where: Column | bool = True
    ) -> DataFrame:
        """Read the rows whose `bucket_by` value is in `keys`."""
        if not self._changes.batch_ids(up_to):
            return self.read(up_to)
        return keys.select(self.read(up_to, keys.in_buckets & where), self._bucket_by)

    def in_buckets_of(self, keys: BatchKeys, up_to: int | None = None) -> DataFrame:
        """Read all rows in the buckets for `keys`. The keys are not evaluated for an empty table."""
        return self.read(
            up_to, keys.in_buckets if self._changes.batch_ids(up_to) else True
        )

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been applied."""
        return self._changes.has(batch_id)

    def changes(self, batch_id: int) -> DataFrame:
        """Read the change records written by a batch."""
        return self._changes.batch(batch_id).drop(BUCKET_COL)

    def _parts(self, up_to: int | None) -> tuple[int | None, list[int]]:
        """Return the latest snapshot ID, if any, and the IDs of the batches applied after it."""
        snapshot_id = max(self._copies.batch_ids(up_to), default=None)
        applied_ids = self._changes.batch_ids(up_to)
        return snapshot_id, [
            batch_id
            for batch_id in applied_ids
            if snapshot_id is None or batch_id > snapshot_id
        ]

    def _store(
        self, changes_df: DataFrame, batch_id: int, arranged: bool = False
    ) -> None:
        self._changes.write(self._bucketed(changes_df), batch_id, arranged=arranged)
        if self._copy_is_due(batch_id):
            self._copies.write(self._bucketed(self.read(batch_id)), batch_id)

    def _copy_is_due(self, batch_id: int) -> bool:
        """Return whether rereading the changes on every batch has cost at least the base size."""
        snapshot_id, change_ids = self._parts(batch_id)
        if len(change_ids) < self._compact_every:
            return False
        sizes = [self._changes.size(change_id) for change_id in change_ids]
        base_size = (
            sizes.pop(0) if snapshot_id is None else self._copies.size(snapshot_id)
        )
        return (
            sum(accumulate(size + _FILE_OPEN_COST_BYTES for size in sizes)) >= base_size
        )

    def _bucketed(self, df: DataFrame) -> DataFrame:
        if not self._bucket_by:
            return df
        return df.withColumn(BUCKET_COL, assign_bucket(self._bucket_by, self._buckets))


class KeyedTable(_IncrementalTable):
    """A table with typically one row per key. A batch replaces or deletes all rows for its keys."""

    def __init__(
        self,
        spark: SparkSession,
        files: Files,
        schema: Schema,
        keys: Sequence[str],
        compact_every: int = 16,
        bucket_by: str | None = None,
        partitioned_by: Sequence[str] = (),
    ):
        self.schema = to_struct_type(schema)
        self.keys = list(keys)
        flag_fields = (
            StructField(name, BooleanType())
            for name in (IS_DELETED_COL, IS_NEW_KEY_COL)
        )
        storage_schema = StructType([*self.schema, *flag_fields])
        super().__init__(
            spark, files, storage_schema, compact_every, bucket_by, partitioned_by
        )

    def upsert(
        self,
        df: DataFrame,
        batch_id: int,
        delete_if: Column | bool = False,
        *,
        new_if: Column | bool = False,
        arranged: bool = False,
    ) -> None:
        """Insert, update or delete the keys in `df`. Compatible with `foreachBatch`.

        `new_if` marks keys the caller guarantees are new, so readers can skip looking for old rows.
        Set `arranged` if `df` derives from `arrange`, to write it without another shuffle.
        """
        self._store(self._flagged(df, delete_if, new_if), batch_id, arranged)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition `df` to match the table, so that rows can be expanded after the shuffle."""
        return repartition_for_write(
            self._bucketed(df), self._changes.partitioned_by
        ).drop(BUCKET_COL)

    def replace(self, stale_df: DataFrame, df: DataFrame, batch_id: int) -> None:
        """Upsert `df` and delete the keys in `stale_df` that are not in `df`."""
        changes_df = self._flagged(df)
        if self._changes.batch_ids(batch_id - 1):
            tombstones_df = (
                stale_df.select(self.keys)
                .distinct()
                .withColumn(IS_DELETED_COL, F.lit(True))
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._store(changes_df, batch_id)

    def upserted(self, batch_id: int) -> DataFrame:
        """Read the rows inserted or updated by a batch."""
        return self._live(self.changes(batch_id))

    def follow_changes(self) -> DataFrame:
        """Stream the change records of all batches, without the partition columns.

        For deletes, only the key columns are guaranteed to be populated.
        """
        return self._changes.stream().drop(*self._changes.partitioned_by)

    def read(self, up_to: int | None = None, where: Column | bool = True) -> DataFrame:
        return self.picked(lambda df: df, up_to, where)

    def picked(
        self,
        key_filter: Callable[[DataFrame], DataFrame],
        up_to: int | None = None,
        where: Column | bool = True,
    ) -> DataFrame:
        """Read the rows whose keys pass `key_filter`, which runs before batches are merged."""
        snapshot_id, change_ids = self._parts(up_to)
        predicate = F.lit(where)
        if snapshot_id is not None:
            base_id = snapshot_id
            base_df = self._copies.batch(snapshot_id).filter(predicate)
        elif change_ids:
            base_id = change_ids.pop(0)
            base_df = self._live(self._changes.batch(base_id).filter(predicate))
        else:
            return empty_dataframe(self.spark, self.schema)
        if not change_ids:
            return key_filter(base_df.select(self.schema.names))
        older_df = base_df.select(
            *self.schema.names, F.lit(base_id).alias(BATCH_ID_COL)
        )
        intermediate_df = self._changes.read(change_ids[:-1]).filter(
            predicate & ~F.col(IS_DELETED_COL)
        )
        older_df = older_df.union(intermediate_df.select(older_df.columns))
        retained_df = self._not_replaced(
            key_filter(older_df), self._changes.read(change_ids).filter(predicate)
        )
        return retained_df.union(
            key_filter(
                self._live(self._changes.batch(change_ids[-1]).filter(predicate))
            )
        )

    def _not_replaced(self, df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Drop the rows whose key is updated or deleted by a later batch in `changes_df`.

        The size of the changed keys is measured explicitly. They compress so well that Spark, which
        estimates from file size, would otherwise broadcast millions of them.
        """
        changes_df = changes_df.filter(
            F.isnull(IS_NEW_KEY_COL) | ~F.col(IS_NEW_KEY_COL)
        )
        key_aliases = {key: f"_changed_{key}" for key in self.keys}
        latest_df = (
            changes_df.groupBy(self.keys)
            .agg(F.max(BATCH_ID_COL))
            .toDF(*key_aliases.values(), "_newest")
        )
        join_hint = (
            "broadcast"
            if fits_broadcast(latest_df, KEY_BROADCAST_THRESHOLD_BYTES)
            else "merge"
        )
        is_replaced = [
            F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
        ]
        is_replaced.append(F.col(BATCH_ID_COL) < F.col("_newest"))
        return df.join(latest_df.hint(join_hint), is_replaced, "anti").select(
            self.schema.names
        )

    def _flagged(
        self,
        df: DataFrame,
        is_deleted: Column | bool = False,
        is_new_key: Column | bool = False,
    ) -> DataFrame:
        return df.select(
            *self.schema.names,
            F.lit(is_deleted).eqNullSafe(True).alias(IS_DELETED_COL),
            F.lit(is_new_key).eqNullSafe(True).alias(IS_NEW_KEY_COL),
        )

    def _live(self, changes_df: DataFrame) -> DataFrame:
        return changes_df.filter(~F.col(IS_DELETED_COL)).select(self.schema.names)


class SummaryTable(_IncrementalTable):
    """Per-key aggregates. Each batch appends partial aggregates without reading existing ones.

    `merge` maps each value column to the aggregate function that merges it, such as `F.sum`. All
    other columns form the grouping key.
    """

    def __init__(
        self,
        spark: SparkSession,
        files: Files,
        schema: Schema,
        merge: Mapping[str, Callable[[str], Column]],
        compact_every: int = 16,
        bucket_by: str | None = None,
    ):
        self._keys = [
            name for name in to_struct_type(schema).names if name not in merge
        ]
        self._merge = merge
        super().__init__(spark, files, to_struct_type(schema), compact_every, bucket_by)

    def add(self, summaries_df: DataFrame, batch_id: int) -> None:
        """Append a batch's aggregates, one row per key. Compatible with `foreachBatch`."""
        self._store(summaries_df, batch_id)

    def read(self, up_to: int | None = None, where: Column | bool = True) -> DataFrame:
        snapshot_id, change_ids = self._parts(up_to)
        summaries_df = self._changes.read(change_ids).drop(BATCH_ID_COL)
        if snapshot_id is not None:
            summaries_df = summaries_df.unionByName(self._copies.batch(snapshot_id))
        agg_exprs = (
            agg_func(name).alias(name) for name, agg_func in self._merge.items()
        )
        return summaries_df.filter(F.lit(where)).groupBy(self._keys).agg(*agg_exprs)

    def groups_touched_by(self, batch_id: int) -> DataFrame:
        """Read the table as of a batch, limited to the `bucket_by` values in that batch."""
        if self._parts(batch_id) == (None, [batch_id]):
            return self.changes(batch_id)
        return self.matching(
            BatchKeys(self.changes(batch_id), self._bucket_by), batch_id
        )
