"""Partitioning of arbitrarily large groups of sets into bounded cells for pairwise comparison."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.arrays import run_starts
from staylens.operators.joins import lookup_join
from staylens.operators.shards import explode_shards, assign_shard


def map_cells(
    members: DataFrame,
    group_col: str,
    load: Column,
    func: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` to batches of complete cells, with each cell's settled rows sorted first.

    `members` has a `set_id` and a `settled` flag, which marks members whose relation to each other
    is already known. Each group is split into tiles, where `load` is the fraction of a tile that a
    member occupies. A `cell` contains one or two tiles. Each pair in a group has `side` values that
    sum to 0 in exactly one cell, or in none if both are settled. A group of near duplicates that
    are mostly settled therefore needs few cells.
    """
    # Task retries must produce the same cells, so round loads to sum exactly and use a total order.
    settled = F.col("settled")
    load = F.ceil(load * 2**20) / 2**20
    tile_counts = members.groupBy(group_col).agg(
        F.ceil(F.sum(F.when(~settled, load))).alias("open_tiles"),
        F.ceil(F.sum(F.when(settled, load).otherwise(0))).alias("settled_tiles"),
    )
    open_tiles = F.col("open_tiles")
    settled_tiles = F.col("settled_tiles")
    tile = F.when(
        settled, open_tiles + assign_shard(settled_tiles, "set_id")
    ).otherwise(assign_shard(open_tiles, "set_id"))
    replication_factor = F.when(settled, open_tiles).otherwise(
        open_tiles + settled_tiles
    )
    other_tile = F.col("other_tile")
    cells = (
        lookup_join(members, tile_counts.filter(open_tiles > 0), group_col)
        .withColumn("other_tile", explode_shards(replication_factor))
        .select(
            *(name for name in members.columns if name != group_col),
            F.xxhash64(
                group_col, F.least(tile, other_tile), F.greatest(tile, other_tile)
            ).alias("cell"),
            F.signum(tile - other_tile).cast("int").alias("side"),
        )
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_cells(batches):
            yield from func(batch)

    sorted_cells = cells.repartition("cell").sortWithinPartitions(
        "cell", F.desc("settled"), "set_id"
    )
    return sorted_cells.mapInArrow(process_partition, schema)


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the components of each (`left`, `right`) pair, labelling each by its lowest index."""
    labels = labels.copy()
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels[labels], labels):
            labels = labels[labels]
    return labels


def _align_batches_to_cells(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Buffer the last cell of each sorted batch, since it may continue in the next batch."""
    buffered = []
    for batch in batches:
        batch = pa.concat_batches([*buffered, batch]) if buffered else batch
        last_cell_start = run_starts(batch["cell"].to_numpy())[-1]
        buffered = [batch.take(np.arange(last_cell_start, len(batch)))]
        if last_cell_start:
            yield batch[:last_cell_start]
    yield from buffered
