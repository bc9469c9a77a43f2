"""Candidate generation with index-level skipping: small groups of sets that contain every match.

Each prefix shingle has a posting list of the sets that contain it. A list is split into blocks by
set size, each sorted by the shingle's position in the set. All postings in a block require the same
overlap with a probing set, so once one fails the positional filter, the rest of the block is
skipped.

Grouping two sets is always safe, since matches are verified later. Sets with similar sketches are
therefore connected directly, with one edge each, instead of being compared pairwise.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.arrays import slices_by_weight, concat_ranges, find_runs
from staylens.llm.jaccard.sets import Similarity, least_distance
from staylens.llm.jaccard.tiles import map_cells, merge_labels
from staylens.llm.rows import hint_shuffle_hash, stored
from staylens.operators.components import connected_components

# About 1 in 300,000 pairs of unrelated sets have sketches within this Hamming distance.
_MAX_SKETCH_DISTANCE = 14
_PAIRS_PER_BATCH = 1 << 19


def candidate_groups(
    sets: DataFrame, similarity: Similarity, postings_per_tile: int
) -> DataFrame:
    """Given profiles of distinct sets, return `set_id` and `group` for those that may match."""
    postings = _shared_postings(sets)
    probed_pairs = map_cells(
        postings.drop("pivot_id"),
        "shingle",
        F.lit(1 / postings_per_tile),
        partial(_probe_posting_lists, similarity),
        "set_id bigint, other_id bigint, alike boolean",
    )
    pivot_edges = postings.filter(
        F.col("settled") & (F.col("set_id") != F.col("pivot_id"))
    )
    pairs = probed_pairs.union(pivot_edges.select("set_id", "pivot_id", "settled"))
    pairs = stored(pairs.distinct(), "candidate-pairs")

    filtered_pairs = _filter_by_bitmap_distance(
        pairs.filter(~F.col("alike")), sets, similarity
    )
    roots = connected_components(
        pairs.filter("alike").drop("alike").union(filtered_pairs)
    )
    return roots.union(roots.select("root", "root").distinct()).toDF("set_id", "group")


def _shared_postings(sets: DataFrame) -> DataFrame:
    """Return postings of shared shingles, marked `settled` if the sketch is close to the pivot's.

    A list's pivot is the set with the shingle at the lowest position. It has the fewest rare
    shingles, so it is the most central.
    """
    postings = sets.select(
        "set_id", "size", "sketch", F.posexplode("prefix").alias("position", "shingle")
    )
    pivots = postings.groupBy("shingle").agg(
        F.count("*").alias("entries"),
        F.min_by("set_id", "position").alias("pivot_id"),
        F.min_by("sketch", "position").alias("pivot_sketch"),
    )
    pivots = stored(pivots.filter(F.col("entries") > 1).drop("entries"), "index-lists")
    near_pivot = (
        F.bit_count(F.col("sketch").bitwiseXOR(F.col("pivot_sketch")))
        <= _MAX_SKETCH_DISTANCE
    )
    shared = postings.join(hint_shuffle_hash(pivots), "shingle").withColumn(
        "settled", near_pivot
    )
    return stored(shared.drop("pivot_sketch"), "index-entries")


def _probe_posting_lists(
    similarity: Similarity, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield spanning edges for candidates with similar sketches, and each cell's other pairs."""
    set_ids = batch["set_id"].to_numpy()
    sides = batch["side"].to_numpy()
    sketches = batch["sketch"].to_numpy().view(np.uint64)
    sizes, positions = (
        batch[name].to_numpy().astype(np.int64) for name in ("size", "position")
    )
    near_pivot = batch["settled"].to_numpy(zero_copy_only=False)
    cells = np.repeat(*find_runs(batch["cell"].to_numpy()))

    def build_edges(
        left: np.ndarray, right: np.ndarray, is_similar: bool
    ) -> pa.RecordBatch:
        columns = [set_ids[left], set_ids[right], np.full(len(left), is_similar)]
        return pa.record_batch(columns, ["set_id", "other_id", "alike"])

    initial_labels = labels = np.where(near_pivot, cells, np.arange(len(batch)))
    for left, right in block_skip_pairs(cells, sizes, positions, similarity):
        sides_compatible = sides[left] + sides[right] == 0
        left, right = left[sides_compatible], right[sides_compatible]
        is_similar = (
            np.bitwise_count(sketches[left] ^ sketches[right]) <= _MAX_SKETCH_DISTANCE
        )
        labels = merge_labels(labels, left[is_similar], right[is_similar])
        disconnected = labels[left] != labels[right]
        yield build_edges(left[disconnected], right[disconnected], is_similar=False)
    relabelled = np.flatnonzero(labels != initial_labels)
    yield build_edges(relabelled, labels[relabelled], is_similar=True)


def block_skip_pairs(
    list_ids: np.ndarray,
    sizes: np.ndarray,
    positions: np.ndarray,
    similarity: Similarity,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of posting pairs from the same list that pass the positional filter.

    A pair passes if both sets have enough shingles, from the shared one onward, to reach the
    minimum overlap. Each posting probes the blocks of sets that are no larger than its own.
    """
    indexed = np.flatnonzero(
        positions <= sizes - similarity.least_overlap(sizes, sizes)
    )
    index = indexed[np.lexsort((positions[indexed], sizes[indexed], list_ids[indexed]))]
    starts, lengths = find_runs(list_ids[index], sizes[index])
    block_sizes = sizes[index[starts]]
    block_keys = list_ids[index[starts]] << 32 | block_sizes
    posting_keys = np.repeat(np.arange(len(starts)), lengths) << 32 | positions[index]

    first_block = np.searchsorted(
        block_keys, list_ids << 32 | similarity.least_size(sizes)
    )
    end_block = np.searchsorted(block_keys, list_ids << 32 | sizes, "right")
    offsets = np.append(starts, len(index))
    for row_slice in slices_by_weight(
        offsets[end_block] - offsets[first_block], _PAIRS_PER_BATCH
    ):
        block_counts = end_block[row_slice] - first_block[row_slice]
        probes = np.repeat(np.arange(row_slice.start, row_slice.stop), block_counts)
        blocks = concat_ranges(first_block[row_slice], block_counts)
        min_overlap = similarity.least_overlap(sizes[probes], block_sizes[blocks])
        max_position = block_sizes[blocks] - min_overlap
        skip_from = np.searchsorted(posting_keys, blocks << 32 | max_position, "right")
        pair_counts = np.where(
            positions[probes] <= sizes[probes] - min_overlap,
            skip_from - starts[blocks],
            0,
        )
        left = np.repeat(probes, pair_counts)
        right = index[concat_ranges(starts[blocks], pair_counts)]
        dedup_mask = (sizes[left] > sizes[right]) | (left > right)
        yield left[dedup_mask], right[dedup_mask]


def _filter_by_bitmap_distance(
    pairs: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Prune false-positive pairs using the distance lower bound from their parity bitmaps."""

    @F.arrow_udf("boolean")
    def may_match(
        parities: pa.Array, other_parities: pa.Array, total_sizes: pa.Array
    ) -> pa.Array:
        distances = np.array(
            [*map(least_distance, parities.to_pylist(), other_parities.to_pylist())]
        )
        return pa.array(distances <= similarity.most_distance(total_sizes.to_numpy()))

    bitmaps = sets.select("set_id", F.col("size").cast("bigint"), "parities")
    return (
        pairs.join(bitmaps, "set_id")
        .join(bitmaps.toDF("other_id", "other_size", "other_parities"), "other_id")
        .filter(
            may_match("parities", "other_parities", F.col("size") + F.col("other_size"))
        )
        .select("set_id", "other_id")
    )
