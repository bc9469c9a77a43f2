"""Exact link verification within candidate groups, using answer-level skipping.

The core of a collection of sets contains the shingles that occur in a majority of them. The
distance from the core to each set is computed once. A set's distances to the others are then
derived by scanning only the posting lists of the few shingles in which it differs from the core.

In a group too large for one tile, the sets within half the maximum distance of the core are all
linked to each other by the triangle inequality. Those links are counted without comparing pairs.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.arrays import concat_ranges, find_runs
from staylens.llm.jaccard.sets import Similarity
from staylens.llm.jaccard.tiles import map_cells, merge_labels
from staylens.llm.rows import stored
from staylens.operators.joins import lookup_join
from staylens.operators.shards import assign_shard

# Shingle limit per tile. Tiles of long texts hold fewer sets than requested to stay within it.
_TILE_SHINGLES = 400_000


def verify_links(
    members: DataFrame, similarity: Similarity, sets_per_tile: int
) -> DataFrame:
    """Return rows of `set_id`, a `root_id` connected to it, and a partial count of its `links`.

    `members` has `set_id`, `group`, `size`, the number of `copies` of the set and the `text` of one
    copy. Summing `links` per set gives the number of linked documents that have a different set.
    """
    load = F.least(
        F.lit(1), F.greatest(F.lit(1 / sets_per_tile), F.col("size") / _TILE_SHINGLES)
    )
    near_core = stored(_near_core_members(members, load, similarity), "inner-sets")
    group_totals = near_core.groupBy("group").agg(
        F.min("set_id").alias("root_id"), F.sum("copies").alias("all_copies")
    )
    inferred_links = lookup_join(near_core, group_totals, "group").select(
        "set_id", "root_id", (F.col("all_copies") - F.col("copies")).alias("links")
    )
    flagged = members.join(
        near_core.select("set_id", F.lit(True).alias("settled")), "set_id", "left"
    )
    verified_links = map_cells(
        flagged.fillna(False, "settled"),
        "group",
        load,
        partial(_compare_cells, similarity),
        "set_id bigint, root_id bigint, links bigint",
    )
    return stored(
        verified_links.union(inferred_links).filter(F.col("links") > 0), "links"
    )


def _near_core_members(
    members: DataFrame, load: Column, similarity: Similarity
) -> DataFrame:
    """Return members of multi-tile groups that are close to the core of the group's first tile."""

    def compute_core(tile: pa.Table) -> pa.Table:
        sets = list(similarity.sets(tile["text"].combine_chunks()))
        shingles = np.sort(np.concatenate(sets))
        starts, frequencies = find_runs(shingles)
        core = shingles[starts[2 * frequencies > len(sets)]]
        return pa.table({"group": tile["group"][:1], "core": [core.tobytes()]})

    @F.arrow_udf("boolean")
    def is_near_core(texts: pa.Array, cores: pa.Array) -> pa.Array:
        mask = []
        for shingles, core in zip(similarity.sets(texts), cores):
            symmetric_diff = np.setxor1d(
                shingles, np.frombuffer(core.as_py(), np.int64), True
            )
            mask.append(len(symmetric_diff) <= similarity.most_distance(len(shingles)))
        return pa.array(mask, pa.bool_())

    tile_counts = members.groupBy("group").agg(F.ceil(F.sum(load)).alias("tiles"))
    cores = (
        members.join(
            stored(tile_counts.filter(F.col("tiles") > 1), "large-groups"), "group"
        )
        .filter(assign_shard(F.col("tiles"), "set_id") == 0)
        .groupBy("group")
        .applyInArrow(compute_core, "group bigint, core binary")
    )
    with_cores = lookup_join(members, cores, "group")
    return with_cores.filter(is_near_core("text", "core")).select(
        "set_id", "group", "copies"
    )


def _compare_cells(
    similarity: Similarity, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    ids, copies, sides = (
        batch[name].to_numpy() for name in ("set_id", "copies", "side")
    )
    roots = ids.copy()
    link_counts = np.zeros(len(batch), np.int64)
    set_iter = similarity.sets(batch["text"])
    for start, count in zip(*find_runs(batch["cell"].to_numpy())):
        sets = [next(set_iter) for _ in range(count)]
        cell = slice(start, start + count)
        left, right = _linked_pairs(sets, sides[cell], similarity)
        roots[cell] = ids[cell][merge_labels(np.arange(count), left, right)]
        np.add.at(link_counts[cell], left, copies[cell][right])
        np.add.at(link_counts[cell], right, copies[cell][left])
    yield pa.record_batch({"set_id": ids, "root_id": roots, "links": link_counts})


def _linked_pairs(
    sets: list[np.ndarray], sides: np.ndarray, similarity: Similarity
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique index pairs of linked sets in one cell whose sides sum to 0."""
    n_sets = len(sets)
    sizes = np.array([*map(len, sets)])
    shingle_ids, set_indices = _differences_from_core(sets, sizes)
    core_distances = np.bincount(set_indices, minlength=n_sets)

    # Build posting lists for differences shared by multiple sets, and map each set to its lists.
    starts, lengths = find_runs(shingle_ids)
    starts = starts[lengths > 1]
    lengths = lengths[lengths > 1]
    postings = set_indices[concat_ranges(starts, lengths)]
    list_ids = np.repeat(np.arange(len(starts)), lengths)[
        np.argsort(postings, kind="stable")
    ]
    lists_by_set = np.split(
        list_ids, np.cumsum(np.bincount(postings, minlength=n_sets))
    )

    adjacency = np.zeros((n_sets, n_sets), bool)
    for i in np.flatnonzero(sides >= 0):
        hits = set_indices[
            concat_ranges(starts[lists_by_set[i]], lengths[lists_by_set[i]])
        ]
        distances = (
            core_distances + core_distances[i] - 2 * np.bincount(hits, minlength=n_sets)
        )
        is_candidate = sides < 0 if sides[i] else np.arange(n_sets) < i
        adjacency[i] = is_candidate & (
            distances <= similarity.most_distance(sizes + sizes[i])
        )
    return np.nonzero(adjacency)


def _differences_from_core(
    sets: list[np.ndarray], sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the symmetric difference between each set and the core.

    Returns parallel arrays of shingle ids and set indices, grouped by shingle id.
    """
    hashes = np.concatenate(sets)
    order = np.argsort(hashes)
    set_indices = np.repeat(np.arange(len(sets)), sizes)[order]
    _, lengths = find_runs(hashes[order])
    in_core = 2 * lengths > len(sets)
    core_mask = np.repeat(in_core, lengths)

    missing = np.ones((in_core.sum(), len(sets)), bool)
    missing[
        np.repeat(np.arange(len(missing)), lengths[in_core]), set_indices[core_mask]
    ] = False
    missing_ids, missing_from = np.nonzero(missing)
    extra_ids = np.repeat(np.arange(len(missing), len(lengths)), lengths[~in_core])
    return np.concatenate((missing_ids, extra_ids)), np.concatenate(
        (missing_from, set_indices[~core_mask])
    )
