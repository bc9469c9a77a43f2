"""Near-duplicate document clustering using an exact similarity join with set-relation skipping.

The method follows Wang et al., "Leveraging Set Relations in Exact Set Similarity Join" (2017).
Identical sets are deduplicated before the join. `candidates` uses index-level skipping to find
groups that cover every link, and `links` derives each set's exact matches from those of a highly
similar set. Tasks emit only link counts and spanning edges, never the full list of pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.jaccard.candidates import candidate_groups
from staylens.llm.jaccard.links import verify_links
from staylens.llm.jaccard.sets import Similarity, profile_sets
from staylens.llm.rows import (
    hint_shuffle_hash,
    restore_columns,
    row_key,
    stash_columns,
    stored,
)
from staylens.operators.components import connected_components
from staylens.operators.joins import lookup_join


def near_duplicate_groups(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, sets_per_tile: int = 1024
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each (`doc_id`, `text`) row.

    A document's shingle set contains its distinct `width`-word n-grams, or the whole text if it is
    shorter. Words are split on ASCII whitespace with A-Z lowercased, and shingles are compared by
    64-bit hash. Two documents are linked if the Jaccard similarity of their sets is at least
    `threshold`. `component_id` is the minimum id in the connected component, and `n_links` counts
    directly linked rows. `sets_per_tile` is roughly how many sets a task compares at once; it does
    not affect the result.

    A text that is null or has no words has an empty set and no links. Rows are linked by text only,
    including duplicate rows and rows with duplicate or null ids. If all ids in a component are
    null, so is its `component_id`. Other columns are ignored.
    """
    return _assign_components(
        docs, Similarity.of(width, threshold), sets_per_tile
    ).select(
        "key.doc_id",
        F.col("size").cast("bigint").alias("n_shingles"),
        F.col("first_key.doc_id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, sets_per_tile: int = 1024
) -> DataFrame:
    """Keep one row, with all its columns, per component of `near_duplicate_groups`.

    The row with the smallest id is kept. Ties on both id and text are broken arbitrarily.
    """
    components = _assign_components(
        docs, Similarity.of(width, threshold), sets_per_tile
    )
    canonical_keys = stored(
        components.select(F.col("first_key").alias("key")).distinct(), "keepers"
    )
    distinct_rows = stash_columns(docs, row_key()).dropDuplicates(["key"])
    return restore_columns(
        distinct_rows.join(hint_shuffle_hash(canonical_keys), "key", "left_semi")
    )


def _assign_components(
    docs: DataFrame, similarity: Similarity, sets_per_tile: int
) -> DataFrame:
    """Return each row's `key`, `size` and `n_links`, and the `first_key` of its component."""
    profiles = profile_sets(docs, similarity).withColumn(
        "set_id", F.monotonically_increasing_id()
    )
    profiles = stored(profiles, "set-profiles")
    sets = (
        profiles.filter(F.col("size") > 0)
        .groupBy("digest", "size")
        .agg(
            F.min("set_id").alias("set_id"),
            F.min("key").alias("key"),
            F.count("*").alias("copies"),
        )
    )
    sets = stored(sets, "distinct-sets")
    distinct_profiles = profiles.join(hint_shuffle_hash(sets), "set_id", "left_semi")

    # An index entry is far smaller than a text, so more of them fit in a tile.
    groups = candidate_groups(distinct_profiles, similarity, 4 * sets_per_tile)
    members = (
        hint_shuffle_hash(
            stored(sets.join(groups, "set_id").drop("digest"), "candidate-sets")
        )
        .join(docs.select(row_key(), "text"), "key")
        .drop("key")
        .dropDuplicates(["set_id"])
    )
    links = verify_links(stored(members, "candidate-texts"), similarity, sets_per_tile)

    return profiles.join(_linked_set_components(sets, links), "digest", "left").select(
        "key",
        "size",
        F.coalesce("first_key", "key").alias("first_key"),
        F.zeroifnull("n_links").alias("n_links"),
    )


def _linked_set_components(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return `digest`, `first_key` and `n_links` for sets whose documents have any links."""
    roots = connected_components(links.select("set_id", "root_id")).toDF(
        "set_id", "root_id"
    )
    link_counts = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    linked_sets = (
        sets.join(link_counts, "set_id", "left")
        .withColumn("n_links", F.zeroifnull("links") + F.col("copies") - 1)
        .filter(F.col("n_links") > 0)
        .join(roots, "set_id", "left")
        .select(
            "digest", "key", "n_links", F.coalesce("root_id", "set_id").alias("root_id")
        )
    )
    linked_sets = stored(linked_sets, "linked-sets")
    first_keys = linked_sets.groupBy("root_id").agg(F.min("key").alias("first_key"))
    return lookup_join(linked_sets, first_keys, "root_id").select(
        "digest", "first_key", "n_links"
    )
