"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from staylens.llm.jaccard.candidates import block_skip_pairs
from staylens.llm.jaccard.join import drop_near_duplicates, near_duplicate_groups
from staylens.llm.jaccard.sets import Similarity
from staylens.session import required_settings
from tests.comparison import assert_rows
from tests.llm.texts import (
    COLLIDING_COLUMNS,
    TEXT,
    TextGenerator,
    ascii_lower,
    with_edge_case_rows,
    split_words,
)


def brute_force(rows: list[tuple], width: int, threshold: float) -> list[tuple]:
    tokenized_docs = [split_words(ascii_lower(text)) for _, text in rows]
    shingle_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
            if words
        }
        for words in tokenized_docs
    ]
    components = [{i} for i in range(len(rows))]
    link_counts = [0] * len(rows)
    for i, j in combinations(range(len(rows)), 2):
        intersection_size = len(shingle_sets[i] & shingle_sets[j])
        union_size = len(shingle_sets[i]) + len(shingle_sets[j]) - intersection_size
        if intersection_size and Fraction(intersection_size, union_size) >= Fraction(
            str(threshold)
        ):
            link_counts[i] += 1
            link_counts[j] += 1
            if components[i] is not components[j]:
                components[i] |= components[j]
                for member in components[i]:
                    components[member] = components[i]
    group_ids = [
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
    return [
        (row[0], len(shingles), *rest)
        for row, shingles, *rest in zip(rows, shingle_sets, group_ids, link_counts)
    ]


def generate_similar_texts(seed: int) -> list[str]:
    """Generate tight and loose clusters, chained edits, truncated copies and texts sharing a prefix."""
    generator = TextGenerator(seed)
    tight_base, loose_base, prefix, chain_text = (
        generator.text(length) for length in (150, 90, 40, 80)
    )
    texts = [
        generator.edited(tight_base, generator.random.choice([0, 1, 1, 3]))
        for _ in range(120)
    ]
    texts += [
        generator.edited(loose_base, generator.random.randint(0, 6)) for _ in range(50)
    ]
    texts += [
        f"{prefix} {generator.text(generator.random.randint(1, 25))}" for _ in range(60)
    ]
    texts += [
        " ".join(loose_base.split()[:length]).upper() for length in range(1, 90, 3)
    ]
    texts += [chain_text := generator.edited(chain_text, 1) for _ in range(40)]
    texts += [" ".join(generator.random.choices("ab", k=1 + i // 2)) for i in range(80)]
    generator.random.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "threshold", "tile_sets"),
    [(4, 0.85, 1024), (5, 0.8, 8), (2, 0.35, 16), (1, 1, 1024)],
)
def test_components_and_link_counts_match_brute_force(
    spark, table, width, threshold, tile_sets
):
    rows = with_edge_case_rows(list(enumerate(generate_similar_texts(width), start=-3)))
    with required_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        actual = near_duplicate_groups(table(TEXT, rows), width, threshold, tile_sets)
        assert_rows(actual, brute_force(rows, width, threshold))


def test_block_skipping_matches_positional_filter():
    rng = np.random.default_rng(1)
    similarity = Similarity.of(4, 0.8)
    list_ids, sizes, positions = rng.integers([0, 30, 0], [4, 60, 12], (300, 3)).T
    actual = [
        tuple(sorted(pair))
        for batch in block_skip_pairs(list_ids, sizes, positions, similarity)
        for pair in zip(*batch)
    ]
    expected = [
        (a, b)
        for a, b in combinations(range(300), 2)
        if list_ids[a] == list_ids[b]
        and 9 * min(sizes[a] - positions[a], sizes[b] - positions[b])
        >= 4 * (sizes[a] + sizes[b])
    ]
    assert sorted(actual) == expected


def test_deduplication_keeps_one_row_per_group_with_inclusive_threshold(cluttered):
    rows = [
        (3, "a b c d e"),
        (2, "a b c d"),
        (2, "a b c d"),
        (None, "A b c d"),
        (4, "a b c"),
    ]
    rows += [(4, "other"), (5, None), (6, " "), (None, "alone")]
    expected = [
        (2, "a b c d"),
        (4, "a b c"),
        (4, "other"),
        (5, None),
        (6, " "),
        (None, "alone"),
    ]
    assert_rows(
        drop_near_duplicates(cluttered(TEXT, rows), width=1),
        [(*row, *["mine"] * len(COLLIDING_COLUMNS)) for row in expected],
    )
