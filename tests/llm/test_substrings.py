"""Tests for repeated passage removal against a brute-force comparison of all word windows."""

import pytest

from staylens.llm.substrings import DIFFERENCE_COVERS, remove_repeated_passages
from tests.comparison import assert_rows, collect_rows
from tests.llm.texts import (
    COLLIDING_COLUMNS,
    TEXT,
    TextGenerator,
    with_edge_case_rows,
    split_words,
)


def brute_force(rows: list[tuple], window: int) -> list[tuple]:
    def enumerate_windows(words: list[str]):
        return enumerate(zip(*(words[start:] for start in range(window))))

    first_doc_ids, results = {}, []
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for _, passage in enumerate_windows(split_words(text)):
            first_doc_ids.setdefault(passage, doc_id)
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for start, passage in enumerate_windows(words):
            if doc_id is not None and first_doc_ids[passage] < doc_id:
                removed_positions.update(range(start, start + window))
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        results.append((doc_id, remaining_words, len(words), len(removed_positions)))
    return sorted(results, key=repr)


def cut(docs, window: int) -> list[tuple]:
    result = collect_rows(remove_repeated_passages(docs, window))
    return sorted(
        ((doc_id, split_words(text), *counts) for doc_id, text, *counts in result),
        key=repr,
    )


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    assert {
        (a - b) % period
        for a in DIFFERENCE_COVERS[period]
        for b in DIFFERENCE_COVERS[period]
    } == set(range(period))


def test_detects_min_length_passage_at_every_offset_pair(table):
    generator, texts = TextGenerator(1), []
    for first_offset in range(31):
        for second_offset in range(31):
            passage = generator.words(50)
            texts += [" ".join([f"a{len(texts)}"] * first_offset + passage)]
            texts += [" ".join([f"b{len(texts)}"] * second_offset + passage + ["end"])]
            texts += [" ".join(passage[1:])]
    result = remove_repeated_passages(table(TEXT, enumerate(texts)).repartition(7))
    assert_rows(
        result.select("doc_id", "n_removed"),
        [(n, 50 * (n % 3 == 1)) for n in range(2883)],
    )


@pytest.mark.parametrize(("window", "partitions"), [(50, 1), (50, 6), (6, 3), (1, 2)])
def test_overlapping_documents_match_brute_force(table, window, partitions):
    generator = TextGenerator(window)
    source_words, texts = generator.words(30 * window), []
    for _ in range(60):
        starts = [generator.random.randrange(len(source_words)) for _ in range(3)]
        passages = (
            source_words[start : start + generator.random.randint(1, 2 * window)]
            for start in starts
        )
        texts.append("\n".join(" ".join(passage) for passage in passages))
    texts += [texts[0]] * 10 + [generator.edited(texts[1], 1) for _ in range(20)]
    generator.random.shuffle(texts)
    rows = with_edge_case_rows(list(enumerate(texts, start=-5)))
    assert cut(table(TEXT, rows).repartition(partitions), window) == brute_force(
        rows, window
    )


def test_preserves_whitespace_and_other_columns(cluttered):
    docs = cluttered(
        TEXT, [(1, "a b c a b c"), (2, " é\ta  b\nc z\n"), (3, None), (4, "A b c")]
    )
    passthrough_values = ["mine"] * len(COLLIDING_COLUMNS)
    assert_rows(
        remove_repeated_passages(docs, window=3),
        [
            (1, "a b c a b c", *passthrough_values, 6, 0),
            (2, " é\tz\n", *passthrough_values, 5, 3),
            (3, None, *passthrough_values, 0, 0),
            (4, "A b c", *passthrough_values, 3, 0),
        ],
    )
