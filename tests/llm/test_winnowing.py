"""Tests for decontamination against a brute-force search of all word windows."""

import re

import pytest

from staylens.llm.winnowing import drop_contaminated, find_contamination
from tests.comparison import assert_rows
from tests.llm.texts import (
    COLLIDING_COLUMNS,
    ITEM,
    TEXT,
    TextGenerator,
    ascii_lower,
    with_edge_case_rows,
)


def brute_force(rows: list[tuple], items: list[tuple], window: int) -> list[tuple]:
    def tokenize(text: str | None) -> tuple:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    item_ids_by_ngram, results = {}, []
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            item_ids_by_ngram.setdefault(words[start : start + window], set()).add(
                item_id
            )
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for width in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - width + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + width]):
                    matched_positions.update(range(start, start + width))
                    matched_item_ids |= item_ids - {None}
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(words)
        results.append(
            (
                doc_id,
                len(words),
                sorted(matched_positions),
                sorted(matched_item_ids),
                is_contaminated,
            )
        )
    return results


@pytest.mark.parametrize("window", [13, 4, 20])
def test_injected_passages_of_varying_length_match_brute_force(table, window):
    generator = TextGenerator(window)
    items = [(length, generator.text(length)) for length in [*range(1, 16), 40, 60]]
    items += [
        (None, generator.text(30)),
        items[5],
        (70, items[-1][1] + " more"),
        (71, "again " * 20),
    ]
    texts = []
    for _, item_text in items * 20:
        words = item_text.split()
        start = generator.random.choice([0, generator.random.randrange(len(words))])
        passage = ", ".join(
            words[start : start + generator.random.randint(window - 2, window + 2)]
        )
        padding = (
            generator.text(generator.random.choice([0, 5, 200])) for _ in range(2)
        )
        texts.append(f"_{passage.upper()}-".join(padding))
    rows = with_edge_case_rows(list(enumerate(texts)))
    items = [*items, (72, None), (73, "?!")]
    actual = find_contamination(table(TEXT, rows), table(ITEM, items), window)
    assert_rows(actual, brute_force(rows, items, window))


def test_texts_with_many_hash_ties_match_brute_force(table):
    choices = TextGenerator(1).random.choices
    rows = [(n, " ".join(choices("ab", [4, 1], k=60))) for n in range(150)]
    items = [(n, " ".join(choices("ab", [4, 1], k=16))) for n in range(10)]
    actual = find_contamination(table(TEXT, rows), table(ITEM, items))
    assert_rows(actual, brute_force(rows, items, 13))


def test_phrases_shared_by_many_items_match_brute_force(table):
    generator = TextGenerator(2)
    phrases = [generator.text(length) for length in (9, 12, 13, 40)]

    def make_rows(count: int) -> list[tuple]:
        phrase_pairs = (generator.random.sample(phrases, 2) for _ in range(count))
        return list(
            enumerate(f" {generator.text(1)} ".join(pair) for pair in phrase_pairs)
        )

    rows, items = make_rows(200), make_rows(100)
    actual = find_contamination(table(TEXT, rows), table(ITEM, items))
    assert_rows(actual, brute_force(rows, items, 13))


def test_drops_documents_with_at_least_five_percent_overlap(table, cluttered):
    item_text = TextGenerator(1).text(13)
    at_threshold = item_text + " x" * 247
    below_threshold = item_text + " x" * 248
    docs = cluttered(
        TEXT,
        [
            (1, at_threshold),
            (1, below_threshold),
            (1, below_threshold),
            (None, at_threshold),
            (2, None),
        ],
    )
    expected = [
        (*row, *["mine"] * len(COLLIDING_COLUMNS))
        for row in [(1, below_threshold), (1, below_threshold), (2, None)]
    ]
    assert_rows(drop_contaminated(docs, cluttered(ITEM, [(1, item_text)])), expected)
    assert drop_contaminated(docs, table(ITEM, [])).count() == 5
