"""Tests for the compression classifier on clean and deliberately corrupted synthetic text."""

import pytest

from staylens.llm.compression import score_quality, train_compression_model
from tests.comparison import collect_values
from tests.llm.texts import LABEL, TEXT, TextGenerator, with_edge_case_rows


def text(seed: int, quality: int, num_words: int = 200) -> str:
    return (
        TextGenerator(seed).text(num_words).replace(" ", " " if quality else "$$$ | ")
    )


def scores(docs, model) -> list[float]:
    return collect_values(score_quality(docs, model).orderBy("doc_id").select("score"))


@pytest.fixture(scope="module")
def noisy_model(table):
    """Train a model with 20% label noise in each class."""
    docs = table(TEXT, [(n, text(n, n % 2)) for n in range(600)])
    labels = table(LABEL, [(n, n % 2 if n % 5 else 1 - n % 2) for n in range(600)])
    return train_compression_model(docs, labels)


def test_scores_of_unseen_texts_are_calibrated(table, noisy_model):
    held_out_scores = scores(
        table(TEXT, [(n, text(n, n % 2)) for n in range(1000, 1200)]), noisy_model
    )
    assert sum(held_out_scores[0::2]) / 100 == pytest.approx(0.2, abs=0.08)
    assert sum(held_out_scores[1::2]) / 100 == pytest.approx(0.8, abs=0.08)


def test_scores_long_texts_without_truncation(table, noisy_model):
    texts = [
        text(1, quality, 2000) + text(2, 1 - quality, 100_000) for quality in (1, 0)
    ]
    low_quality_score, high_quality_score = scores(
        table(TEXT, enumerate(texts)), noisy_model
    )
    assert low_quality_score < 0.5 < high_quality_score


def test_training_and_scoring_handle_edge_case_rows(cluttered):
    rows = with_edge_case_rows([(n, text(n, n % 2)) for n in range(40)])
    edge_case_labels = [
        (None, 1),
        (0, 1),
        (1, 1),
        (2, None),
        (3, 7),
        (10**12, 0),
        (-1, 0),
    ]
    docs = cluttered(TEXT, rows)
    labels = [(n, n % 2) for n in range(40)] + edge_case_labels
    model = train_compression_model(docs, cluttered(LABEL, labels), sample_documents=30)
    actual = scores(docs, model)
    assert len(actual) == len(rows) and all(0 <= score <= 1 for score in actual)
    assert model == train_compression_model(
        docs.repartition(3), cluttered(LABEL, labels[::-1]), 30
    )


def test_trains_with_single_class_or_no_labels(table):
    docs = table(TEXT, [(n, text(n, 1)) for n in range(5)])
    assert scores(docs, train_compression_model(docs, table(LABEL, []))) == [0.5] * 5
    positive_only_model = train_compression_model(
        docs, table(LABEL, [(n, 1) for n in range(5)])
    )
    assert min(scores(docs, positive_only_model)) > 0.5
