"""Tests for language identification against a reference naive Bayes model on unhashed n-grams."""

import math
import re
from collections import Counter

import pytest

from staylens.llm.language import NUM_BUCKETS, identify_languages, train_language_model
from tests.comparison import collect_rows
from tests.llm.texts import DOCUMENT, SYLLABLES, TEXT, TextGenerator, edge_case_texts


def count_char_ngrams(text: str) -> Counter:
    normalized = re.sub(r"[\x00-\x60\x7b-\x7f]+", " ", f" {text.lower()} ")
    return Counter(
        normalized[i : i + n] for n in (1, 2, 3) for i in range(len(normalized) - n + 1)
    )


def collect_predictions(docs, model) -> list[tuple]:
    return collect_rows(
        identify_languages(docs, model).orderBy("doc_id").select("lang_pred", "score")
    )


@pytest.fixture(scope="module")
def model(cluttered):
    generator = TextGenerator(1)
    rows = [
        (n, generator.text(80, lang), lang) for n in range(30) for lang in SYLLABLES
    ]
    invalid_rows = [
        (1, None, "xx"),
        (2, "12 34", "yy"),
        (None, generator.text(9), None),
    ]
    return train_language_model(cluttered(DOCUMENT, rows + invalid_rows))


def test_posteriors_match_reference_naive_bayes(table):
    train_rows = [("Ab, ab ba", "one"), ("abba", "one"), ("ba  bá", "two")]
    text, joint_probs = "ab-ba BÁ", {}
    for lang, doc_count in Counter(lang for _, lang in train_rows).items():
        ngram_counts = sum(
            (count_char_ngrams(doc) for doc, label in train_rows if label == lang),
            Counter(),
        )
        total = ngram_counts.total() + 0.1 * NUM_BUCKETS
        terms = (
            ((ngram_counts[ngram] + 0.1) / total) ** count
            for ngram, count in count_char_ngrams(text).items()
        )
        joint_probs[lang] = doc_count * math.prod(terms)
    trained_model = train_language_model(table("text string, lang string", train_rows))
    best_lang = max(joint_probs, key=joint_probs.get)
    expected = (
        best_lang,
        pytest.approx(joint_probs[best_lang] / sum(joint_probs.values()), abs=1e-4),
    )
    assert collect_predictions(table(TEXT, [(0, text)]), trained_model) == [expected]


def test_prediction_uses_full_text(table, model):
    generator = TextGenerator(2)
    texts = [generator.text(8, lang).upper() for lang in SYLLABLES]
    texts.append(generator.text(20_000, "en") + " " + generator.text(60_000, "de"))
    predictions = collect_predictions(table(TEXT, enumerate(texts)), model)
    assert model.languages == sorted(SYLLABLES)
    assert [lang for lang, _ in predictions] == [*SYLLABLES, "de"]


def test_only_texts_without_letters_are_undetermined(cluttered, model):
    texts = edge_case_texts()
    for text, (lang, score) in zip(
        texts, collect_predictions(cluttered(TEXT, enumerate(texts)), model)
    ):
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            lang in SYLLABLES and 0 < score <= 1
            if has_letter
            else (lang, score) == ("und", 0)
        )


def test_ties_break_alphabetically_and_empty_model_returns_undetermined(table):
    docs = table(DOCUMENT, [(1, "same", "zz"), (1, "same", "aa")])
    assert collect_predictions(docs, train_language_model(docs)) == [("aa", 0.5)] * 2
    assert (
        collect_predictions(docs, train_language_model(docs.limit(0)))
        == [("und", 0.0)] * 2
    )
