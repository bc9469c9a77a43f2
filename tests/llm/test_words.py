"""Tests for tokenization and window hashes against a pure-Python reference."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from staylens.llm.words import TokenizedTexts
from tests.llm.texts import split_words

TEXT_FRAGMENTS = ["a", "b", "\x00", "é", "abcdefgh", " ", "\n", " "]
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
    max_size=5,
)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY, st.integers(1, 7))
def test_window_hashes_are_equal_iff_words_are_equal(texts, width):
    words_per_text = [split_words(text) for text in texts]
    windows = [
        tuple(words[start : start + width])
        for words in words_per_text
        for start in range(len(words))
    ]
    tokenized = TokenizedTexts(pa.array(texts, pa.string()))
    hashes = tokenized.windows(tokenized.hashes(), width).tolist()
    assert tokenized.counts.tolist() == [len(words) for words in words_per_text]
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )
