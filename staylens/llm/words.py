"""Vectorized tokenization and n-gram hashing, with no per-word Python loop."""

import numpy as np
import pyarrow as pa

from staylens.llm.arrays import as_bytes, concat_ranges

# Word separator bytes: ASCII whitespace, or all non-alphanumeric ASCII.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Spark regex that matches a whitespace-delimited word.
WORD = r"[^\x20\x09-\x0D]+"

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects every output bit."""
    mixed = values + _GOLDEN_RATIO
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


class TokenizedTexts:
    """A batch of tokenized texts, with words indexed consecutively across the batch.

    Per text: `counts` (word count), `bounds` (first word index) and `byte_bounds` (byte offset in
    `data`). Both bounds arrays have a trailing end offset. Per word: `starts` (byte offset in
    `data`), `rows` (text index), `positions` (index within the text) and `room` (words remaining
    in the text, including this one).
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITE_SPACE, fold_case: bool = False
    ):
        encoded_texts = as_bytes(texts)
        # Pad so an 8-byte read from anywhere in the last word stays in bounds.
        data = b" ".join(encoded_texts) + b" " * 8
        self.data = data.lower() if fold_case else data
        self.byte_bounds = np.cumsum([0, *(len(text) + 1 for text in encoded_texts)])

        word_mask = self.data.translate(
            bytes(byte not in separators for byte in range(256))
        )
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(word_mask, bool), prepend=False)
        )
        self.starts = boundaries[::2].copy()
        self._lengths = boundaries[1::2] - boundaries[::2]
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)
        self.rows = np.repeat(np.arange(len(encoded_texts)), self.counts)
        self.positions = concat_ranges(0, self.counts)
        self.room = self.counts[self.rows] - self.positions

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word from its length and its 8-byte blocks."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_blocks(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            return splitmix64_mix(blocks[starts] & _LOW_BYTES[np.minimum(lengths, 8)])

        hashes = hash_blocks(self.starts, self._lengths) + self._lengths.view(np.uint64)
        long_words = np.flatnonzero(self._lengths > 8)
        tail_block_counts = (self._lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_block_counts)
        offsets = 8 * concat_ranges(1, tail_block_counts)
        tail_hashes = hash_blocks(
            self.starts[word_indices] + offsets, self._lengths[word_indices] - offsets
        )
        np.add.at(
            hashes, word_indices, splitmix64_mix(tail_hashes + offsets.view(np.uint64))
        )
        return hashes

    def windows(self, hashes: np.ndarray, width: int) -> np.ndarray:
        """Combine word `hashes` over sliding `width`-word windows, truncated at each text's end."""
        covered = 1
        while covered < width:
            step = min(covered, width - covered)
            combined = hashes * _GOLDEN_RATIO
            combined[:-step] += hashes[step:] * (self.room[:-step] > step)
            hashes = splitmix64_mix(combined)
            covered += step
        return hashes
