"""Deduplicate passages across documents using difference-cover anchors.

A difference cover is a set of residues such that any two positions can be shifted into it by a
common offset smaller than the period (Burkhardt and Kärkkäinen, "Fast Lightweight Suffix Array
Construction and Checking", 2003). Short windows, called anchors, are hashed only at positions in
the cover. Two identical passages then contain an anchor at the same relative offset, so sampling
a fifth of the positions is enough to find all duplicates.

Each shared anchor is extended to the full windows around it, which are compared by 128-bit
fingerprints. There is no pairwise comparison, so the cost is linear in a passage's occurrences.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.arrays import as_lists, map_slices, find_runs, text_slices
from staylens.llm.rows import (
    stashed_column,
    hint_shuffle_hash,
    restore_columns,
    stash_columns,
    stored,
)
from staylens.llm.words import TokenizedTexts, splitmix64_mix
from staylens.operators.joins import lookup_join

# Perfect difference sets, keyed by period. Each is a minimum-size cover for its period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

# Duplicates within a slice are resolved locally and flagged as `settled`. This limits skew: however
# common a passage is, each slice shuffles only one or two rows to the task that compares it.
_SLICE_BYTES = 4 << 20

# `version` is a hash of the text that distinguishes rows with the same ID.
_ROW_KEY_COLUMNS = ["doc_id", "version"]
_OCCURRENCE_SCHEMA = "doc_id bigint, version int, settled boolean, hash bigint"


@dataclass(frozen=True)
class _AnchorConfig:
    window: int

    @property
    def period(self) -> int:
        """The largest period whose anchors span at least a third of the window, keeping matches rare."""
        return max(
            period
            for period in DIFFERENCE_COVERS
            if 3 * (self.window - period + 1) >= self.window
        )

    @property
    def anchor(self) -> int:
        return self.window - self.period + 1


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove from `text` each sequence of `window` words that also occurs under a smaller `doc_id`.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched
    against the original input, and repeats within a document are kept unless an earlier document
    also contains them. Each word is removed with its trailing whitespace. Adds `n_words` and
    `n_removed`, replacing any existing columns with those names.

    All rows are preserved. Null text stays null and has no words. Rows with the same ID are not
    deduplicated against each other, and rows with a null ID are excluded from matching.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    key_columns = [
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.hash("text").alias("version"),
    ]
    texts = docs.select(*key_columns, "text").dropna()
    duplicates = _find_exact_duplicates(texts)
    config = _AnchorConfig(window)
    anchors = stored(
        _shared_anchors(texts, config).join(duplicates, _ROW_KEY_COLUMNS, "left_anti"),
        "anchors",
    )
    repeats = _repeated_windows(
        texts.join(hint_shuffle_hash(anchors), _ROW_KEY_COLUMNS), config
    )
    removals = repeats.unionByName(
        duplicates.withColumn("is_copy", F.lit(True)), allowMissingColumns=True
    )

    @F.arrow_udf("text binary, n_words bigint, n_removed bigint")
    def remove_windows_udf(
        texts: pa.Array, starts: pa.Array, is_duplicate: pa.Array
    ) -> pa.Array:
        slices = text_slices(texts)
        return pa.concat_arrays(
            [
                _remove_windows(texts[s], starts[s], is_duplicate[s], window)
                for s in slices
            ]
        )

    results = (
        stash_columns(docs, *key_columns)
        .join(hint_shuffle_hash(stored(removals, "cuts")), _ROW_KEY_COLUMNS, "left")
        .withColumn(
            "cut",
            remove_windows_udf(
                stashed_column("text"), "starts", F.isnotnull("is_copy")
            ),
        )
    )
    return restore_columns(
        results,
        text=F.coalesce(F.col("cut.text").cast("string"), stashed_column("text")),
        n_words=F.col("cut.n_words"),
        n_removed=F.col("cut.n_removed"),
    )


def _find_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Return the keys of rows whose full text also occurs under a smaller ID.

    All their windows are removed, so they skip anchor extension.
    """
    digests = stored(
        texts.select(*_ROW_KEY_COLUMNS, F.unhex(F.sha2("text", 256)).alias("digest")),
        "digests",
    )
    first_ids = digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    duplicates = lookup_join(digests, first_ids, "digest").filter(
        F.col("doc_id") > F.col("first_id")
    )
    return stored(duplicates.select(*_ROW_KEY_COLUMNS).distinct(), "copies")


def _shared_anchors(texts: DataFrame, config: _AnchorConfig) -> DataFrame:
    """Return, per row, the word positions of `anchors` that occur more than once in the corpus."""
    anchors = _scan_occurrences(texts, partial(_find_anchors, config), "position int")
    return (
        anchors.withColumn("occurrences", F.count("*").over(Window.partitionBy("hash")))
        .filter(F.col("settled") | (F.col("occurrences") > 1))
        .groupBy(*_ROW_KEY_COLUMNS)
        .agg(F.collect_set("position").alias("anchors"))
    )


def _repeated_windows(anchored_texts: DataFrame, config: _AnchorConfig) -> DataFrame:
    """Return, per row, the `starts` of windows around its anchors that occur in an earlier document."""
    windows = _scan_occurrences(
        anchored_texts,
        partial(_extend_anchors, config),
        "check bigint, positions array<int>",
    )
    return (
        windows.withColumn(
            "first_id", F.min("doc_id").over(Window.partitionBy("hash", "check"))
        )
        .filter(F.col("settled") | (F.col("doc_id") > F.col("first_id")))
        .select(*_ROW_KEY_COLUMNS, F.explode("positions").alias("position"))
        .groupBy(*_ROW_KEY_COLUMNS)
        .agg(F.collect_set("position").alias("starts"))
    )


def _scan_occurrences(
    texts: DataFrame, scan_fn: Callable, extra_schema: str
) -> DataFrame:
    """Apply `scan_fn` to each slice and return the occurrences it finds.

    The `settled` flag depends on the other texts in the slice. Sorting makes slices deterministic,
    so a retried task sends its rows to the same shuffle partitions as the lost attempt.
    """
    sorted_texts = texts.sortWithinPartitions(_ROW_KEY_COLUMNS)
    return map_slices(
        sorted_texts, scan_fn, f"{_OCCURRENCE_SCHEMA}, {extra_schema}", _SLICE_BYTES
    )


def _find_anchors(config: _AnchorConfig, batch: pa.RecordBatch) -> pa.RecordBatch:
    words = TokenizedTexts(batch["text"])
    in_cover = np.isin(np.arange(config.period), DIFFERENCE_COVERS[config.period])
    indices = np.flatnonzero(
        in_cover[words.positions % config.period]
        & (words.room >= config.anchor)
        & (words.counts[words.rows] >= config.window)
    )
    hashes = words.windows(words.hashes(), config.anchor)[indices]
    order = np.argsort(hashes, kind="stable")
    indices, hashes = indices[order], hashes[order]
    # Two occurrences per slice are enough for the global count to detect a shared anchor.
    settled = np.zeros(len(indices), bool)
    settled[2:] = hashes[2:] == hashes[:-2]
    occurrences = _build_occurrences(batch, words, indices, settled, hashes)
    return occurrences.append_column(
        "position", pa.array(words.positions[indices].astype(np.int32))
    )


def _extend_anchors(config: _AnchorConfig, batch: pa.RecordBatch) -> pa.RecordBatch:
    words = TokenizedTexts(batch["text"])
    anchors = _global_word_indices(words, batch["anchors"])
    lookback = np.minimum(words.positions[anchors], config.period - 1)
    is_candidate = _coverage_mask(len(words.starts), anchors - lookback, anchors + 1)
    indices = np.flatnonzero(is_candidate & (words.room >= config.window))

    word_hashes = words.hashes()
    hashes = words.windows(word_hashes, config.window)[indices]
    check_hashes = words.windows(splitmix64_mix(word_hashes), config.window)[indices]
    doc_ids = batch["doc_id"].to_numpy()[words.rows[indices]]
    order = np.argsort(hashes, kind="stable")
    indices = indices[order]
    hashes = hashes[order]
    check_hashes = check_hashes[order]
    doc_ids = doc_ids[order]
    group_starts, group_sizes = find_runs(hashes, check_hashes)
    settled = doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, group_starts), group_sizes
    )
    # Collapse repeats of a window within a text into one row listing all its positions.
    run_starts, run_lengths = find_runs(hashes, check_hashes, words.rows[indices])
    return (
        _build_occurrences(
            batch, words, indices[run_starts], settled[run_starts], hashes[run_starts]
        )
        .append_column(
            "check",
            pa.array(check_hashes[run_starts].view(np.int64), mask=settled[run_starts]),
        )
        .append_column(
            "positions",
            as_lists(words.positions[indices].astype(np.int32), run_lengths),
        )
    )


def _build_occurrences(
    batch: pa.RecordBatch,
    words: TokenizedTexts,
    indices: np.ndarray,
    settled: np.ndarray,
    hashes: np.ndarray,
) -> pa.RecordBatch:
    """Build one occurrence row per word index.

    Settled rows need no further comparison, so they get synthetic hashes to avoid partition skew.
    """
    rows = words.rows[indices]
    doc_ids = batch["doc_id"].to_numpy()[rows]
    synthetic_hashes = splitmix64_mix(doc_ids.view(np.uint64)) + indices.view(np.uint64)
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "version": batch["version"].to_numpy()[rows],
            "settled": settled,
            "hash": np.where(settled, synthetic_hashes, hashes).view(np.int64),
        }
    )


def _global_word_indices(words: TokenizedTexts, positions: pa.ListArray) -> np.ndarray:
    """Convert per-text word positions to indices into the flattened `words`."""
    counts = positions.value_lengths().fill_null(0).to_numpy()
    return np.repeat(words.bounds[:-1], counts) + positions.flatten().to_numpy()


def _coverage_mask(length: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a boolean mask of size `length` marking the indices in any [start, stop) range."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        stops, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0


def _remove_windows(
    texts: pa.Array, starts: pa.ListArray, is_duplicate: pa.Array, window: int
) -> pa.Array:
    """Return each deduplicated text (null if unchanged) with its total and removed word counts."""
    words = TokenizedTexts(texts)
    duplicate_mask = is_duplicate.to_numpy(zero_copy_only=False)[words.rows] & (
        words.room >= window
    )
    window_starts = np.concatenate(
        (_global_word_indices(words, starts), np.flatnonzero(duplicate_mask))
    )
    is_removed = _coverage_mask(
        len(words.starts), window_starts, window_starts + window
    )
    n_removed = np.bincount(words.rows[is_removed], minlength=len(texts))

    data = np.frombuffer(words.data, np.uint8)
    deduped_texts = [None] * len(texts)
    for row in np.flatnonzero(n_removed):
        word_slice = slice(words.bounds[row], words.bounds[row + 1])
        begin = words.byte_bounds[row]
        end = words.byte_bounds[row + 1] - 1
        sizes = np.diff(words.starts[word_slice], prepend=begin, append=end)
        deduped_texts[row] = data[begin:end][
            np.repeat(np.append(True, ~is_removed[word_slice]), sizes)
        ].tobytes()
    columns = [pa.array(deduped_texts, pa.binary()), words.counts, n_removed]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])
