"""Benchmark contamination detection for training documents using winnowing.

Winnowing selects the k-gram with the minimum hash in each window as a fingerprint (Schleimer,
Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting", 2003). Selection
depends only on the words, so a document and an item that share a full window share a fingerprint.
After joining on fingerprints, each hit is expanded to its enclosing windows, which are matched by
hash. This keeps short, common phrases from causing a many-to-many join.

Documents are scanned once. A fixed-size bit filter prunes nearly all fingerprints before the join,
and the remaining ones include the hashes of the surrounding words, so no text is shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.arrays import as_lists, map_slices, concat_ranges, run_starts
from staylens.llm.rows import (
    KEY_TYPE,
    hint_shuffle_hash,
    restore_columns,
    row_key,
    stash_columns,
    stored,
)
from staylens.llm.words import NOT_ALPHANUMERIC, TokenizedTexts, splitmix64_mix
from staylens.operators.joins import lookup_join

KGRAM_LENGTH = 7

# The filter is always 8 MB. A very large benchmark lets more false positives through to the join.
_FILTER_BITS = 1 << 26

_HIT_SCHEMA = "fingerprint bigint, needed int, position int, around array<bigint>"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 13, min_percent: int = 5
) -> DataFrame:
    """Check documents (`doc_id`, `text`) for overlap with a `benchmark` (`item_id`, `text`).

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A document word
    is a hit if it is part of a match of `window_size` consecutive words of an item, or of an entire
    shorter item. Returns `doc_id`, `n_words`, `hit_words` (positions), the sorted matching
    `item_ids`, and `contaminated` (true if there are hits and they cover at least `min_percent`).

    Null text has no words. Returns one row per input row, including duplicates and null ids. Other
    columns are ignored. Items with a null id produce hits but are omitted from `item_ids`.
    """
    results = _compute_contamination(docs, benchmark, window_size, min_percent)
    return results.select(
        "key.doc_id", "n_words", "hit_words", "item_ids", "contaminated"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, preserving all columns."""
    results = _compute_contamination(docs, benchmark, window_size, min_percent)
    flagged_keys = stored(
        results.filter("contaminated").select("key").distinct(), "contaminated"
    )
    return restore_columns(
        stash_columns(docs, row_key()).join(flagged_keys, "key", "left_anti")
    )


def _compute_contamination(
    docs: DataFrame, benchmark: DataFrame, window_size: int, min_percent: int
) -> DataFrame:
    if window_size < 1:
        raise ValueError("window must be at least 1")
    item_fingerprints = stored(
        _item_fingerprints(benchmark, window_size), "item-fingerprints"
    )
    doc_fingerprints = stored(
        _document_fingerprints(docs, item_fingerprints), "document-fingerprints"
    )

    windows, item_sets = _item_windows(item_fingerprints)
    hits = (
        _extend_hits(
            doc_fingerprints.join(item_fingerprints, "fingerprint", "left_semi"), "key"
        )
        .join(windows, "window")
        .groupBy("key")
        .agg(
            F.collect_set("span").alias("spans"),
            F.collect_set("item_set").alias("item_sets"),
        )
        .withColumn("hit_words", F.sort_array(F.array_distinct(F.flatten("spans"))))
    )
    hits = stored(hits.drop("spans"), "benchmark-hits")
    matched_items = (
        lookup_join(
            hits.select("key", F.explode("item_sets").alias("item_set")),
            item_sets,
            "item_set",
        )
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    hit_count = F.size("hit_words").cast("bigint")
    return (
        doc_fingerprints.filter(F.col("n_words").isNotNull())
        .join(hint_shuffle_hash(hits), "key", "left")
        .join(hint_shuffle_hash(matched_items), "key", "left")
        .select(
            "key",
            "n_words",
            F.coalesce("hit_words", F.array()).alias("hit_words"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )
        .withColumn(
            "contaminated",
            (hit_count > 0) & (100 * hit_count >= min_percent * F.col("n_words")),
        )
    )


def _extend_hits(hits: DataFrame, id_col: str) -> DataFrame:
    """Return `id_col`, the hash and the word positions of each window containing a hit's k-gram."""
    match_length = F.col("needed")
    shift = F.col("shift")
    shifts = F.sequence(F.lit(0), F.size("around") - match_length)
    start = F.col("position") + shift
    return hits.withColumn("shift", F.explode(shifts)).select(
        id_col,
        F.xxhash64(F.slice("around", shift + 1, match_length)).alias("window"),
        F.sequence(start, start + match_length - 1).alias("span"),
    )


def _item_windows(item_fingerprints: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Map each distinct `window` to the hash of its `item_set`, and each set to its item ids.

    A document with a long passage shared by many items then joins to them once, not per window.
    """
    item_windows = stored(
        _extend_hits(item_fingerprints, "item_id").drop("span").distinct(),
        "item-windows",
    )
    windows = item_windows.groupBy("window").agg(
        F.bit_xor(F.xxhash64("item_id")).alias("item_set")
    )
    windows = stored(windows, "distinct-windows")
    return (
        windows,
        item_windows.join(windows, "window").select("item_set", "item_id").distinct(),
    )


def _item_fingerprints(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Fingerprint each benchmark item at its required match length in words (`needed`)."""

    def fingerprint_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        winnower = _Winnower(batch["text"])
        match_lengths = np.minimum(winnower.words.counts, window_size)[
            winnower.words.rows
        ]
        parts = []
        for match_length in {window_size, *np.unique(match_lengths).tolist()}:
            starts, fingerprints = winnower.fingerprints(match_length)
            mask = match_lengths[starts] == match_length
            parts.append(
                winnower.hits(
                    batch.select(["item_id"]),
                    starts[mask],
                    fingerprints[mask],
                    match_length,
                )
            )
        return pa.concat_batches(parts)

    schema = (
        f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, {_HIT_SCHEMA}"
    )
    return map_slices(benchmark.select("item_id", "text"), fingerprint_batch, schema)


def _document_fingerprints(docs: DataFrame, item_fingerprints: DataFrame) -> DataFrame:
    """Return one `n_words` row per document, plus one row per fingerprint passing the bit filter."""
    match_lengths = [
        row.needed for row in item_fingerprints.select("needed").distinct().collect()
    ]
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bit_filter(item_fingerprints)
    )

    def iter_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        winnower = _Winnower(batch["text"])
        keys = batch.select(["key"])
        yield keys.append_column("n_words", pa.array(winnower.words.counts))
        # With no benchmark items, emit an empty batch so the output still has every column.
        for match_length in match_lengths or [KGRAM_LENGTH]:
            starts, fingerprints = winnower.fingerprints(match_length)
            bit_indices = fingerprints & (_FILTER_BITS - 1)
            mask = (
                broadcast_filter.value[bit_indices >> 6] >> (bit_indices & 63) & 1 == 1
            )
            yield winnower.hits(keys, starts[mask], fingerprints[mask], match_length)

    def fingerprint_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        table = pa.concat_tables(
            map(pa.table, iter_parts(batch)), promote_options="default"
        )
        return table.combine_chunks().to_batches()[0]

    schema = f"key {KEY_TYPE}, n_words bigint, {_HIT_SCHEMA}"
    return map_slices(docs.select(row_key(), "text"), fingerprint_batch, schema)


def _build_bit_filter(item_fingerprints: DataFrame) -> np.ndarray:
    bit_index = F.col("fingerprint").bitwiseAND(_FILTER_BITS - 1)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), bit_index.bitwiseAND(63).cast("int")
    )
    cells = item_fingerprints.groupBy(F.shiftright(bit_index, 6).alias("cell")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    nonzero_cells = cells.toArrow()
    bitset = np.zeros(_FILTER_BITS // 64, np.int64)
    bitset[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bitset


class _Winnower:
    """Selects winnowing fingerprints for a batch of texts."""

    def __init__(self, texts: pa.Array):
        self.words = TokenizedTexts(texts, NOT_ALPHANUMERIC, fold_case=True)
        self._hashes = self.words.hashes()

    def fingerprints(self, match_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of the minimum k-gram per `match_length`-word window."""
        k = min(KGRAM_LENGTH, match_length)
        kgram_hashes = self.words.windows(self._hashes, k)
        # Pack the index into the low 32 bits of each hash so the minimum also gives the argmin.
        minima = kgram_hashes >> 32 << 32 | np.arange(
            len(kgram_hashes), dtype=np.uint64
        )
        for _ in range(match_length - k):
            minima[:-1] = np.minimum(minima[:-1], minima[1:])
        minima = minima[self.words.room >= match_length]
        starts = minima[run_starts(minima)].view(np.int64) & 0xFFFFFFFF
        return starts, splitmix64_mix(
            kgram_hashes[starts] + np.uint64(match_length)
        ).view(np.int64)

    def hits(
        self,
        keys: pa.RecordBatch,
        starts: np.ndarray,
        fingerprints: np.ndarray,
        match_length: int,
    ) -> pa.RecordBatch:
        """Build one row per fingerprint, with its enclosing windows' word hashes in `around`."""
        left_context = np.minimum(
            self.words.positions[starts], max(match_length - KGRAM_LENGTH, 0)
        )
        context_starts = starts - left_context
        lengths = left_context + np.minimum(self.words.room[starts], match_length)
        hashes = self._hashes.view(np.int64)
        return pa.record_batch(
            {
                keys.column_names[0]: keys[0].take(self.words.rows[starts]),
                "fingerprint": fingerprints,
                "needed": np.full(len(starts), match_length, np.int32),
                "position": self.words.positions[context_starts].astype(np.int32),
                "around": as_lists(
                    hashes[concat_ranges(context_starts, lengths)], lengths
                ),
            }
        )
