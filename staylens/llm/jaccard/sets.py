"""Shingle sets and the compact set profiles used for candidate generation."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from staylens.llm.arrays import as_lists, map_slices, run_starts, find_runs, text_slices
from staylens.llm.rows import KEY_TYPE, row_key
from staylens.llm.words import TokenizedTexts, splitmix64_mix

# The shingle frequency table uses one byte per slot, regardless of corpus size.
_SLOTS = 1 << 22
_COUNTED_BYTES = 4 << 20

_SKETCH_POINTS = np.arange(-32, 32, dtype=np.int64) << 58
_SKETCH_FACTORS = splitmix64_mix(np.arange(64, dtype=np.uint64)).view(np.int64) | 1


@dataclass(frozen=True)
class Similarity:
    """Link criterion: Jaccard similarity of at least `threshold` over `width`-word shingles."""

    width: int
    threshold: Fraction

    @classmethod
    def of(cls, width: int, threshold: float) -> "Similarity":
        """Validate the arguments and convert `threshold` to a fraction so ties compare exactly."""
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be at least 1, and threshold above 0 and at most 1"
            )
        return cls(width, Fraction(threshold).limit_denominator(10**6))

    def least_size(self, size):
        """Return the minimum size of a set that can be linked to a set of the given size."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def least_overlap(self, size, other_size):
        """Return the minimum overlap required to link sets of the given sizes."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return -(-(size + other_size) * numerator // (numerator + denominator))

    def most_distance(self, total_size):
        """Return the maximum Hamming distance of linked sets whose sizes sum to `total_size`."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return total_size * (denominator - numerator) // (denominator + numerator)

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's sorted, distinct shingle hashes. A short text is a single shingle."""
        for chunk in text_slices(texts):
            words = TokenizedTexts(texts[chunk], fold_case=True)
            hashes = words.windows(words.hashes(), self.width).view(np.int64)
            for start, end in pairwise(words.bounds.tolist()):
                shingles = np.sort(
                    hashes[start:end][: max(end - start - self.width + 1, 1)]
                )
                yield shingles[run_starts(shingles)]


def profile_sets(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each row's `key` and a profile of its shingle set.

    - `size`, `digest`: the set's size and content hash. The digest is null for an empty set.
    - `prefix`: its rarest shingles, enough to overlap with the prefix of any linked set.
    - `sketch`: 64 one-bit MinHash values, which mostly agree between similar sets.
    - `parities`: a parity bitmap. The Hamming distance between two bitmaps is a lower bound on the
      distance between their sets.
    """
    levels_broadcast = docs.sparkSession.sparkContext.broadcast(
        _frequency_levels(docs, similarity)
    )

    def compute_prefix(shingles: np.ndarray) -> np.ndarray:
        order = np.argsort(
            levels_broadcast.value[shingles & (_SLOTS - 1)], kind="stable"
        )
        return shingles[
            order[: len(shingles) - similarity.least_size(len(shingles)) + 1]
        ]

    def compute_parities(shingles: np.ndarray) -> bytes:
        n_bits = 1 << max(
            8, (4 * similarity.most_distance(2 * len(shingles))).bit_length()
        )
        return np.packbits(
            np.bincount(shingles & (n_bits - 1), minlength=n_bits) & 1
        ).tobytes()

    def build_profiles(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = list(similarity.sets(batch["text"]))
        digests = [
            xxh3_128_digest(shingles) if len(shingles) else None for shingles in sets
        ]
        prefixes = [compute_prefix(shingles) for shingles in sets]
        return pa.record_batch(
            {
                "key": batch["key"],
                "size": pa.array(map(len, sets), pa.int32()),
                "digest": pa.array(digests, pa.binary()),
                "prefix": as_lists(
                    np.concatenate(prefixes), np.array([*map(len, prefixes)])
                ),
                "sketch": np.frombuffer(b"".join(map(_compute_sketch, sets)), np.int64),
                "parities": pa.array(map(compute_parities, sets), pa.binary()),
            }
        )

    schema = (
        "size int, digest binary, prefix array<bigint>, sketch bigint, parities binary"
    )
    return map_slices(
        docs.select(row_key(), "text"), build_profiles, f"key {KEY_TYPE}, {schema}"
    )


def least_distance(parities: bytes, other: bytes) -> int:
    """Return a lower bound on the Hamming distance between two sets from their parity bitmaps.

    The longer bitmap is XOR-folded to the length of the shorter one.
    """
    length = min(len(parities), len(other))
    combined = parities + other
    folded = 0
    for start in range(0, len(combined), length):
        folded ^= int.from_bytes(combined[start : start + length])
    return folded.bit_count()


def _compute_sketch(shingles: np.ndarray) -> bytes:
    if not len(shingles):
        return bytes(8)
    min_hashes = shingles.take(np.searchsorted(shingles, _SKETCH_POINTS), mode="wrap")
    return np.packbits(min_hashes * _SKETCH_FACTORS < 0).tobytes()


def _frequency_levels(docs: DataFrame, similarity: Similarity) -> np.ndarray:
    """Estimate the log frequency of each slot's most common shingle from per-slice repeat counts.

    Sorting by this level puts boilerplate last in every set, which keeps posting lists short. The
    join is exact under any ordering, as long as all sets use the same one.
    """

    def count_frequent_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles = np.sort(np.concatenate(list(similarity.sets(batch["text"]))))
        starts, counts = find_runs(shingles)
        frequent = counts > 2
        return pa.record_batch(
            {"shingle": shingles[starts[frequent]], "sets": counts[frequent]}
        )

    slot_levels = (
        map_slices(
            docs.select("text"),
            count_frequent_shingles,
            "shingle bigint, sets bigint",
            _COUNTED_BYTES,
        )
        .groupBy("shingle")
        .agg(F.sum("sets").alias("sets"))
        .groupBy(F.col("shingle").bitwiseAND(_SLOTS - 1).cast("int").alias("slot"))
        .agg(
            F.least(F.lit(127), 3 * F.log2(F.max("sets")))
            .cast("tinyint")
            .alias("level")
        )
        .toArrow()
    )
    levels = np.zeros(_SLOTS, np.int8)
    levels[slot_levels["slot"].to_numpy()] = slot_levels["level"].to_numpy()
    return levels
