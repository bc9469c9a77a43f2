"""NumPy helpers for processing a task's Arrow batches in slices of bounded size."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SLICE_BYTES = 1 << 20

# Per-row overhead added to the text size. Caps the number of rows per slice when texts are short.
ROW_BYTES = 128


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal on all `keys`."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_run_start)


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows that are equal on all `keys`."""
    starts = run_starts(*keys)
    return starts, np.diff(starts, append=len(keys[0]))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + count)` for each start and count."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose weight, excluding the last element, is below `limit`."""
    starts = run_starts((np.cumsum(weights, dtype=np.int64) - weights) // limit)
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(weights)]))


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of roughly `slice_bytes` each, without splitting any individual text."""
    return slices_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES, slice_bytes
    )


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to Arrow batch slices with roughly `slice_bytes` in the `text` column."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"], slice_bytes):
                yield func(batch[row_slice])

    return df.mapInArrow(process_batches, schema)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the texts as UTF-8 bytes, treating nulls as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def as_strings(texts: pa.Array) -> Iterator[str]:
    """Decode texts one slice at a time. Nulls become empty and invalid bytes become U+FFFD."""
    for row_slice in text_slices(texts):
        yield from (
            text.decode(errors="replace") for text in as_bytes(texts[row_slice])
        )


def as_lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat `values`, with list lengths given by `counts`."""
    offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
