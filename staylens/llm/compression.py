"""A text quality classifier that compares compressed sizes under two Zstandard dictionaries.

One dictionary is trained on good text and one on bad. The compression gain (bytes saved by the good
dictionary, as a fraction of the text size) is calibrated to a probability with Platt scaling. Texts
are compressed in chunks, since back-references within a long text would outweigh the dictionary.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from staylens.llm.arrays import as_bytes, map_slices, text_slices
from staylens.llm.rows import stored

CHUNK_BYTES = 1024
DICTIONARY_BYTES = 32 << 10
_COMPRESSION_LEVEL = 3

# Calibrate on out-of-fold gains, so no text is scored by dictionaries trained on it.
_NUM_FOLDS = 3


@dataclass(frozen=True)
class CompressionModel:
    """The two dictionaries, and the coefficients that map a gain to log-odds of good quality."""

    bad_dictionary: bytes
    good_dictionary: bytes
    slope: float
    intercept: float


def train_compression_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = 6000,
    max_chunks: int = 4000,
) -> CompressionModel:
    """Train on the `text` of documents whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    Uses a deterministic sample of at most `sample_documents`. Each dictionary is trained on at
    most `max_chunks` chunks, drawn from any position in the sampled texts of its class.

    Other labels, null ids and ids with conflicting labels are ignored, and rows are deduplicated. A
    class with no text gets an empty dictionary. If there are no labels, every text scores 0.5.
    """
    sample = _labelled_sample(docs, labels, sample_documents)
    chunks_by_class = [
        _sample_chunks(sample, quality, max_chunks) for quality in (0, 1)
    ]

    def train_dictionaries(holdout_fold: int | None) -> list[bytes]:
        return [
            _train_dictionary(
                [bytes(row.piece) for row in chunks if row.fold != holdout_fold]
            )
            for chunks in chunks_by_class
        ]

    gain = _compression_gain(
        [train_dictionaries(fold) for fold in range(_NUM_FOLDS)], F.col("fold")
    )
    scored = sample.select(gain.alias("saving"), "quality").toArrow()
    coefs = _fit_logistic(scored["saving"].to_numpy(), scored["quality"].to_numpy())
    return CompressionModel(*train_dictionaries(None), *coefs)


def score_quality(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """Add or overwrite `score`, the probability that the full `text` is of good quality.

    No rows are dropped. Null or empty text is scored with a compression gain of zero.
    """
    gain = _compression_gain([[model.bad_dictionary, model.good_dictionary]], F.lit(0))
    return docs.withColumn(
        "score", 1 / (1 + F.exp(-(model.slope * gain + model.intercept)))
    )


def _labelled_sample(docs: DataFrame, labels: DataFrame, max_docs: int) -> DataFrame:
    sampled_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
        .filter(F.col("quality").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_docs)
    )
    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "quality")
        .agg(F.max("text").alias("text"))
        .withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(_NUM_FOLDS)))
    )
    return stored(sample, "labelled-sample")


def _sample_chunks(sample: DataFrame, quality: int, max_chunks: int) -> list[Row]:
    def explode_chunks(batch: pa.RecordBatch) -> pa.RecordBatch:
        chunks = pa.array(
            map(_split_chunks, as_bytes(batch["text"])), pa.list_(pa.binary())
        )
        folds = batch["fold"].take(chunks.value_parent_indices())
        return pa.record_batch({"fold": folds, "piece": chunks.flatten()})

    chunks = map_slices(
        sample.filter(F.col("quality") == quality),
        explode_chunks,
        "fold bigint, piece binary",
    )
    return chunks.orderBy(F.xxhash64("piece"), "fold").limit(max_chunks).collect()


def _split_chunks(text: bytes) -> list[bytes]:
    return [
        text[start : start + CHUNK_BYTES] for start in range(0, len(text), CHUNK_BYTES)
    ]


def _train_dictionary(chunks: list[bytes]) -> bytes:
    """Train a dictionary, or return the concatenated chunks if they fit in `DICTIONARY_BYTES`."""
    content = b"".join(chunks)
    if len(content) <= DICTIONARY_BYTES:
        return content
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, chunks, k=200, d=8, level=_COMPRESSION_LEVEL
    ).as_bytes()


def _compression_gain(
    dictionary_pairs: list[list[bytes]], pair_index: Column
) -> Column:
    """Return the compression gain of `text` for the (bad, good) dictionary pair at `pair_index`."""

    def build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        return zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, zstd_dict, write_dict_id=False
        )

    def compute_gain(
        text: bytes, bad: zstandard.ZstdCompressor, good: zstandard.ZstdCompressor
    ) -> float:
        bytes_saved = sum(
            len(bad.compress(chunk)) - len(good.compress(chunk))
            for chunk in _split_chunks(text)
        )
        return bytes_saved / max(len(text), 1)

    @F.arrow_udf("double")
    def gain_udf(texts: pa.Array, pair_indices: pa.Array) -> pa.Array:
        compressors = [
            [build_compressor(dictionary) for dictionary in pair]
            for pair in dictionary_pairs
        ]
        gains = [
            compute_gain(text, *compressors[index])
            for row_slice in text_slices(texts)
            for text, index in zip(
                as_bytes(texts[row_slice]), pair_indices[row_slice].to_pylist()
            )
        ]
        return pa.array(gains, pa.float64())

    return gain_udf("text", pair_index)


def _fit_logistic(gains: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept with Newton's method. Platt's soft targets keep them finite."""
    num_good = labels.sum()
    num_bad = (1 - labels).sum()
    targets = np.where(labels == 1, (num_good + 1) / (num_good + 2), 1 / (num_bad + 2))
    features = np.column_stack((gains, np.ones(len(gains))))

    def log_loss(coefs: np.ndarray) -> float:
        return (np.logaddexp(0, features @ coefs) - targets * (features @ coefs)).sum()

    coefs = np.zeros(2)
    while True:
        predicted = np.exp(-np.logaddexp(0, -features @ coefs))
        hessian = features.T * (predicted * (1 - predicted)) @ features + 1e-9 * np.eye(
            2
        )
        step = np.linalg.solve(hessian, features.T @ (targets - predicted))
        next_coefs = min(
            (coefs + step / 2**halvings for halvings in range(20)), key=log_loss
        )
        if log_loss(next_coefs) > log_loss(coefs) - 1e-9:
            return round(float(coefs[0]), 6), round(float(coefs[1]), 6)
        coefs = next_coefs
