"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of all labelled texts, pre-aggregating within each task before summing
in Spark. The model is a log-probability matrix whose size is independent of corpus size. It is
broadcast, and tasks multiply it by the sparse n-gram counts of one slice of texts at a time.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.arrays import as_strings, run_starts, find_runs, text_slices
from staylens.llm.rows import restore_columns, stash_columns

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
BUCKET_BITS = 17
NUM_BUCKETS = 1 << BUCKET_BITS

# Caps the model matrix at 128 MB.
MAX_LANGUAGES = 256

# Small enough for a slice to fit in the CPU cache and for its row indices to fit in 32 - 17 bits.
_SLICE_BYTES = 1 << 17
_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageModel:
    """Log priors and n-gram bucket log-probabilities for each language."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def train_language_model(docs: DataFrame, smoothing: float = 0.1) -> LanguageModel:
    """Train a model on the full `text` of every row with a non-null `lang`.

    Rows whose text is null or has no letters are ignored, and duplicate rows count each time. With
    no usable rows, the model is empty. Raises `ValueError` for more than `MAX_LANGUAGES` languages.
    """
    labelled = docs.select(F.col("lang").cast("string"), "text").filter(
        F.col("lang").isNotNull()
    )
    language_rows = (
        labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} distinct values in lang")
    languages = sorted(row.lang for row in language_rows)
    language_ids = {language: index for index, language in enumerate(languages)}

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Each language has one counter per bucket, plus one for its document count.
        totals = np.zeros(len(languages) * (NUM_BUCKETS + 1), np.int64)
        for batch in batches:
            labels = np.array(
                [language_ids[language] for language in batch["lang"].to_pylist()]
            )
            for chunk in text_slices(batch["text"], _SLICE_BYTES):
                rows, buckets, counts = _count_ngrams(batch["text"][chunk])
                offsets = labels[chunk] * (NUM_BUCKETS + 1)
                np.add.at(totals, offsets[rows] + buckets, counts)
                np.add.at(totals, offsets[rows[run_starts(rows)]] + NUM_BUCKETS, 1)
        cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": cells.astype(np.int32), "total": totals[cells]})

    cell_totals = (
        labelled.mapInArrow(count_partition_ngrams, "cell int, total bigint")
        .groupBy("cell")
        .agg(F.sum("total").cast("float").alias("total"))
        .toArrow()
    )
    totals = np.zeros((len(languages), NUM_BUCKETS + 1), np.float32)
    totals.flat[cell_totals["cell"].to_numpy()] = cell_totals["total"].to_numpy()
    seen_ids = np.flatnonzero(totals[:, NUM_BUCKETS])
    doc_counts = totals[seen_ids, NUM_BUCKETS]
    ngram_counts = totals[seen_ids, :NUM_BUCKETS] + np.float32(smoothing)
    return LanguageModel(
        [languages[index] for index in seen_ids],
        np.log(doc_counts / doc_counts.sum()),
        np.log(ngram_counts / ngram_counts.sum(axis=1, keepdims=True)),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language of the full `text`, and its posterior as `score`.

    The prediction is `und` with score 0 if the text is null or has no letters, or if the model is
    empty. Ties go to the language that sorts first. All rows are returned, and existing `lang_pred`
    and `score` columns are overwritten.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        (model.log_priors, model.log_probabilities)
    )
    labels = [*model.languages, UNDETERMINED]

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        log_priors, log_probabilities = model_broadcast.value
        label_ids = np.full(len(texts), len(log_priors))
        scores = np.zeros(len(texts))
        for chunk in text_slices(texts, _SLICE_BYTES) if len(log_priors) else ():
            rows, buckets, counts = _count_ngrams(texts[chunk])
            starts = run_starts(rows)
            log_likelihoods = [
                np.add.reduceat(log_p[buckets] * counts, starts)
                for log_p in log_probabilities
            ]
            log_joint = np.array(log_likelihoods) + log_priors[:, None]
            label_ids[chunk][rows[starts]] = log_joint.argmax(axis=0)
            scores[chunk][rows[starts]] = 1 / np.exp(
                log_joint - log_joint.max(axis=0)
            ).sum(axis=0)
        return pa.StructArray.from_arrays(
            [pa.array(labels).take(label_ids), scores], ["lang", "score"]
        )

    predictions = stash_columns(docs, predict("text").alias("best"))
    return restore_columns(
        predictions, lang_pred=F.col("best.lang"), score=F.col("best.score")
    )


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse n-gram count matrix as `(rows, buckets, counts)`, sorted by row.

    Texts are lowercased, and each run of non-letter ASCII characters is collapsed to one space.
    Texts without letters have no entries.
    """
    padded = [
        f" {text.lower()} " if any(map(str.isalpha, text)) else ""
        for text in as_strings(texts)
    ]
    codepoints = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    rows = np.repeat(
        np.arange(len(padded), dtype=np.uint32), [len(text) for text in padded]
    )
    is_space = (codepoints < 128) & (codepoints - np.uint32(ord("a")) >= 26)
    keep_mask = np.ones(len(codepoints), bool)
    keep_mask[1:] = ~(is_space[1:] & is_space[:-1]) | (rows[1:] != rows[:-1])
    codepoints = np.where(is_space, np.uint32(_SPACE), codepoints)[keep_mask]
    rows = rows[keep_mask]

    cells = []
    hashes = np.ones(len(codepoints), np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        n_ngrams = max(len(codepoints) - offset, 0)
        hashes = (hashes[:n_ngrams] + codepoints[offset:]) * np.uint32(0x9E3779B1)
        hashes ^= hashes >> 15
        ngram_cells = rows[:n_ngrams] << BUCKET_BITS | hashes & np.uint32(
            NUM_BUCKETS - 1
        )
        cells.append(ngram_cells[rows[:n_ngrams] == rows[offset:]])
    cells = np.sort(np.concatenate(cells))
    starts, counts = find_runs(cells)
    cells = cells[starts].astype(np.int64)
    return cells >> BUCKET_BITS, cells & (NUM_BUCKETS - 1), counts
