"""Quality filters on document metrics and per-host line frequency, using only DataFrame functions.

Each text is scanned once to compute its metrics and a hash per line. All aggregations and joins use
those hashes, and counts are pre-aggregated within each task, so a large host or a very frequent
line does not cause skew.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.rows import (
    stashed_column,
    hint_shuffle_hash,
    restore_columns,
    row_key,
    stash_columns,
    stored,
)
from staylens.llm.words import WORD
from staylens.operators.joins import lookup_join

REPEAT_WINDOW = 8
METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for per-document checks, boilerplate detection and the share of text removed.

    A line is boilerplate on a host if it appears in more than `max_line_documents` documents and in
    more than `max_line_share` of the host's documents. Exact duplicates count as one document, so a
    text's lines are not removed just because it was crawled many times.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_line_documents: int = 4
    max_line_share: float = 0.01
    max_removed_percent: int = 60


def evaluate_documents(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return a quality verdict and its metrics for each row of `doc_id`, `text` and `host`.

    - `n_words`, `word_chars`: the count and total length of words, split on ASCII whitespace.
    - `n_symbols`: the number of characters from `#*$%&|<>`.
    - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line in the text.
    - `n_repeat_words`: the number of words in 8-word windows that occur more than once in the text.
    - `base_failed`: whether the text has too few words or too many repeated words.
    - `removed_lines`, `n_removed_chars`: the 0-based indices and total length of boilerplate lines.
      Lines are compared by their lowercased letters only; lines without letters are never removed.
    - `kept`: whether the text passes the base checks and does not have too much boilerplate.

    Null text is treated as empty and fails. Rows with a null host are grouped as one host. Null ids
    are passed through, duplicate rows each get the same verdict, and other columns are ignored.
    """
    verdicts = _compute_verdicts(docs, host, limits)
    return verdicts.select(
        "key.doc_id", *(name for name in verdicts.columns if name != "key")
    )


def clean_documents(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass `evaluate_documents`, with all columns and without boilerplate."""
    changes = (
        _compute_verdicts(docs, host, limits)
        .filter(~F.col("kept") | (F.size("removed_lines") > 0))
        .select("key", "kept", "removed_lines")
    )
    retained_docs = (
        stash_columns(docs, row_key(host))
        .join(
            hint_shuffle_hash(stored(changes.distinct(), "line-verdicts")),
            "key",
            "left",
        )
        .filter(F.coalesce("kept", F.lit(True)))
        .withColumn(
            "lines", F.when(F.col("kept"), F.split(stashed_column("text"), "\n"))
        )
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed_lines"
    )
    cleaned = F.array_join(
        F.transform(retained_indices, lambda index: F.get("lines", index)), "\n"
    )
    return restore_columns(
        retained_docs,
        text=F.when(F.col("kept"), cleaned).otherwise(stashed_column("text")),
    )


def _compute_verdicts(
    docs: DataFrame, host: str, limits: QualityThresholds
) -> DataFrame:
    # Materializing also prevents predicate pushdown from rewriting later filters in terms of the
    # text, which would split the text again for every word.
    metrics = stored(_compute_metrics(docs, host), "text-measures")
    lines = (
        metrics.select("key", "host", F.posexplode("lines").alias("number", "line"))
        .select("key", "host", "number", "line.*")
        .filter(F.col("letters") != F.xxhash64(F.lit("")))
    )
    removed_lines = (
        lines.join(
            _find_boilerplate_lines(metrics, lines, limits),
            ["host", "letters"],
            "left_semi",
        )
        .dropDuplicates(["key", "number"])
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list("number")).alias("gone"),
            F.sum("chars").alias("lost"),
        )
    )
    n_words = F.col("n_words")
    n_removed_chars = F.zeroifnull("lost")
    is_repetitive = 100 * F.col("n_repeat_words") > limits.max_repeat_percent * n_words
    base_failed = (n_words < limits.min_words) | is_repetitive
    exceeds_removal_limit = 100 * n_removed_chars > limits.max_removed_percent * F.col(
        "line_chars"
    )
    return metrics.join(removed_lines, "key", "left").select(
        "key",
        *METRIC_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & ~exceeds_removal_limit).alias("kept"),
        F.coalesce("gone", F.array().cast("array<int>")).alias("removed_lines"),
        n_removed_chars.alias("n_removed_chars"),
    )


def _find_boilerplate_lines(
    metrics: DataFrame, lines: DataFrame, limits: QualityThresholds
) -> DataFrame:
    """Return `host` and `letters` for lines that exceed both document frequency thresholds."""
    doc_count = F.count_distinct("key.content")
    frequent_lines = (
        lines.groupBy("host", "letters")
        .agg(doc_count.alias("documents"))
        .filter(F.col("documents") > limits.max_line_documents)
    )
    host_counts = metrics.groupBy("host").agg(doc_count.alias("host_documents"))
    exceeds_share = F.col("documents") > limits.max_line_share * F.col("host_documents")
    boilerplate = (
        lookup_join(frequent_lines, host_counts, "host")
        .filter(exceeds_share)
        .select("host", "letters")
    )
    return stored(boilerplate, "boilerplate")


def _compute_metrics(docs: DataFrame, host: str) -> DataFrame:
    def summarize_line(line: Column) -> Column:
        letters_hash = F.xxhash64(F.lower(F.regexp_replace(line, r"\P{L}+", "")))
        return F.struct(letters_hash.alias("letters"), F.length(line).alias("chars"))

    texts = docs.select(
        row_key(host),
        F.xxhash64(host).alias("host"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    tokenized = texts.withColumns(
        {
            "words": F.regexp_extract_all("text", F.lit(WORD), 0),
            "lines": F.split("text", "\n"),
        }
    ).withColumn("worded_lines", F.filter("lines", lambda line: line.rlike(WORD)))
    metric_exprs = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("worded_lines")
        - F.size(F.array_distinct("worded_lines")),
        "n_repeat_words": _count_covered_words(F.col("repeats")),
        "line_chars": F.length("text") - F.size("lines") + 1,
    }
    return _with_repeats(tokenized).select(
        "key",
        "host",
        *(expr.cast("bigint").alias(name) for name, expr in metric_exprs.items()),
        F.transform("lines", summarize_line).alias("lines"),
    )


def _with_repeats(tokenized: DataFrame) -> DataFrame:
    """Add `repeats`, the sorted start indices of repeated windows in `words`, or null if none.

    Each step is a separate column so that it is evaluated once per row, not per array element.
    """

    def equals_neighbour(window: Column, index: Column) -> Column:
        prev_hash, next_hash = (
            F.get("ordered", index + offset)["hash"] for offset in (-1, 1)
        )
        return (window["hash"] == prev_hash) | (window["hash"] == next_hash)

    indexed_windows = F.transform(
        "windows",
        lambda window, start: F.struct(window.alias("hash"), start.alias("start")),
    )
    has_repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    return (
        _with_window_hashes(tokenized)
        .withColumn("ordered", F.when(has_repeats, F.sort_array(indexed_windows)))
        .withColumn(
            "repeats", F.sort_array(F.filter("ordered", equals_neighbour)["start"])
        )
    )


def _with_window_hashes(tokenized: DataFrame) -> DataFrame:
    """Add `windows`, one hash per sliding window of `REPEAT_WINDOW` words.

    Each word is hashed once. Hashes are then combined in pairs, doubling the width at each step.
    """
    hashed = tokenized.withColumn(
        "windows", F.transform("words", lambda word: F.xxhash64(word))
    )
    width = 1
    while width < REPEAT_WINDOW:
        step = min(width, REPEAT_WINDOW - width)
        n_windows = F.greatest(F.size("windows") - step, F.lit(0))
        heads = F.slice("windows", 1, n_windows)
        tails = F.slice("windows", step + 1, n_windows)
        combined = F.zip_with(heads, tails, lambda head, tail: F.xxhash64(head, tail))
        hashed = hashed.withColumn("windows", combined)
        width = width + step
    return hashed


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at the sorted `starts`, counting overlaps once."""
    word_counts = F.transform(
        starts,
        lambda start, index: F.least(
            F.get(starts, index + 1) - start, F.lit(REPEAT_WINDOW)
        ),
    )
    return F.zeroifnull(
        F.aggregate(word_counts, F.lit(0), lambda acc, count: acc + count)
    )
