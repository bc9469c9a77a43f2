"""Entry points that run the text jobs on a data directory. Each processes its full input table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.compression import score_quality, train_compression_model
from staylens.llm.jaccard.join import near_duplicate_groups
from staylens.llm.language import identify_languages, train_language_model
from staylens.llm.line_frequency import METRIC_COLUMNS, evaluate_documents
from staylens.llm.mixing import mix_sources
from staylens.llm.secret_scan import PATTERNS, find_secrets
from staylens.llm.substrings import remove_repeated_passages
from staylens.llm.templates import extract_main_text
from staylens.llm.warc.reader import read_archives, resolve_revisits
from staylens.llm.warc.writer import write_archives
from staylens.llm.winnowing import find_contamination
from staylens.llm.words import WORD
from staylens.scratch import create_scratch_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, with all its columns, from the data directory."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing the site template and other boilerplate."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("bigint").alias("n_chars"),
        "n_template_blocks",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the `held_out` quarter from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = train_language_model(docs.filter(~held_out))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and quality verdict after per-source boilerplate removal."""
    return evaluate_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        "kept",
        _array_size(F.col("removed_lines")).alias("n_removed_lines"),
        "n_removed_chars",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that occur in earlier documents.

    Returns each document's total and removed word counts, and a digest of the remaining words.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    remaining_words = F.regexp_extract_all("text", F.lit(WORD), 0)
    return remove_repeated_passages(docs).select(
        "doc_id",
        "n_words",
        "n_removed",
        _digest(remaining_words, " ").alias("kept_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end` spans.

    The counts and the digest cover only the kinds in `PATTERNS`.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(_array_size(filter_by_kind(kind)).alias(f"n_{kind}") for kind in PATTERNS),
        _digest(format_spans(filter_by_kind(*PATTERNS)), ",").alias("base_sha256"),
        F.concat_ws(",", format_spans(F.col("secrets"))).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, excluding the `held_out` third from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = train_compression_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 13-word benchmark passages and summarize the matched items."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return find_contamination(*tables).select(
        "doc_id",
        "n_words",
        _array_size(F.col("hit_words")).alias("n_hit"),
        _array_size(F.col("item_ids")).alias("n_items"),
        _digest(F.sort_array(F.col("item_ids").cast("array<string>")), ",").alias(
            "items_sha256"
        ),
        "contaminated",
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and summarize each record and payload."""

    def summarize_records(records: DataFrame) -> DataFrame:
        return records.select(
            "page_id",
            "record_type",
            "record_id",
            "refers_to",
            F.length("payload").cast("bigint").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
        )

    archive_dir = f"{create_scratch_folder(spark, 'crawl')}/archives"
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = read_archives(spark, archive_dir, summarize_records)
    return resolve_revisits(
        records, "page_id", "payload_bytes", "payload_digest"
    ).select(
        "page_id",
        "response.payload_bytes",
        "response.payload_digest",
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("response.page_id")).alias(
            "refers_to"
        ),
    )


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 over 4-word shingles."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )


QUERIES = (
    page_main_text,
    document_languages,
    quality_verdicts,
    source_mix,
    repeated_passages,
    secret_spans,
    quality_scores,
    benchmark_overlap,
    archive_round_trip,
    shingle_components,
)


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _array_size(elements: Column) -> Column:
    return F.size(elements).cast("bigint")


def _digest(texts: Column, separator: str) -> Column:
    return F.sha2(F.concat_ws(separator, texts), 256)
