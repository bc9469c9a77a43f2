"""Read WARC archives without an index, using multiple tasks per file.

Spark's text reader splits each byte range at every line that starts with the WARC magic string.
Such lines can also appear inside a payload, so the resulting chunks are only candidate records.
Chunks reachable through the chain of record lengths start real records, and the rest are merged
back into the record they were split from.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.llm.rows import stored
from staylens.llm.warc.chain import mark_reachable
from staylens.llm.warc.writer import BLANK_LINE, PAGE_ID_FIELD
from staylens.operators.joins import lookup_join
from staylens.session import preferred_settings

_MAGIC = "WARC/1."
_RECORD_DELIMITER = f"\n{_MAGIC}"


def read_archives(
    spark: SparkSession,
    path: str,
    extract: Callable[[DataFrame], DataFrame] = lambda records: records,
    strict: bool = True,
) -> DataFrame:
    """Load records from the WARC 1.0 and 1.1 files under a path or glob into a scratch table.

    Use `extract` to filter or project the records before they are materialized.

    Each record has `file`, `record_type`, `record_id`, `refers_to`, `url`, `page_id`, the full
    `header`, and the binary `payload` without its HTTP header. Missing fields are null, and empty
    files produce no records. Gzipped files are supported, but each is read by a single task.

    A file is corrupt if its record chain does not end at its last byte. This raises `ValueError`
    unless `strict` is false, in which case the records before the corruption are returned.
    """
    # Both scans must use the same file splits, even if executors are added or removed in between.
    split_conf = {
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)
    }
    with preferred_settings(spark, split_conf):
        return stored(
            extract(
                _parse_records(_assemble_records(_read_chunks(spark, path), strict))
            ),
            "archive-records",
        )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add a `response` struct with `columns` from the record that each revisit refers to.

    Other records get their own values. A revisit whose referenced record is missing gets null.
    """
    is_revisit = F.equal_null("record_type", F.lit("revisit"))
    response_struct = F.struct(*columns)
    responses = (
        records.filter(~is_revisit)
        .groupBy(F.col("record_id").alias("refers_to"))
        .agg(F.min(response_struct).alias("response"))
    )
    revisits = lookup_join(
        records.filter(is_revisit).drop("response"), responses, "refers_to", "left"
    )
    return (
        records.filter(~is_revisit)
        .withColumn("response", response_struct)
        .unionByName(revisits)
    )


def _assemble_records(chunks: DataFrame, strict: bool) -> DataFrame:
    """Return each record's `file` and `bytes`, scanning once for boundaries and again for content."""
    chunk_metadata = stored(chunks.drop("bytes"), "archive-pieces")
    candidates = stored(
        mark_reachable(_locate_candidates(chunk_metadata)), "candidates"
    )
    corrupt_files = (
        candidates.filter("reachable")
        .groupBy("file", "file_end")
        .agg(
            F.max("offset").alias("damage"),
            F.max_by("successor", "offset").alias("chain_end"),
        )
        .filter(~F.equal_null("chain_end", "file_end"))
        .select("file", "damage")
    )
    if strict and (first_corrupt := corrupt_files.first()):
        raise ValueError(
            f"{first_corrupt.file} is damaged at or after byte {first_corrupt.damage}"
        )

    fragments = stored(_find_fragments(candidates, corrupt_files), "fragments")
    if fragments.isEmpty():
        return chunks.select("file", "bytes")
    ordered_bytes = F.sort_array(F.collect_list(F.struct("offset", "bytes")))["bytes"]
    reassembled_records = (
        chunks.join(fragments.dropna(), "piece")
        .groupBy("file", "owner")
        .agg(
            F.array_join(ordered_bytes.cast("array<string>"), _RECORD_DELIMITER)
            .cast("binary")
            .alias("bytes")
        )
    )
    complete_records = chunks.join(fragments, "piece", "left_anti")
    return complete_records.select("file", "bytes").union(
        reassembled_records.select("file", "bytes")
    )


def _extract_header(data: Column) -> Column:
    """Return the text before the first blank line in `data`."""
    return F.substring_index(data.cast("string"), BLANK_LINE, 1)


def _header_field(name: str) -> Column:
    """Return the named field from the `header` column, or null if it is missing."""
    return F.get(
        F.regexp_extract_all("header", F.lit(rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)")), 0
    )


def _content_length() -> Column:
    return _header_field("Content-Length").try_cast("int")


def _read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Read the `bytes` between record delimiters, with each chunk's declared record size as `claimed`."""
    chunks = spark.read.text(path, lineSep=_RECORD_DELIMITER).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("piece"),
        F.col("value").cast("binary").alias("bytes"),
        F.octet_length("value").cast("bigint").alias("size"),
        # Restore the newline consumed by the delimiter, as it may be the last byte of the header.
        _extract_header(F.concat("value", F.lit("\n"))).alias("header"),
    )
    length = F.col("length").cast("bigint")
    has_valid_header = F.col("header").rlike(r"^(WARC/1\.)?[01]\r\n") & (length >= 0)
    declared_size = F.when(
        has_valid_header, length + F.octet_length("header") + 2 * len(BLANK_LINE)
    )
    return (
        chunks.withColumn("length", _content_length())
        .withColumn("claimed", declared_size)
        .drop("header", "length")
    )


def _locate_candidates(chunks: DataFrame) -> DataFrame:
    """Compute each chunk's file offset from cumulative sizes within and then across splits."""
    stride = F.col("size") + len(_RECORD_DELIMITER)
    file_window = Window.partitionBy("file")
    splits = (
        chunks.groupBy("file", "split")
        .agg(F.sum(stride).alias("total"))
        .select(
            "file",
            "split",
            (F.sum("total").over(file_window.orderBy("split")) - F.col("total")).alias(
                "base"
            ),
            (F.sum("total").over(file_window) - len(_RECORD_DELIMITER)).alias(
                "file_end"
            ),
        )
    )
    offset_in_split = (
        F.sum(stride).over(Window.partitionBy("file", "split").orderBy("piece"))
        - stride
    )
    # Chunks start after the magic string, except a file's first chunk, which follows no delimiter.
    start = F.col("base") + F.col("earlier")
    return (
        chunks.withColumn("earlier", offset_in_split)
        .join(splits, ["file", "split"])
        .select(
            "file",
            "split",
            "piece",
            "file_end",
            F.greatest(start - len(_MAGIC), F.lit(0)).alias("offset"),
            F.least(start + stride - len(_MAGIC), "file_end").alias("next_offset"),
            (start + F.col("claimed")).alias("successor"),
        )
    )


def _find_fragments(candidates: DataFrame, corrupt_files: DataFrame) -> DataFrame:
    """Return the chunks that are not complete records.

    `owner` is the offset of the record that a chunk belongs to, or null if that record is corrupt.
    """
    is_complete = F.col("reachable") & F.equal_null("successor", "next_offset")
    record_start = F.when(F.col("reachable"), F.col("offset"))
    owner_offset = F.max(record_start).over(
        Window.partitionBy("file").orderBy("offset")
    )
    return (
        candidates.filter(~is_complete)
        .withColumn("owner", owner_offset)
        .join(corrupt_files, "file", "left")
        .select("piece", "offset", F.nullif("owner", "damage").alias("owner"))
    )


def _parse_records(records: DataFrame) -> DataFrame:
    def extract_body(data: Column, length: Column) -> Column:
        return F.substring(
            data, F.octet_length(_extract_header(data)) + len(BLANK_LINE) + 1, length
        )

    block = F.col("block")
    is_http = F.lower(_header_field("Content-Type")).startswith("application/http")
    return (
        records.withColumn("header", _extract_header(F.col("bytes")))
        .withColumn("block", extract_body(F.col("bytes"), _content_length()))
        .select(
            "file",
            _header_field("WARC-Type").alias("record_type"),
            _header_field("WARC-Record-ID").alias("record_id"),
            _header_field("WARC-Refers-To").alias("refers_to"),
            _header_field("WARC-Target-URI").alias("url"),
            _header_field(PAGE_ID_FIELD).try_cast("bigint").alias("page_id"),
            F.regexp_replace("header", r"^(?=\d)", _MAGIC).alias("header"),
            F.when(is_http, extract_body(block, F.length(block)))
            .otherwise(block)
            .alias("payload"),
        )
    )
