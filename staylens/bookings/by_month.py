"""Stream raw bookings into a folder partitioned by check-in month, with online compaction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylens import schemas
from staylens.bookings.clean import PARTITION, with_partition
from staylens.operators.joins import null_safe_join
from staylens.scratch import materialize
from staylens.sources.compacting_folder import CompactingFolder
from staylens.streaming.runner import StreamRunner

ROWS_PER_FILE = 100_000


def month_partitioned_folder(spark: SparkSession, path: str) -> CompactingFolder:
    """Return the bookings folder. Rows without a valid check-in date go to the null partition."""
    return CompactingFolder(
        spark, path, f"{schemas.BOOKING}, {schemas.CLEAN_PARTITION}", PARTITION
    )


def start_ingestion(
    bookings: DataFrame, folder: CompactingFolder, runner: StreamRunner
) -> StreamingQuery:
    """Start a streaming query that appends bookings to the folder unchanged."""
    return runner.on_new_rows(
        with_partition(bookings).select(folder.schema.names), folder.append
    )


def compact_and_report(
    folder: CompactingFolder, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Compact the folder and return row, hotel and before/after file counts per month."""

    def count_files(alias: str) -> DataFrame:
        return folder.files().groupBy(PARTITION).agg(F.count("*").alias(alias))

    file_counts_before = materialize(count_files("files_before"), "file-counts")
    folder.compact(rows_per_file)
    grouped_by_month = folder.read().groupBy(PARTITION)
    partition_stats = grouped_by_month.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("hotel_id").alias("hotel_count"),
    )
    stats_after = null_safe_join(partition_stats, count_files("file_count"), PARTITION)
    return null_safe_join(stats_after, file_counts_before, PARTITION)
