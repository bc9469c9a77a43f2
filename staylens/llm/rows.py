"""Helpers for building document row keys and materializing intermediate results between job passes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.scratch import materialize
from staylens.session import preferred_settings

KEY_TYPE = "struct<no_id: boolean, doc_id: bigint, content: bigint>"

LOW_DISK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

_STASH_PREFIX = "input:"


def row_key(*extra_columns: str) -> Column:
    """Build a non-null `key` column from `doc_id` and a hash of `text` and `extra_columns`.

    Keys sort by `doc_id`, with null IDs last.
    """
    return F.struct(
        F.isnull("doc_id").alias("no_id"),
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text", *extra_columns).alias("content"),
    ).alias("key")


def stash_columns(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Prefix all input columns to avoid name collisions, and append `columns`."""
    return rows.select(
        *(_quoted_column(name).alias(_STASH_PREFIX + name) for name in rows.columns),
        *columns
    )


def stashed_column(name: str) -> Column:
    """Return a stashed input column by its original name."""
    return _quoted_column(_STASH_PREFIX + name)


def restore_columns(rows: DataFrame, **results: Column) -> DataFrame:
    """Restore the stashed columns and add `results`, replacing any columns with the same name."""
    names = (
        name.removeprefix(_STASH_PREFIX)
        for name in rows.columns
        if name.startswith(_STASH_PREFIX)
    )
    columns = {
        name.lower() if name.lower() in results else name: stashed_column(name)
        for name in names
    }
    return rows.select(
        *(column.alias(name) for name, column in (columns | results).items())
    )


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize `rows` to a scratch table on shared storage and clean up upstream shuffle files."""
    with preferred_settings(rows.sparkSession, LOW_DISK_CONF):
        return materialize(rows, purpose)


def hint_shuffle_hash(rows: DataFrame) -> DataFrame:
    """Add a shuffle hash hint to the narrow side of a join, for inputs that grow with the corpus.

    This stops Spark from broadcasting it based on its compressed size and avoids sorting the wide side.
    """
    return rows.hint("shuffle_hash")


def _quoted_column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")
