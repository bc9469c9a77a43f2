"""Process a stream's available input into a sink and read back the result."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from staylens.sources.batch_folder import BatchFolder
from staylens.sources.keyed_table import KeyedTable
from staylens.streaming.workspace import Workspace


def append_and_read(stream: DataFrame, workspace: Workspace, name: str) -> DataFrame:
    """Append the stream's new rows to the folder `name`, and return all rows in it."""
    workspace.runner(name).append(stream, workspace / name).awaitTermination()
    return (workspace / name).read(stream.sparkSession, stream.schema)


def upsert_and_read(
    stream: DataFrame, keys: Sequence[str], workspace: Workspace, name: str
) -> DataFrame:
    """Upsert an aggregation's updated rows into the table `name`, and return the table."""
    table = KeyedTable(stream.sparkSession, workspace / name, stream.schema, keys)
    workspace.runner(name).on_changed_rows(stream, table.upsert).awaitTermination()
    return table.read()


def snapshot_and_read(stream: DataFrame, workspace: Workspace, name: str) -> DataFrame:
    """Write an aggregation's complete result after each batch, and return the latest snapshot."""
    snapshots = BatchFolder(stream.sparkSession, workspace / name, stream.schema)
    workspace.runner(name).on_all_rows(stream, snapshots.write).awaitTermination()
    return snapshots.latest()
