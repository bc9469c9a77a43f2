"""Intermediate results, written to the cluster's shared storage to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from staylens.session import is_local
from staylens.sources import paths


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`; only a local session may go without."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="staylens-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    folder = f"{scratch_root(spark)}/staylens-{label}-{uuid.uuid4().hex}"
    paths.make_temporary_folder(spark, folder)
    return folder


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a scratch table and read it back, so that it is computed only once.

    This truncates the lineage and gives the planner the actual size when choosing a join strategy.
    """
    return _write_and_reload(df, create_scratch_folder(df.sparkSession, label))


@contextmanager
def scratch_table(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize `df` for actions inside the block and delete the scratch table on exit."""
    folder = create_scratch_folder(df.sparkSession, label)
    try:
        yield _write_and_reload(df, folder)
    finally:
        paths.remove_owned_folder(df.sparkSession, folder)


class IterationCheckpoint:
    """Rolling checkpoint for iterative algorithms. Each new version replaces the previous one."""

    def __init__(self, label: str):
        self._purpose = label
        self._folder: str | None = None

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df`. The DataFrame returned by the previous call can no longer be read."""
        spark = df.sparkSession
        previous_folder, self._folder = self._folder, create_scratch_folder(
            spark, self._purpose
        )
        materialized = _write_and_reload(df, self._folder)
        if previous_folder:
            paths.remove_owned_folder(spark, previous_folder)
        return materialized


def _write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    df.write.mode("append").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` inside the block and unpersist it on exit. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
