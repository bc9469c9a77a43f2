"""A folder of numbered batches with exactly-once writes."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from staylens.sources import paths
from staylens.sources.files import Files, Schema, to_struct_type, empty_dataframe

log = logging.getLogger(__name__)

BATCH_ID_COL = "batch_id"


class BatchFolder:
    """Batches stored as `batch_id=N` subfolders.

    The writer decides whether a batch is a full snapshot (use `latest`) or an increment (use
    `read`). Each batch is written to a hidden staging folder and moved into place once complete, so
    even a streaming reader never sees files that a replay would rewrite. Each task writes its own
    file, unless `max_files` is set to limit the file count for small results.
    """

    def __init__(
        self,
        spark: SparkSession,
        files: Files,
        schema: Schema,
        max_files: int | None = None,
        partitioned_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.files = files
        self.schema = schema
        self.max_files = max_files
        self.partitioned_by = partitioned_by
        self._sizes: dict[int, int] = {}

    def location(self, batch_id: int) -> Files:
        """Return the storage location of a batch."""
        return self.files / f"{BATCH_ID_COL}={batch_id}"

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return paths.is_write_complete(self.spark, self.location(batch_id).path)

    def size(self, batch_id: int) -> int:
        """Return a committed batch's size in bytes. Batches are immutable, so it is cached."""
        if batch_id not in self._sizes:
            self._sizes[batch_id] = paths.folder_size(
                self.spark, self.location(batch_id).path
            )
        return self._sizes[batch_id]

    def batch_ids(self, up_to: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order, optionally through `up_to`."""
        all_ids = paths.list_entry_numbers(
            self.spark, self.files.path, f"{BATCH_ID_COL}="
        )
        batch_ids = [
            batch_id for batch_id in all_ids if up_to is None or batch_id <= up_to
        ]
        # Batches are written in order, so only the latest ones can be incomplete.
        while batch_ids and not self.has(batch_ids[-1]):
            batch_ids.pop()
        return batch_ids

    def latest_id(self) -> int | None:
        """Return the latest batch ID, or None if there are no batches."""
        return max(self.batch_ids(), default=None)

    def next_id(self) -> int:
        """Return the ID to use for the next batch."""
        return max(self.batch_ids(), default=-1) + 1

    def write(self, df: DataFrame, batch_id: int, *, arranged: bool = False) -> None:
        """Write a batch unless it is already committed. Compatible with `foreachBatch`.

        Set `arranged` to skip the shuffle when `df` is already repartitioned for the write.
        """
        staging = self.files / f"_staged-{batch_id}"
        if self.has(batch_id) or paths.is_write_complete(self.spark, staging.path):
            log.info("batch %d is in %s already", batch_id, self.files.path)
            # A stream commits its state only when the batch is evaluated, even on a replay.
            df.write.save(format="noop", mode="overwrite")
        elif arranged:
            staging.overwrite(df, self.partitioned_by)
        elif self.partitioned_by:
            staging.write_partitioned(df, self.partitioned_by)
        else:
            staging.overwrite(df.repartition(self.max_files) if self.max_files else df)
        if not self.has(batch_id):
            paths.move_output(self.spark, staging.path, self.location(batch_id).path)
            log.info("stored batch %d in %s", batch_id, self.files.path)

    def batch(self, batch_id: int) -> DataFrame:
        """Read a single batch."""
        return self.location(batch_id).read(self.spark, self.schema)

    def latest(self, up_to: int | None = None) -> DataFrame:
        """Read the latest batch, or the latest one with an ID of at most `up_to`."""
        batch_ids = self.batch_ids(up_to)
        return (
            self.batch(batch_ids[-1])
            if batch_ids
            else empty_dataframe(self.spark, self.schema)
        )

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), with a `batch_id` column."""
        selected_ids = self.batch_ids() if batch_ids is None else batch_ids
        schema = StructType(
            [*to_struct_type(self.schema), StructField(BATCH_ID_COL, IntegerType())]
        )
        if not selected_ids:
            return empty_dataframe(self.spark, schema)
        return self.spark.read.load(
            [self.location(batch_id).path for batch_id in selected_ids],
            format=self.files.provider,
            schema=schema,
            basePath=self.files.path,
        )

    def stream(self) -> DataFrame:
        """Stream all existing and future batches, with a `batch_id` column."""
        paths.make_folder(self.spark, self.files.path)
        batch_id = F.regexp_extract(
            "_metadata.file_path", rf".*/{BATCH_ID_COL}=(-?\d+)/", 1
        )
        df = self.files.stream(self.spark, self.schema, nested=True)
        return df.withColumn(BATCH_ID_COL, batch_id.cast("int"))
