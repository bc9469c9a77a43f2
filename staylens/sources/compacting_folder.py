"""A partitioned streaming sink whose small files can be compacted between batches.

Within each partition, a segment folder `batches=<first>-<last>-<revision>` holds the rows for a
range of batches. Segments are staged and then moved into place. A segment is superseded when a
later revision covers its range, so each row always belongs to exactly one active segment.
"""

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.scratch import materialize
from staylens.session import get_shuffle_partitions
from staylens.sources import paths
from staylens.sources.files import Files, Schema, to_struct_type, empty_dataframe


class _Segment(NamedTuple):
    revision: int
    first: int
    last: int

    @property
    def name(self) -> str:
        return f"batches={self.first}-{self.last}-{self.revision}"


class CompactingFolder:
    """Parquet files in `column=value` partition folders. Supports one writer at a time.

    Requires a file system with atomic folder renames, such as HDFS or a mounted disk.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partitioned_by: Sequence[str],
    ):
        self.spark = spark
        self.path = path
        self.schema = to_struct_type(schema)
        self.partitioned_by = list(partitioned_by)
        self._made: set[str] = set()

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch, skipping partitions that already have it. Compatible with `foreachBatch`."""
        staging_path = self._new_staging()
        Files(staging_path).overwrite(df, self.partitioned_by)
        for partition in self._partitions(staging_path):
            if all(segment.last < batch_id for segment in self._parts(partition)):
                self._reveal(staging_path, partition, _Segment(0, batch_id, batch_id))
        paths.remove_owned_folder(self.spark, staging_path)

    def read(self) -> DataFrame:
        """Read the active segments, so that each row is returned exactly once."""
        return self._current_rows().select(self.schema.names)

    def files(self) -> DataFrame:
        """Return each active data file's partition values, path (`file`) and row count (`rows`)."""
        per_file = self._current_rows().groupBy(*self.partitioned_by, "file")
        return per_file.agg(F.count("*").alias("rows"))

    def compact(self, rows_per_file: int) -> None:
        """Compact each partition into the fewest files of at most `rows_per_file` rows.

        Partitions that are already compact are skipped. Each output file is written by one task,
        regardless of partition size. Superseded files are deleted if this instance wrote them.
        Those from earlier runs are left to the storage retention policy; `superseded` lists them.
        """
        window = Window.partitionBy(self.partitioned_by)
        min_files = F.ceil(F.sum("rows").over(window) / rows_per_file)
        is_compact = (F.count("*").over(window) == min_files) & (
            F.max("rows").over(window) <= rows_per_file
        )
        rows_before = F.sum("rows").over(window.orderBy("file")) - F.col("rows")
        file_stats_df = self.files().withColumns(
            {"is_compact": is_compact, "rows_before": rows_before}
        )
        files_to_compact_df = file_stats_df.filter(~F.col("is_compact")).select(
            "file", "rows_before"
        )

        staging_path = self._new_staging()
        repartition_cols = [*self.partitioned_by, "file_no"]
        file_no = F.floor((F.col("rows_before") + F.col("row_index")) / rows_per_file)
        (
            self._current_rows()
            .join(materialize(files_to_compact_df, "scattered-files"), "file")
            .select(*self.schema.names, file_no.alias("file_no"))
            .repartition(get_shuffle_partitions(self.spark), *repartition_cols)
            .drop("file_no")
            .write.option("maxRecordsPerFile", rows_per_file)
            .parquet(staging_path, partitionBy=self.partitioned_by)
        )
        for partition in self._partitions(staging_path):
            revisions, first_ids, last_ids = zip(*self._parts(partition))
            self._reveal(
                staging_path,
                partition,
                _Segment(max(revisions) + 1, min(first_ids), max(last_ids)),
            )
        for folder in [staging_path, *self._made.intersection(self.superseded())]:
            paths.remove_owned_folder(self.spark, folder)

    def superseded(self) -> list[str]:
        """Return the paths of segments superseded by compaction."""
        return self._subfolders(current=False)

    def _current_rows(self) -> DataFrame:
        """Read the active segments, with each row's source `file` and `row_index` in that file."""
        if not (folders := self._subfolders(current=True)):
            return empty_dataframe(self.spark, self.schema).selectExpr(
                "*", "'' AS file", "0 AS row_index"
            )
        df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )
        return df.select(
            "*", F.col("_metadata.file_path").alias("file"), "_metadata.row_index"
        )

    def _subfolders(self, current: bool) -> list[str]:
        folders = []
        for partition in self._partitions(self.path):
            segments = self._parts(partition)
            compacted = max(
                (segment for segment in segments if segment.revision), default=None
            )
            for segment in segments:
                if current == (
                    compacted is None
                    or segment == compacted
                    or segment.first > compacted.last
                ):
                    folders.append(f"{self.path}/{partition}/{segment.name}")
        return folders

    def _partitions(self, root: str) -> list[str]:
        folders = [root]
        for column in self.partitioned_by:
            folders = [
                f"{parent}/{name}"
                for parent in folders
                for name in paths.list_entry_names(self.spark, parent)
                if name.startswith(f"{column}=")
            ]
        return [folder.removeprefix(f"{root}/") for folder in folders]

    def _parts(self, partition: str) -> list[_Segment]:
        names = paths.list_entry_names(self.spark, f"{self.path}/{partition}")
        matches = filter(
            None, (re.fullmatch(r"batches=(\d+)-(\d+)-(\d+)", name) for name in names)
        )
        return [_Segment(*map(int, match.group(3, 1, 2))) for match in matches]

    def _new_staging(self) -> str:
        return f"{self.path}/_staged-{uuid.uuid4().hex}"

    def _reveal(self, staging_path: str, partition: str, segment: _Segment) -> None:
        target = f"{self.path}/{partition}/{segment.name}"
        paths.make_folder(self.spark, f"{self.path}/{partition}")
        paths.move(self.spark, f"{staging_path}/{partition}", target)
        self._made.add(target)
