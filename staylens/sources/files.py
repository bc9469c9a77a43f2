"""Parquet, Avro and ORC datasets, read in batch or streaming mode with a declared schema."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staylens.session import preferred_settings, get_shuffle_partitions
from staylens.sources import paths

Schema = StructType | str

# Spark ships the Avro source, but registers its short name only in an optional package.
PROVIDERS = {
    "parquet": "parquet",
    "orc": "orc",
    "avro": "org.apache.spark.sql.avro.AvroFileFormat",
}

# Opening files costs more than running a few small tasks, so avoid coalescing small partitions.
# Concurrent writers let a task with few partitions keep one file open for each instead of sorting.
_PARTITIONED_WRITE_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}

# With fewer shuffle partitions than this, large output partitions often hash to the same one.
_MIN_BUCKETS = 256

# `paths.is_write_complete` relies on the `_SUCCESS` marker, which some clusters disable.
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_PART = "part"


@dataclass(frozen=True)
class Files:
    """A file, folder or glob pattern, together with its file format.

    `avro_schema` is the path of an `.avsc` reader schema, whose defaults and aliases resolve fields
    that are missing or named differently in older Avro files.
    `files_per_batch` limits micro-batch size so that streams process a large backlog incrementally.
    """

    path: str
    file_format: str = "parquet"
    avro_schema: str | None = None
    files_per_batch: int | None = None

    def __post_init__(self) -> None:
        if self.file_format not in PROVIDERS:
            raise ValueError(
                f"unknown format {self.file_format!r}; use one of {list(PROVIDERS)}"
            )

    @property
    def provider(self) -> str:
        """The Spark data source name for the file format."""
        return PROVIDERS[self.file_format]

    def __truediv__(self, name: str) -> "Files":
        return replace(self, path=f"{self.path}/{name}")

    def part(self, name: str) -> "Files":
        """Return the location of a table that `write_split` writes to this folder."""
        return self / f"{_PART}={name}"

    def read_options(self, nested: bool) -> dict[str, str]:
        """Return the reader options required for these files."""
        avro_options = {"avroSchemaUrl": self.avro_schema} if self.avro_schema else {}
        return {"recursiveFileLookup": str(nested), **avro_options}

    def read(
        self, spark: SparkSession, schema: Schema | None = None, *, nested: bool = False
    ) -> DataFrame:
        """Read the files as a batch, inferring the schema if none is given.

        With `nested`, subfolders are read recursively without partition discovery; otherwise
        `column=value` subfolders are treated as partitions.
        """
        reader = spark.read.format(self.provider).options(**self.read_options(nested))
        # Cap listing parallelism; by default Spark runs one task per partition folder.
        listing_tasks = str(2 * spark.sparkContext.defaultParallelism)
        listing_conf = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_tasks
        }
        with preferred_settings(spark, listing_conf):
            return reader.load(self.path, schema=schema)

    def stream(
        self, spark: SparkSession, schema: Schema, *, nested: bool = False
    ) -> DataFrame:
        """Read the files as a stream that processes each file once."""
        reader = spark.readStream.format(self.provider).options(
            **self.read_options(nested)
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.load(streamable_path(spark, self.path), schema=schema)

    def overwrite(
        self,
        df: DataFrame,
        partitioned_by: Sequence[str] = (),
        *,
        keep_others: bool = False,
    ) -> None:
        """Overwrite the folder, or only the partitions present in `df` if `keep_others` is set."""
        writer = (
            df.write.format(self.provider)
            .mode("overwrite")
            .options(**_SUCCESS_MARKER_OPTIONS)
        )
        if partitioned_by:
            mode = "dynamic" if keep_others else "static"
            writer = writer.partitionBy(*partitioned_by).option(
                "partitionOverwriteMode", mode
            )
        with preferred_settings(
            df.sparkSession, _PARTITIONED_WRITE_CONF if partitioned_by else {}
        ):
            writer.save(self.path)

    def write(self, df: DataFrame) -> DataFrame:
        """Overwrite the folder with `df` and return the data read back from it."""
        self.overwrite(df)
        return self.read(df.sparkSession, df.schema)

    def write_partitioned(
        self, df: DataFrame, columns: Sequence[str], *, keep_others: bool = False
    ) -> None:
        """Like `overwrite`, but partition by `columns` and rebalance for well-sized files."""
        self.overwrite(
            repartition_for_write(df, columns), columns, keep_others=keep_others
        )

    def write_split(
        self, df: DataFrame, part: Column, names: Sequence[str]
    ) -> list[DataFrame]:
        """Overwrite the folder with one table per name, in a single pass and without a shuffle.

        `part` gives the name of each row's target table. Returns the tables read back from storage.
        """
        spark = df.sparkSession
        self.overwrite(df.withColumn(_PART, part), [_PART])
        for name in names:
            paths.make_folder(spark, self.part(name).path)
        return [self.part(name).read(spark, df.schema) for name in names]


def repartition_for_write(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rebalance so that small partitions get one file each and large ones span multiple tasks."""
    return df.hint(
        "rebalance",
        max(get_shuffle_partitions(df.sparkSession), _MIN_BUCKETS),
        *columns,
    )


def streamable_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since file streams accept only folders and globs."""
    if paths.file_size(spark, path) is None:
        return path
    folder, slash, name = path.rpartition("/")
    return f"{folder}{slash}{{{name}}}"


def to_struct_type(schema: Schema) -> StructType:
    """Return the schema as a `StructType`, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer knows is empty."""
    null_cols = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in to_struct_type(schema)
    ]
    return spark.range(0).select(*null_cols).limit(0)
