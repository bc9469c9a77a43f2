"""Register files as external tables in the session catalog."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from staylens.scratch import create_scratch_folder
from staylens.sources.files import Files
from staylens.sources.schema_check import check_schema


class Database:
    """A database of external tables. Redefining a table never modifies its underlying files."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark = spark
        self.name = name
        self.folder = Files(location)
        spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
            {"name": name, "location": location},
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Database":
        """Create a uniquely named database on scratch storage."""
        return cls(
            spark,
            f"staylens_{uuid.uuid4().hex[:12]}",
            create_scratch_folder(spark, "database"),
        )

    def table(self, name: str) -> DataFrame:
        """Read a table from this database."""
        return self.spark.table(f"{self.name}.{name}")

    def expose(self, name: str, files: Files, schema: str) -> DataFrame:
        """Validate source files against a DDL schema, then register them in place as a table."""
        check_schema(self.spark, files, schema)
        return self.define(name, files, schema)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` under the database location, overwriting existing data, and register it."""
        (self.folder / name).overwrite(df)
        return self.define(name, self.folder / name, df.schema.toNullable().toDDL())

    def define(
        self, name: str, files: Files, schema: str, partitioned_by: Sequence[str] = ()
    ) -> DataFrame:
        """Create or replace the external table `name` over the files."""
        table_args = {"table": f"{self.name}.{name}"}
        self._forget(table_args["table"])
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
        )
        options = files.read_options(nested=not partitioned_by)
        self.spark.sql(
            f"CREATE TABLE IDENTIFIER(:table) ({schema}) USING {files.provider} {partition_clause} "
            f"OPTIONS ({', '.join(f'{option} :{option}' for option in options)}) LOCATION :path",
            {**table_args, **options, "path": files.path},
        )
        if partitioned_by:
            self.spark.catalog.recoverPartitions(table_args["table"])
        return self.table(name)

    def _forget(self, table: str) -> None:
        if not self.spark.catalog.tableExists(table):
            return
        if self.spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(
                f"{table} exists and is not external; dropping it would lose its data"
            )
        self.spark.sql("DROP TABLE IDENTIFIER(:table)", {"table": table})
