"""Validate input files against their declared schema before they are read."""

import re
from dataclasses import replace
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from staylens.session import required_settings
from staylens.sources.files import Files

_READ_ERRORS = (PySparkException, Py4JJavaError)

# For these formats the executors merge the schemas of all files; for others Spark samples one file.
_MERGEABLE_FORMATS = ("parquet", "orc")


class SchemaConflictError(ValueError):
    """Raised when a field's type in a file differs from its declared type."""


def check_schema(spark: SparkSession, files: Files, schema: str) -> None:
    """Raise `SchemaConflictError`, naming the field, if any file conflicts with the DDL `schema`.

    Fields are matched by name. Missing fields read as null and extra fields are ignored. File
    footers are usually sufficient; otherwise, fall back to reading the first rows of every file.
    """
    inferred_schema = _infer_schema(spark, files)
    if inferred_schema is not None:
        _raise_for_conflicts(files, inferred_schema, schema)
    if inferred_schema is None or files.file_format not in _MERGEABLE_FORMATS:
        _validate_first_rows(spark, files, schema)


def _infer_schema(spark: SparkSession, files: Files) -> StructType | None:
    """Return the inferred schema, or None if there are no files or their schemas conflict."""
    options = {"mergeSchema": "true", **files.read_options(nested=True)}
    try:
        return spark.read.load(files.path, format=files.provider, **options).schema
    except _READ_ERRORS:
        return None


def _validate_first_rows(spark: SparkSession, files: Files, schema: str) -> None:
    split_size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    first_rows = files.read(spark, schema, nested=True).limit(1)
    try:
        # This open cost forces one file per task; the limit would skip a task's remaining files.
        with required_settings(spark, {"spark.sql.files.openCostInBytes": split_size}):
            first_rows.write.save(format="noop", mode="overwrite")
    except _READ_ERRORS as error:
        if path_match := re.search(r"while reading file (\S+?)\.?\s", str(error)):
            failed_file = replace(
                files, path=unquote(path_match.group(1)), avro_schema=None
            )
            _raise_for_conflicts(failed_file, failed_file.read(spark).schema, schema)
        raise


def _raise_for_conflicts(
    files: Files, inferred_schema: StructType, schema: str
) -> None:
    actual_types = {field.name.lower(): field.dataType for field in inferred_schema}
    conflicts = [
        f"{field.name} is {actual.simpleString()}, not {field.dataType.simpleString()}"
        for field in StructType.fromDDL(schema)
        if (actual := actual_types.get(field.name.lower(), field.dataType))
        != field.dataType
    ]
    if conflicts:
        raise SchemaConflictError(f"in {files.path}, {'; '.join(conflicts)}")
