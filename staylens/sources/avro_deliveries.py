"""Load Avro files with differing schemas using one reader schema, rejecting incompatible files."""

import json

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from staylens.scratch import materialize
from staylens.sources import paths
from staylens.sources.catalog import Database
from staylens.sources.files import Files, Schema, to_struct_type, empty_dataframe

REJECTED_FILE = "file string, field string, declared_type string, found_type string"

# Maps Spark primitive types to Avro type names.
_AVRO_TYPES = {
    "boolean": "boolean",
    "int": "int",
    "bigint": "long",
    "float": "float",
    "double": "double",
    "binary": "bytes",
    "string": "string",
}
_AVRO_TYPE_KEYWORDS = [
    *_AVRO_TYPES.values(),
    "array",
    "enum",
    "fixed",
    "logicalType",
    "map",
    "record",
]


def write_schema_file(
    spark: SparkSession, path: str, name: str, schema: Schema
) -> None:
    """Write an `.avsc` file for a flat schema, with every field nullable and null by default."""
    fields = [
        {
            "name": field.name,
            "type": ["null", _AVRO_TYPES[field.dataType.simpleString()]],
            "default": None,
        }
        for field in to_struct_type(schema)
    ]
    paths.write_text(
        spark, path, json.dumps({"type": "record", "name": name, "fields": fields})
    )


def load_deliveries(
    database: Database, name: str, pattern: str, schema_file: str
) -> DataFrame:
    """Load the Avro files matching `pattern` into table `name`, leaving the source files in place.

    The schema file declares primitive fields, which are matched by name or alias. Missing fields
    take their default and undeclared fields are ignored. The `delivery` column holds the name of
    each source file's parent folder. A file is rejected if it has a type mismatch on a declared
    field, lacks a field that has no default, or is not Avro. Rejected files are recorded in the
    table `<name>_rejected` with the `REJECTED_FILE` schema.
    """
    spark = database.spark
    files = Files(pattern, "avro", schema_file)
    declared_fields = _explode_schema_fields(
        spark.read.text(schema_file, wholetext=True).toDF("schema")
    ).collect()
    headers_df = materialize(_read_header_schemas(spark, pattern), "file-schemas")
    rejected_df = database.store(
        f"{name}_rejected", _find_schema_conflicts(headers_df, declared_fields)
    )

    # Collecting is safe here: Spark keeps the list of input files on the driver anyway.
    accepted_paths = [
        row.file
        for row in headers_df.join(rejected_df, "file", "anti").select("file").collect()
    ]
    spark_types = {
        avro_type: spark_type for spark_type, avro_type in _AVRO_TYPES.items()
    }
    schema = ", ".join(
        f"{row.field} {spark_types[row.type]}" for row in declared_fields
    )
    if accepted_paths:
        options = files.read_options(nested=True)
        df = spark.read.load(
            accepted_paths, format=files.provider, schema=schema, **options
        )
        folder_and_file = F.substring_index("_metadata.file_path", "/", -2)
        delivery = _decode_url(F.substring_index(folder_and_file, "/", 1))
    else:
        df = empty_dataframe(spark, schema)
        delivery = F.lit("")
    return database.store(name, df.select(delivery.alias("delivery"), "*"))


def _decode_url(url: Column) -> Column:
    return F.url_decode(F.replace(url, F.lit("+"), F.lit("%2B")))


def _file_path() -> Column:
    return _decode_url(F.col("_metadata.file_path"))


def _read_header_schemas(spark: SparkSession, pattern: str) -> DataFrame:
    """Return each `file` with the writer `schema` from its header, or null if it has none.

    An Avro header has no zero byte before its end, so the files can be read as zero-delimited text.
    This yields several lines per record; all but the headers are filtered out during the scan.
    """
    files_df = spark.read.load(pattern, format="binaryFile", recursiveFileLookup=True)
    lines_df = spark.read.text(pattern, lineSep="\0", recursiveFileLookup=True)
    is_header = (F.col("_metadata.file_block_start") == 0) & F.col("value").startswith(
        "Obj\x01"
    )
    schema = F.regexp_extract("value", r'(?s)avro\.schema.{1,5}?(\{\s*".*)', 1)
    headers_df = (
        lines_df.filter(is_header)
        .select(_file_path().alias("file"), schema.alias("schema"))
        .groupBy("file")
        .agg(F.first("schema").alias("schema"))
    )
    return (
        files_df.select(_file_path().alias("file"))
        .distinct()
        .join(headers_df, "file", "left")
    )


def _explode_schema_fields(schemas_df: DataFrame) -> DataFrame:
    """Explode each `schema` into one row per `field`, with `names`, `type` and `has_default`."""
    entry = F.col("entry")
    entries = F.from_json("schema", "fields array<map<string, string>>")["fields"]
    aliases = F.coalesce(F.from_json(entry["aliases"], "array<string>"), F.array())
    type_keywords = F.regexp_extract_all(
        entry["type"], F.lit(rf"\b({'|'.join(_AVRO_TYPE_KEYWORDS)})\b")
    )
    return schemas_df.withColumn("entry", F.explode(entries)).withColumns(
        {
            "field": entry["name"],
            "names": F.array_append(aliases, entry["name"]),
            "type": F.array_join(F.sort_array(F.array_distinct(type_keywords)), " "),
            "has_default": F.map_contains_key(entry, "default"),
        }
    )


def _find_schema_conflicts(
    headers_df: DataFrame, declared_fields: list[Row]
) -> DataFrame:
    """Return `REJECTED_FILE` rows for type mismatches, missing required fields and non-Avro files."""

    def check_field(expected: Row) -> Column:
        found_type = F.coalesce(*(F.col("types")[name] for name in expected.names))
        return F.struct(
            F.lit(expected.field).alias("field"),
            F.lit(expected.type).alias("declared_type"),
            found_type.alias("found_type"),
            F.coalesce(found_type == expected.type, F.lit(expected.has_default)).alias(
                "fits"
            ),
        )

    field_types = F.map_from_entries(F.collect_list(F.struct("field", "type")))
    return (
        _explode_schema_fields(headers_df)
        .groupBy("file")
        .agg(field_types.alias("types"))
        .select("file", F.inline(F.array(*map(check_field, declared_fields))))
        .filter(~F.col("fits"))
        .drop("fits")
        .unionByName(
            headers_df.filter(F.isnull("schema")).select("file"),
            allowMissingColumns=True,
        )
    )
