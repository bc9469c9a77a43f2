"""Strict parsing of CSV lines and JSON objects.

Spark's parsers tolerate malformed input: they accept unclosed quotes and ignore anything after
the first JSON value. These helpers return null instead, so malformed records can be quarantined.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Input CSV dialect: comma separator, double quotes, and backslash escapes inside quoted fields.
CSV_DIALECT = {"sep": ",", "quote": '"', "escape": "\\"}

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_CSV_FIELD = r'(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|(?!")[^,]*+)'

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "end_of_json_text"


def parse_csv_record(line: Column, names: Sequence[str]) -> Column:
    """Parse a CSV line into a struct of strings.

    Return null unless the line has exactly one well-formed field per name.
    """
    is_valid = line.rlike(rf"(?s)\A{_CSV_FIELD}(?:,{_CSV_FIELD}){{{len(names) - 1}}}\z")
    schema = ", ".join(f"{name} string" for name in names)
    return F.when(is_valid, F.from_csv(line, schema, CSV_DIALECT))


def parse_json_with_sentinel(value: Column, fields: str) -> Column:
    """Parse JSON bytes and a trailing sentinel into an array of structs with `fields` (DDL).

    The parser reaches the sentinel only if the entire input is well-formed. Pass the result to
    `extract_json_record`.
    """
    text = F.try_validate_utf8(value.cast("string"))
    json_array = F.concat(F.lit("["), text, F.lit(f',{{"{_END_SENTINEL}":true}}]'))
    return F.from_json(
        json_array,
        f"array<struct<{fields}, {_END_SENTINEL} boolean>>",
        _STRICT_JSON_OPTIONS,
    )


def extract_json_record(parsed: Column) -> Column:
    """Extract the record struct from the output of `parse_json_with_sentinel`.

    Return null unless the original bytes were a single UTF-8 JSON object.
    """
    return F.when(
        (F.size(parsed) == 2) & F.get(parsed, 1)[_END_SENTINEL], F.get(parsed, 0)
    )


def extract_json_integer(field: Column) -> Column:
    """Return the value of a variant field if it is an unquoted 64-bit integer, otherwise null."""
    return F.when(F.schema_of_variant(field) == "BIGINT", field.try_cast("bigint"))
