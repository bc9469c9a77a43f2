"""Tests for loading Avro bookings. All deliveries, including the corrupt file, are synthetic."""

import json
from pathlib import Path

from staylens import schemas
from staylens.bookings.queries import load_bookings
from staylens.cli import main
from staylens.sources.avro_deliveries import (
    _read_header_schemas,
    load_deliveries,
    write_schema_file,
)
from staylens.sources.catalog import Database
from staylens.sources.files import Files
from tests.comparison import (
    assert_matches_sql,
    assert_rows,
    list_data_files,
    collect_rows,
)


def test_reports_incompatible_files_and_loads_compatible_ones(spark, table, tmp_path):
    landing_dir = Files(f"{tmp_path}/in box+", "avro")
    for name, schema, row in [
        ("old", "number bigint", (1,)),
        ("new", "extra int, name string, id bigint", (0, "", 2)),
        ("text", "id string, name string", ("3", "x")),
        ("narrow", "id int", (4,)),
        ("nameless", "name string", ("y",)),
    ]:
        (landing_dir / name).overwrite(table(schema, [row]).coalesce(1))
    Path(landing_dir.path, "new", "broken.avro").write_text("not Avro")
    fields = [
        {"name": "id", "aliases": ["number"], "type": ["long", "null"]},
        {"name": "name", "type": ["null", "string"], "default": None},
    ]
    reader_schema = {"type": "record", "name": "topLevelRecord", "fields": fields}
    (tmp_path / "row.avsc").write_text(json.dumps(reader_schema, indent=2))
    database = Database.temporary(spark)
    source_files = list_data_files(landing_dir)

    loaded = load_deliveries(
        database, "rows", f"{landing_dir.path}/*/*.avro", f"{tmp_path}/row.avsc"
    )

    assert_rows(loaded, [("old", 1, None), ("new", 2, "")])
    rejected = collect_rows(database.table("rows_rejected"))
    assert {(Path(file).parent.name, *conflict) for file, *conflict in rejected} == {
        ("text", "id", "long", "string"),
        ("narrow", "id", "long", "int"),
        ("nameless", "id", "long", None),
        ("new", None, None, None),
    }
    assert list_data_files(landing_dir) == source_files


def test_loads_all_booking_fields_from_avro_glob(spark, awkward, awkward_dir, tmp_path):
    Files(f"{tmp_path}/2017/01", "avro").overwrite(awkward.read("bookings"))
    bookings = load_bookings(spark, str(tmp_path), "avro", "*/*/*.avro")
    assert_matches_sql(bookings, "load_bookings", awkward_dir)

    write_schema_file(spark, f"{tmp_path}/booking.avsc", "booking", schemas.BOOKING)
    options = (
        f"--bookings {tmp_path}/*/*/*.avro --bookings-schema {tmp_path}/booking.avsc"
    )
    main(
        f"load-avro {options} --location {tmp_path}/db --database delivered".split(),
        spark,
    )
    loaded = spark.table("delivered.delivered_booking").drop("delivery")
    assert_matches_sql(loaded, "load_bookings", awkward_dir)


def test_filters_out_records_before_grouping_headers_by_file(spark, tmp_path, capsys):
    Files(f"{tmp_path}/zeros", "avro").overwrite(
        spark.range(0, 1000, 1, 2).selectExpr("0 AS id")
    )
    headers = _read_header_schemas(spark, f"{tmp_path}/*/*.avro")
    headers.explain()
    plan_lines = capsys.readouterr().out.splitlines()
    (scan_index,) = (
        index for index, line in enumerate(plan_lines) if "FileScan text" in line
    )
    aggregate_index = max(
        index
        for index, line in enumerate(plan_lines[:scan_index])
        if "Aggregate" in line
    )
    assert any(
        "Filter" in line and "StartsWith" in line
        for line in plan_lines[aggregate_index:scan_index]
    )
    assert headers.dropna().count() == 2
