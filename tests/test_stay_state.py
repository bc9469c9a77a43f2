"""Test the chained stay-state job, which applies updates at a cost proportional to its input."""

import json
from datetime import UTC, datetime

import pytest

from staylens import schemas
from staylens.equivalent_sql import sql_for
from staylens.sources.batch_folder import BatchFolder
from staylens.sources.files import Files
from staylens.stays.queries import initial_state_avro_window_stream
from tests.comparison import assert_rows, connect, list_data_files, run_reference_sql


def make_message(offset: int, **fields) -> dict:
    sent_at = datetime(2016, 1, 1, tzinfo=UTC)
    payload = json.dumps(fields).encode()
    return {
        "msg_offset": offset,
        "msg_partition": 0,
        "msg_time": sent_at,
        "msg_value": payload,
    }


def make_reading(offset: int, geohash: str, temperature) -> dict:
    return make_message(
        offset, geoHash=geohash, weather_date="2016-08-01", temperature=temperature
    )


def night(hotel_id: int, year: int) -> dict:
    return {
        "hotel_id": hotel_id,
        "srch_ci": f"{year}-08-01",
        "srch_co": f"{year}-08-02",
    }


@pytest.fixture
def deliver(spark, table, tmp_path):
    """Provide a helper that appends a batch of rows to an input folder and returns the folder."""

    def append_batch(name: str, *rows: dict) -> Files:
        schema = schemas.BOOKING if name == "bookings" else schemas.MESSAGE
        source = BatchFolder(spark, Files(f"{tmp_path}/{name}"), schema)
        source.write(table(schema, rows), source.next_id())
        return source.files

    return append_batch


def test_windowed_avro_state_stream_resumes_from_checkpoint(
    spark, awkward_dir, tmp_path
):
    initial_state_avro_window_stream(spark, awkward_dir, work_dir=str(tmp_path))
    for commit in tmp_path.glob("checkpoints/initial_state/commits/*2*"):
        commit.unlink()
    result = initial_state_avro_window_stream(
        spark, awkward_dir, work_dir=str(tmp_path)
    )

    expected = run_reference_sql(awkward_dir, sql_for("initial_stay_state_stream"))
    assert_rows(result.select(result.columns[:7]), [row[:7] for row in expected])
    max_windows = (
        "(unix_seconds(last_window_start) - unix_seconds(first_window_start)) / 600 + 1"
    )
    assert result.filter(f"window_count NOT BETWEEN 1 AND {max_windows}").isEmpty()
    snapshots = list_data_files(Files(f"{tmp_path}/output/initial_state", "avro"))
    assert {file.parent.name for file in snapshots} == {
        f"batch_id={n}" for n in range(3)
    }
