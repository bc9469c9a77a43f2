"""Tests for complex queries using small inputs and hand-computed expected results."""

import json
import math
from datetime import UTC, date, datetime, timedelta

import pytest

from staylens.registry import all_queries
from tests.awkward_tables import write_tables
from tests.comparison import assert_rows

# The width of a four-character geohash in degrees.
CELL_WIDTH_DEGREES = 360 / 1024


@pytest.fixture
def query(spark, tmp_path_factory):
    def run_query(name: str, tables: dict, **parameters):
        data_dir = write_tables(tmp_path_factory.mktemp("tables"), tables)
        return all_queries()[name](spark, data_dir, **parameters)

    return run_query


def event(day: int, name: str | None, key: bytes = b"5") -> dict:
    value = name and json.dumps({"id": 5, "name": name}).encode()
    metadata = {
        "msg_offset": day,
        "msg_partition": 0,
        "msg_time": datetime(2016, 1, day, tzinfo=UTC),
    }
    return metadata | {"msg_key": key, "msg_value": value}


def test_missing_temperatures_are_filled_from_neighbouring_cells(query):
    def get_cell_longitude(cell: int) -> float:
        return (cell + 0.5) * CELL_WIDTH_DEGREES

    hotels = [
        {"id": n, "latitude": 0.05, "longitude": get_cell_longitude(n)}
        for n in (0, 1, 2, 3, 7)
    ]
    weather = [
        {
            "lat": 0.05,
            "lng": get_cell_longitude(cell),
            "avg_tmpr_c": temp_c,
            "wthr_date": "2016-08-01",
        }
        for cell, temp_c in [(0, 8.0), (0, 12.0), (4, 20.0)]
    ]
    filled_df = query("weather_neighbour_fill", {"hotels": hotels, "weather": weather})
    expected = [
        ("s000", 10.0, 0),
        ("s002", 10.0, 1),
        ("s008", 15.0, 2),
        ("s00b", 20.0, 1),
    ]
    assert_rows(filled_df.drop("weather_date"), expected)


def test_versions_open_on_changes_and_close_on_tombstones(query):
    names = ["Inn", "Inn", "Lodge", None, None, "Lodge"]
    events = [
        *(event(day, name) for day, name in enumerate(names, 1)),
        event(7, None, b"+5"),
    ]
    history_df = query("hotel_version_history", {"hotel_topic": events})
    assert_rows(
        history_df.select("version_no", "name", "valid_from", "valid_to"),
        [
            (1, "Inn", datetime(2016, 1, 1), datetime(2016, 1, 3)),
            (2, "Lodge", datetime(2016, 1, 3), datetime(2016, 1, 4)),
            (3, "Lodge", datetime(2016, 1, 6), None),
        ],
    )


def test_seasonal_fit_recovers_annual_cycle_despite_semiannual_harmonic(query):
    # Over exactly four years the second harmonic is orthogonal to the fitted terms,
    # so it ends up entirely in the residual.
    def compute_temperature(day: int) -> float:
        angle = 2 * math.pi * day / 365.25
        return 10 + 5 * math.cos(angle) - 3 * math.sin(angle) + 2 * math.cos(2 * angle)

    readings = (
        (str(date(1970, 1, 1) + timedelta(day)), compute_temperature(day))
        for day in range(1461)
    )
    weather = [
        {"lat": 0.1, "lng": 0.1, "wthr_date": day, "avg_tmpr_c": temp_c}
        for day, temp_c in readings
    ]
    too_few_days = [row | {"lat": 20.0} for row in weather[:89]]
    fit_df = query("temperature_season_fit", {"weather": weather + too_few_days})
    assert_rows(fit_df, [("s000", 1461, 10.0, 5.0, -3.0, math.sqrt(2))])


def test_booking_pace_counts_nights_booked_before_each_horizon(query):
    # Booked 91, 90 and 7 days before June 1, and on June 1, for 1, 2, 3 and 4 nights.
    booking_dates = ["2017-03-02", "2017-03-03", "2017-05-25", "2017-06-01"]
    stay = {"hotel_id": 1, "srch_ci": "2017-06-10"}
    bookings = [
        stay | {"date_time": f"{day} 23:59:59", "srch_co": f"2017-06-{10 + nights}"}
        for nights, day in enumerate(booking_dates, 1)
    ]
    pace_df = query("booking_pace", {"bookings": bookings})
    expected_curve = [(90, 1, 0.1), (30, 3, 0.3), (7, 3, 0.3), (0, 6, 0.6)]
    assert_rows(
        pace_df, [(1, date(2017, 6, 1), 10, *point) for point in expected_curve]
    )


def test_retention_cohorts_group_guests_by_first_booking_month(query):
    days_by_guest = {
        1: ["01-31", "01-02", "02-01", "04-30"],
        2: ["01-15"],
        3: ["02-28", "04-01"],
    }
    bookings = [
        {"user_id": guest_id, "date_time": f"2017-{day} 00:30:00"}
        for guest_id, booking_days in (days_by_guest | {None: ["01-01"]}).items()
        for day in booking_days
    ]
    january = date(2017, 1, 1)
    february = date(2017, 2, 1)
    assert_rows(
        query("guest_retention_cohorts", {"bookings": bookings}),
        [(january, 0, 2, 1.0), (january, 1, 1, 0.5), (january, 3, 1, 0.5)]
        + [(february, 0, 1, 1.0), (february, 2, 1, 1.0)],
    )


def test_hotel_register_merges_batches_incrementally(query, tmp_path):
    for line in ("2,Inn,XA,Alba,Road,1,2", "3,Lodge,XA,Alba,Lane,1,2"):
        tables = {
            "hotels": [{"id": 1}],
            "hotel_lines": [{"line_id": 1, "raw_line": line}],
        }
        register_df = query("hotel_register_merge", tables, work_dir=str(tmp_path))
    assert_rows(
        register_df.select("id", "hotel_name"), [(1, None), (2, "Inn"), (3, "Lodge")]
    )
