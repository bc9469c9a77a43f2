"""Edge-case tests for column expressions. All malformed inputs are synthetic."""

import math
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from staylens.functions import dates, geo, numbers, records, stays
from tests.awkward_tables import INVALID_DATES, INVALID_TIMESTAMPS
from tests.comparison import collect_rows, collect_values


@pytest.fixture
def check(table):
    """Return a helper asserting that an expression over column `value` maps each key of `cases` to its value."""

    def assert_cases(expression, cases: dict, data_type: str = "string"):
        inputs = table(f"value {data_type}", [(value,) for value in cases])
        assert dict(zip(cases, collect_values(inputs.select(expression)))) == cases

    return assert_cases


def test_date_parsing_accepts_only_valid_iso_dates(check):
    valid = {"2016-02-29": date(2016, 2, 29), "0001-01-01": date(1, 1, 1)}
    invalid = [
        *INVALID_DATES,
        "2017-02-29",
        "27.10.2016",
        "2016",
        "2016-10-01T00",
        "２０１６-10-01",
    ]
    check(dates.real_date("value"), valid | dict.fromkeys(invalid))


def test_parses_timestamps_as_utc_even_in_session_timezone_dst_gap(check):
    valid = {"2017-03-12 02:30:00": datetime(2017, 3, 12, 2, 30)}
    check(
        dates.parse_timestamp("value"),
        valid | dict.fromkeys([*INVALID_TIMESTAMPS, "2016-12-31 23:59:60"]),
    )


def test_utc_date_rounds_down_before_and_after_epoch(check):
    cases = {
        "2017-01-01 00:00:00": date(2017, 1, 1),
        "1969-12-31 23:59:59": date(1969, 12, 31),
    }
    check(dates.utc_date(dates.parse_timestamp("value")), cases)


def test_parse_double_accepts_only_finite_decimal_numbers(check):
    valid = {"1": 1.0, "-.5": -0.5, "+2.": 2.0, "1E-2": 0.01}
    invalid = [
        None,
        "",
        ".",
        "NaN",
        "Infinity",
        "1e999",
        "3,5",
        "2d",
        "0x1",
        " 1",
        "1e",
    ]
    check(numbers.parse_double(F.col("value")), valid | dict.fromkeys(invalid))


def test_parse_long_accepts_only_64_bit_integers(check):
    valid = {"007": 7, "-3": -3, str(2**63 - 1): 2**63 - 1}
    check(
        numbers.parse_long(F.col("value")),
        valid | dict.fromkeys([str(2**63), "1.0", "1 "]),
    )


def test_csv_parsing_requires_expected_number_of_well_formed_fields(check):
    long_text = "x" * 200_000
    valid = {
        "a,b": {"first": "a", "second": "b"},
        '"a,\\"b\\"", c ': {"first": 'a,"b"', "second": " c "},
        '"a\\\\",b\\c': {"first": "a\\", "second": "b\\c"},
        f'"{long_text}",': {"first": long_text, "second": None},
    }
    invalid = [None, "", "a", "a,b,c", 'a,"b', '"a"b,c', 'a,"b\\"']
    check(
        records.parse_csv_record(F.col("value"), ["first", "second"]),
        valid | dict.fromkeys(invalid),
    )


def test_json_must_be_exactly_one_object(check):
    valid = [b"{}", b' {"a" : "x"}\n', b'{"other":[1,{"a":2}]}']
    truncated_or_trailing = [
        b'{"a":"x"',
        b'{"a":"x"}}',
        b'{"a":"x"}]',
        b'{"a":"x"},{}',
        b'{"a":"x"} {}',
    ]
    other_invalid = [
        None,
        b"",
        b"null",
        b"7",
        b'[{"a":"x"}]',
        b"{'a':'x'}",
        b'{"a":NaN}',
        b'{"a":"\xff"}',
    ]
    record = records.extract_json_record(
        records.parse_json_with_sentinel(F.col("value"), "a string")
    )
    cases = dict.fromkeys(valid, True) | dict.fromkeys(
        truncated_or_trailing + other_invalid, False
    )
    check(record.isNotNull(), cases, "binary")


def test_extract_json_integer_rejects_strings_and_floats(check):
    cases = {"7": 7, "-1": -1, '"7"': None, "7.0": None, "7e0": None, "true": None}
    check(
        records.extract_json_integer(F.parse_json("value")), cases | {str(2**63): None}
    )


def geohash_by_bisection(lat: float, lng: float) -> str:
    bounds, bits = [(-180.0, 180.0), (-90.0, 90.0)], 0
    for step in range(20):
        low, high = bounds[step % 2]
        middle = (low + high) / 2
        is_upper = (lng, lat)[step % 2] >= middle
        bounds[step % 2] = (middle, high) if is_upper else (low, middle)
        bits = 2 * bits + is_upper
    return "".join(geo.GEOHASH_DIGITS[bits >> shift & 31] for shift in (15, 10, 5, 0))


def test_geohash_matches_bisection_at_and_near_cell_boundaries(table):
    rng = random.Random(1)
    corners = [(rng.randrange(-511, 512), rng.randrange(-511, 512)) for _ in range(200)]
    on_boundary = [
        (0.0, 0.0),
        *((row * 180 / 1024, column * 360 / 1024) for row, column in corners),
    ]
    near_boundary = [
        (math.nextafter(lat, -99), math.nextafter(lng, -999))
        for lat, lng in on_boundary
    ]
    coordinates = [
        (57.64911, 10.40744),
        (90.0, 180.0),
        (-90.0, -180.0),
        *on_boundary,
        *near_boundary,
    ]

    cell = geo.grid_cell(F.col("lat"), F.col("lng")).alias("cell")
    cells = table("lat double, lng double", coordinates).select(cell)
    actual = collect_values(cells.select(geo.geohash(F.col("cell"))))

    assert actual[:3] == ["u4pr", "zzzz", "0000"]
    assert actual == [geohash_by_bisection(*point) for point in coordinates]


def test_grid_cell_is_null_for_invalid_coordinates(table):
    coordinates = [
        (None, 1.0),
        (1.0, None),
        (999.0, 1.0),
        (math.nan, 1.0),
        (1.0, -math.inf),
    ]
    cell = geo.grid_cell(F.col("lat"), F.col("lng"))
    assert set(
        collect_values(table("lat double, lng double", coordinates).select(cell))
    ) == {None}


def test_neighbours_wrap_at_antimeridian_but_not_at_poles(table):
    cell = geo.grid_cell(F.col("lat"), F.col("lng"))
    neighbour_geohashes = F.transform(geo.neighbour_cells(cell), geo.geohash)
    coordinates = table("lat double, lng double", [(10.0, 179.9), (90.0, 0.0)])
    at_antimeridian, at_pole = collect_values(coordinates.select(neighbour_geohashes))
    assert (
        len(set(at_antimeridian)) == 8
        and geohash_by_bisection(10.0, -179.9) in at_antimeridian
    )
    assert len(set(at_pole)) == 5


def test_distance_km_returns_great_circle_distance(table):
    pairs = [(0.0, 179.5, 0.0, -179.5), (90.0, 0.0, -90.0, 0.0), (5.0, 5.0, 5.0, 5.0)]
    endpoints = table("a double, b double, c double, d double", pairs)
    half_circumference_km = math.pi * geo.EARTH_RADIUS_KM
    actual = collect_values(endpoints.select(geo.distance_km(*map(F.col, "abcd"))))
    assert actual == pytest.approx(
        [half_circumference_km / 180, half_circumference_km, 0]
    )


def test_stay_type_classifies_boundary_values(check):
    cases = {
        None: None,
        **dict.fromkeys([-1, 0, 31], "erroneous_data"),
        1: "short_stay",
        **dict.fromkeys([2, 7], "standart_stay"),
        **dict.fromkeys([8, 14], "standart_extended_stay"),
        **dict.fromkeys([15, 30], "long_stay"),
    }
    check(stays.stay_type(F.col("value")), cases, "int")


def test_stay_flags_are_zero_for_null_nights(table):
    flags = table("nights int", [(None,), (9,)]).select(
        stays.stay_flags(F.col("nights"))
    )
    assert collect_rows(flags) == [(0, 0, 0, 0, 0), (0, 0, 0, 1, 0)]


def test_dominant_stay_type_picks_first_type_on_tie(table):
    rows = [(0, 0, 0, 0, 0), (1, 2, 2, 0, 2), (0, 0, 0, 0, 1), (None,) * 5]
    counts = table("a int, b int, c int, d int, e int", rows)
    dominant_types = collect_values(
        counts.select(stays.dominant_stay_type(counts.columns))
    )
    assert dominant_types == ["erroneous_data", "short_stay", "long_stay", None]
