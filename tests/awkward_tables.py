"""Small input tables with ties, nulls, malformed data and boundary values, and one hot key each.

All data is synthetic, including the deliberately corrupted lines and messages.
"""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from staylens.sources.tables import TABLE_SCHEMAS

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}

HOT_ID = 1
HOTEL_IDS = [*range(1, 40), 2**62]
CELLS = ["u4pr", "u4pr", "U4PR", "gcpv", "9q8y", "", None]
NEAR_VALID_DATES = [
    "2017-02-30",
    "2016-12-1",
    "2016-12-20 ",
    "0000-01-01",
    "2016-12-20\n",
]
INVALID_DATES = [None, "", "n/a", *NEAR_VALID_DATES]
INVALID_TIMESTAMPS = [
    None,
    "",
    "unknown",
    "2017-10-02 24:00:00",
    "2017-10-02T10:00:00",
    "2017-10-02",
]
SPECIAL_FLOATS = [None, math.nan, math.inf, -math.inf]

# (lat, lng) pairs on geohash cell boundaries, on both sides of the antimeridian and at a pole.
TOWN_COORDINATES = [
    (0.0, 0.0),
    (45.0, 90.0),
    (10.0, 179.999),
    (10.0, -179.999),
    (89.995, 20.0),
    (-33.9, 18.4),
]

MALFORMED_PAYLOADS = [
    None,
    b"",
    b"heartbeat",
    b"{}",
    b"null",
    b"7",
    b'[{"id":1,"geoHash":"u4pr"}]',
    b'{"id":1,"geoHash":"u4pr"',
    b'{"id":1,"geoHash":"u4pr"} trailing',
    b'{"id":1,"geoHash":"u4pr"}{"id":2}',
    b'{"id":1,"geoHash":"u4pr"},{"id":2}',
    b"{'id':1,'geoHash':'u4pr'}",
    b'{"id":1,"geoHash":"u4\xff"}',
]


def arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the given DDL schema. Missing fields default to null."""
    fields = (field.split() for field in schema.split(","))
    return pa.Table.from_pylist(
        rows, pa.schema((name, ARROW_TYPES[dtype]) for name, dtype in fields)
    )


def write_tables(data_dir: Path, tables: dict[str, list[dict]], files: int = 1) -> str:
    """Write all tables to `data_dir` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(files):
            table = arrow_table(schema, tables.get(name, [])[part::files])
            pq.write_table(table, data_dir / f"{name}.parquet" / f"part-{part}.parquet")
    return str(data_dir)


class EdgeCaseTableGenerator:
    """Generates rows for all tables from a single random seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def all(self) -> dict[str, list[dict]]:
        hotels = [self._hotel(hotel_id) for hotel_id in HOTEL_IDS[:-4] + HOTEL_IDS[-1:]]
        return {
            "bookings": self._with_copies([self._booking() for _ in range(900)]),
            "hotels": hotels,
            "hotel_lines": self._hotel_lines(hotels),
            "hotel_topic": self._topic("hotels", 150, self._hotel_message),
            "weather": self._with_copies([self._reading(140) for _ in range(2500)]),
            "weather_reissues": [self._reading(3) for _ in range(40)],
            "weather_topic": self._topic("weather", 500, self._weather_message),
            "tick_lines": [self._tick_line(line_id) for line_id in range(400)],
        }

    def _mostly(self, default, edge_cases: list, share: float = 0.08):
        return (
            self.random.choice(edge_cases) if self.random.random() < share else default
        )

    def _hotel_id(self) -> int:
        return self._mostly(self.random.choice(HOTEL_IDS), [HOT_ID], share=1 / 3)

    def _day(self, num_days: int) -> date:
        return date(2016, 12, 10) + timedelta(self.random.randrange(num_days))

    def _with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.random.choices(rows, k=len(rows) // 20) + rows[:1] * 25

    def _position(self, jitter: float) -> tuple[float | None, float | None]:
        choice = self.random.choice
        lat, lng = (
            degrees + jitter * choice([-2, -1, 0, 0, 0, 1])
            for degrees in choice(TOWN_COORDINATES)
        )
        edge_case_lats = [*SPECIAL_FLOATS, 999.0, 90.0]
        edge_case_lngs = [None, 180.0, -180.0]
        return self._mostly(lat, edge_case_lats), self._mostly(lng, edge_case_lngs)

    def _booking(self) -> dict:
        choice = self.random.choice
        check_in = self._day(choice([40, 40, 330]))
        nights = choice([-9, -1, 0, 1, 1, 2, 3, 7, 8, 14, 15, 30, 31, 33_000])
        booked_at = choice(
            [
                datetime(2016, 12, 12),
                datetime(2017, 3, 12, 6),
                datetime(2017, 9, 30, 22),
            ]
        )
        booked_at += timedelta(
            minutes=30 * self.random.randrange(8), seconds=choice([0, 0, 1])
        )
        counts = [None, -1, 0, 1, 2, 2**31 - 1]
        return {
            "id": self._mostly(self.random.randrange(700), [None, HOT_ID]),
            "date_time": self._mostly(str(booked_at), INVALID_TIMESTAMPS),
            "site_name": choice([None, 1, 2]),
            "user_location_country": choice([None, 1, 2, 3]),
            "orig_destination_distance": self._mostly(
                self.random.uniform(1, 900), SPECIAL_FLOATS, share=0.3
            ),
            "user_id": self._mostly(
                self.random.randrange(120), [None, *[HOT_ID] * 9], share=1 / 3
            ),
            "is_package": choice([None, 0, 1]),
            "srch_ci": self._mostly(str(check_in), INVALID_DATES),
            "srch_co": self._mostly(
                str(check_in + timedelta(nights)), [None, *INVALID_DATES], 0.15
            ),
            "srch_adults_cnt": choice(counts),
            "srch_children_cnt": choice(counts),
            "srch_rm_cnt": choice(counts),
            "srch_destination_id": choice([None, 1, 2, 3]),
            "hotel_id": self._mostly(
                self._hotel_id(), [None, self.random.randrange(100, 200)]
            ),
        }

    def _details(self) -> dict:
        choice = self.random.choice
        return {
            "name": choice(
                [None, "", "Inn", " inn ", 'Le "Zinc", \\ Hôtel 宿', "Lodge", "LODGE"]
            ),
            "country": choice([None, "", "XA", "XA", "xa", "XB"]),
            "city": choice([None, "Alba", "Alba", "alba ", "Brin"]),
            "address": choice([None, "1 Quay", "1 quay", "Inn", "Long Lane, " * 900]),
        }

    def _hotel(self, hotel_id: int) -> dict:
        details = self._details()
        lat, lng = self._position(self.random.choice([0.006, 0.006, 0.2]))
        position = {"latitude": lat, "longitude": lng}
        return {"id": hotel_id, "hotel_name": details["name"], **details, **position}

    def _hotel_lines(self, hotels: list[dict]) -> list[dict]:
        def format_csv_field(value) -> str:
            text = "" if value is None else str(value)
            quoted = '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'
            return (
                quoted
                if set(text) & set(',"\\') or self.random.random() < 0.3
                else text
            )

        columns = [
            "id",
            "hotel_name",
            "country",
            "city",
            "address",
            "latitude",
            "longitude",
        ]
        updates = [self._hotel(self._hotel_id()) for _ in range(30)]
        lines = [
            ",".join(format_csv_field(row[name]) for name in columns)
            for row in hotels[:20] + updates
        ]
        lines += [
            None,
            "",
            "Id,Name,Country,City,Address,Latitude,Longitude",
            "50,Short,XA",
            "51,Long,XA,Alba,1 Quay,1,2,closed",
            '52,Open,XA,Alba,1 Quay,1,"2',
            '53,"Tail"s,XA,Alba,1 Quay,1,2',
            "9223372036854775808,Huge,XA,Alba,1 Quay,1,2",
            "54.0,Point,XA,Alba,1 Quay,1,2",
            "55,Back\\slash,XA, Alba ,,NA,1e999",
            '56,"Ends in \\\\","",Alba,1 Quay,.5,-1E1',
            "57,,,,,,",
        ]
        return [
            {"line_id": line_id, "raw_line": line} for line_id, line in enumerate(lines)
        ]

    def _topic(self, name: str, num_messages: int, make_message) -> list[dict]:
        rows, offsets = [], [7, 2**18 - 20, 0]
        for _ in range(num_messages):
            partition = self.random.randrange(len(offsets))
            offsets[partition] += self.random.choice([1, 1, 1, 4])
            key, value = make_message()
            recent_payloads = [row["msg_value"] for row in rows[-5:]]
            hours = self.random.choice([0, 1, 48, 72]) + 72 * self.random.randrange(
                -2, 40
            )
            rows.append(
                {
                    "msg_offset": offsets[partition],
                    "msg_partition": partition,
                    "topic": name,
                    "msg_time": datetime(2016, 12, 12, tzinfo=UTC)
                    + timedelta(hours=hours),
                    "msg_key": self._mostly(str(key).encode(), [None, b"x1"]),
                    "msg_value": self._mostly(
                        value, MALFORMED_PAYLOADS + recent_payloads, share=0.2
                    ),
                }
            )
        return rows

    def _json(self, fields: dict) -> bytes:
        sampled_fields = [
            item for item in fields.items() if self.random.random() > 0.03
        ]
        self.random.shuffle(sampled_fields)
        extra_fields = self._mostly(
            {}, [{"ID": 3, "geohash": "gcpv", "nested": {"id": [4]}}]
        )
        json_options = self.random.choice([{}, {"indent": 1}, {"ensure_ascii": False}])
        return json.dumps(dict(sampled_fields) | extra_fields, **json_options).encode()

    def _hotel_message(self) -> tuple[int, bytes | None]:
        hotel_id = self._hotel_id()
        defaults = {
            "name": "Inn",
            "country": "XA",
            "city": "Alba",
            "address": None,
            "geoHash": "u4pr",
        }
        update = self._details() | {"geoHash": self.random.choice(CELLS)}
        details = self._mostly(defaults, [update], share=0.6)
        payload_id = self._mostly(
            hotel_id, [None, str(hotel_id), float(hotel_id), 2**63, True]
        )
        return hotel_id, self._mostly(
            self._json({"id": payload_id, **details}), [None], share=0.15
        )

    def _weather_message(self) -> tuple[str | None, bytes]:
        cell = self.random.choice(CELLS)
        temperature = self.random.choice([-0.3, 0.1, 0.2, 0, -4, 7.5, 21])
        edge_case_temperatures = [
            None,
            "",
            "n/a",
            "NaN",
            "3,5",
            " 4.5 ",
            "1e1",
            "1e999",
            "2d",
            "0x1",
            True,
        ]
        reading = {
            "lng": self._mostly(
                self.random.uniform(-180, 180), [None, "12.5", 7, 1e-7, [1]]
            ),
            "lat": self._mostly(-33.25, [None, "NaN", False]),
            "weather_date": self._mostly(str(self._day(40)), INVALID_DATES),
            "geoHash": cell,
            "temperature": self._mostly(
                self.random.choice([temperature, str(temperature)]),
                edge_case_temperatures,
                share=0.2,
            ),
        }
        return cell, self._json(reading)

    def _reading(self, num_days: int) -> dict:
        lat, lng = self._position(self.random.choice([0.0, 0.0, 0.19]))
        celsius = self.random.choice(
            [-5.0, -0.3, 0.1, 0.2, 5.0, self.random.randrange(300) / 10]
        )
        return {
            "lng": lng,
            "lat": lat,
            "avg_tmpr_f": self._mostly(celsius * 1.8 + 32, [*SPECIAL_FLOATS, celsius]),
            "avg_tmpr_c": self._mostly(celsius, SPECIAL_FLOATS),
            "wthr_date": self._mostly(
                str(self._day(num_days)), [*INVALID_DATES, "50%", "007", "a=b/c"]
            ),
        }

    def _tick_line(self, line_id: int) -> dict:
        choice = self.random.choice
        received_at = datetime(2017, 3, 1, 9, 14, tzinfo=UTC)
        received_at += timedelta(
            minutes=choice([0, 0, 45]), seconds=10 * self.random.randrange(12)
        )
        delay_ms = choice([0, 0, 500, 9_500, 10_000, 120_000, 700_000])
        event_time_ms = int(received_at.timestamp() * 1000) - delay_ms
        edge_case_values = ["", "n/a", "NaN", " 2.5 ", "1e2"]
        value = self._mostly(self.random.randrange(-50, 500) / 4, edge_case_values)
        line = f"{event_time_ms},{choice(['AAA', 'AAA', 'aaa', '', 'BBB'])},{value}"
        corrupted_lines = [f"{event_time_ms},AAA", f" {line}", f"99{line}", f"{line},x"]
        invalid_lines = [None, "", "time,symbol,value", *corrupted_lines]
        return {
            "line_id": line_id,
            "received_at": received_at,
            "raw_line": self._mostly(line, invalid_lines),
        }
