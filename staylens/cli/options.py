"""Shared CLI options, defined as keyword arguments for `add_argument`."""

from datetime import date

from staylens.bookings.by_month import ROWS_PER_FILE
from staylens.plans.stay_state import STAGES
from staylens.sources.files import PROVIDERS
from staylens.stays.recent_weather import END_OF_STREAM
from staylens.stays.stages import MIN_SHARDS
from staylens.stays.state import BASE_YEAR, NEXT_YEAR


def parameter(text: str) -> tuple[str, int | str]:
    """Parse `NAME=VALUE` into a (name, value) pair, converting digit-only values to int."""
    name, value = text.split("=", 1)
    return name, int(value) if value.isdecimal() else value


OPTIONS = {
    "--averages-topic": {"help": "topic of the daily means"},
    "--base-year": {
        "type": int,
        "default": BASE_YEAR,
        "help": "year of the initial state",
    },
    "--booking-weather": {"help": "folder of weather-enriched bookings"},
    "--bookings": {"help": "folder or pattern of booking files"},
    "--bookings-format": {
        "choices": PROVIDERS,
        "default": "parquet",
        "help": "their format",
    },
    "--bookings-schema": {"help": "an .avsc file through which Avro bookings are read"},
    "--checkpoint": {"help": "folder for the stream's checkpoint"},
    "--checkpoints": {"help": "folder for the checkpoints of all stages"},
    "--clean-bookings": {"help": "folder of clean bookings"},
    "--clock-window": {
        "help": "count per window of processing time, such as '2 minutes'"
    },
    "--complete-until": {
        "type": date.fromisoformat,
        "help": "with --days: the topics hold all messages and final means before this date",
    },
    "--data": {"help": "folder with one <table>.parquet per input table"},
    "--database": {"default": "staylens", "help": "database that gets the tables"},
    "--day": {"help": "date to publish, as yyyy-MM-dd"},
    "--days": {
        "type": int,
        "help": "join only this many days after a message, to bound the state",
    },
    "--delivery": {"help": "folder or pattern of the new files"},
    "--delivery-no": {
        "type": int,
        "help": "a number above those of all earlier deliveries",
    },
    "--end": {
        "action": "store_const",
        "const": END_OF_STREAM,
        "dest": "complete_until",
        "help": "with --days: the topics have ended, so write all that is still open",
    },
    "--files-per-batch": {
        "type": int,
        "help": "work off a backlog of files in steps of this size",
    },
    "--format": {
        "choices": PROVIDERS,
        "default": "parquet",
        "help": "format of stored results",
    },
    "--hotel-csv": {"help": "folder or pattern of CSV hotel lists"},
    "--hotel-topic": {"help": "topic of hotel messages"},
    "--hotel-weather": {"help": "folder of hotels with their daily means"},
    "--hotels": {"help": "folder of the hotel table"},
    "--interval": {"help": "keep running with this trigger, such as '30 seconds'"},
    "--last-stage": {
        "choices": STAGES,
        "default": STAGES[-1],
        "help": "stop after this stage",
    },
    "--least-shards": {
        "type": int,
        "default": MIN_SHARDS,
        "help": "with --days: tasks per cell",
    },
    "--lines": {"help": "socket://host:port, or a folder of text files"},
    "--location": {"help": "folder of the warehouse"},
    "--max-files": {"type": int, "help": "files per snapshot, for a small result"},
    "--next-year": {
        "type": int,
        "default": NEXT_YEAR,
        "help": "year that is merged in",
    },
    "--output": {"help": "folder for the results"},
    "--rejects": {"help": "folder for the rows that are set aside"},
    "--rows": {"type": int, "default": 20, "help": "number of rows to show"},
    "--rows-per-file": {
        "type": int,
        "default": ROWS_PER_FILE,
        "help": "most rows in one file",
    },
    "--set": {
        "type": parameter,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a further parameter of the query, such as top=5 or work_dir=PATH",
    },
    "--size": {"type": int, "default": 100, "help": "number of hotels"},
    "--snapshots": {"help": "folder of saved snapshots"},
    "--state-bookings": {"help": "folder of state-and-booking rows"},
    "--topic": {"help": "topic that receives the messages"},
    "--wait": {
        "action": "store_true",
        "help": "hold bookings until their hotel has a state",
    },
    "--weather": {"help": "folder or pattern of Parquet weather files"},
    "--weather-topic": {"help": "topic of weather readings"},
}
