"""Warehouse setup: catalog tables for hotels, bookings and weather."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens import schemas
from staylens.hotels.register import load_hotel_lines
from staylens.operators.rows import union_all
from staylens.session import run_concurrently
from staylens.sources.catalog import Database
from staylens.sources.files import Files
from staylens.weather import storage

TABLES = ("hotel", "booking", "weather", "weather_opt")


def set_up_warehouse(
    database: Database, hotel_lines: DataFrame, bookings: Files, weather: Files
) -> None:
    """Create the four warehouse tables. This is idempotent and never modifies the sources.

    `booking` and `weather` read the source files in place. `hotel` holds the parsed CSV lines and
    `weather_opt` the weather partitioned by date; both are stored in the database directory.
    """
    database.expose("booking", bookings, schemas.BOOKING)
    raw_weather = database.expose("weather", weather, schemas.WEATHER)

    hotel_files = database.folder / "hotel"
    weather_opt_files = database.folder / "weather_opt"
    run_concurrently(
        database.spark,
        lambda: load_hotel_lines(
            hotel_lines, hotel_files, database.folder / "hotel_rejected_lines"
        ),
        lambda: storage.overwrite_date_partitions(raw_weather, weather_opt_files),
    )
    database.define("hotel", hotel_files, schemas.HOTEL)
    database.define(
        "weather_opt",
        weather_opt_files,
        schemas.WEATHER_BY_DATE,
        storage.PARTITION_COLUMNS,
    )


def profile_tables(database: Database) -> DataFrame:
    """Return row and null counts for every warehouse column, scanning each table once."""

    def profile_table(table_name: str) -> DataFrame:
        table = database.table(table_name)
        row_count = F.count("*")
        column_stats = [
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(column).alias("column_name"),
                row_count.alias("row_count"),
                (row_count - F.count(column)).alias("null_count"),
            )
            for column in table.columns
        ]
        return table.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )

    return union_all(map(profile_table, TABLES))
