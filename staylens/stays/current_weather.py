"""Maintain one row per hotel and above-freezing day as readings and hotel messages arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylens.functions.dates import real_date
from staylens.hotels.messages import hotel_events, latest_events
from staylens.scratch import cached
from staylens.sources.buckets import BatchKeys
from staylens.sources.files import Files
from staylens.sources.keyed_table import IS_DELETED_COL, IS_NEW_KEY_COL, KeyedTable
from staylens.stays.hotel_weather import (
    changed_pairs,
    day_by_day,
    means_by_cell,
    store_means,
)
from staylens.streaming.runner import StreamRunner
from staylens.weather.messages import CELL_DAY, daily_means, is_above_freezing

HOTEL_DAY = """
    idPk bigint, weatherDate string, name string, geoHash string, averageTemperature double
"""
_HOTEL_FIELDS = "idPk bigint, name string, geoHash string"


class CurrentHotelWeather:
    """Incrementally maintains `table` as the join of current hotels and daily means above zero.

    Each batch recomputes only the pairs whose hotel or mean changed. The geohash cell is part of
    the key, so when a hotel moves, its old rows are deleted and new ones inserted in one upsert.
    """

    def __init__(self, spark: SparkSession, folder: Files):
        self.table = KeyedTable(
            spark, folder / "hotel_days", HOTEL_DAY, ["idPk", *CELL_DAY]
        )
        self._means = means_by_cell(spark, folder / "means")
        self._by_id = KeyedTable(
            spark, folder / "by_id", _HOTEL_FIELDS, ["idPk"], bucket_by="idPk"
        )
        self._by_cell = KeyedTable(
            spark,
            folder / "by_cell",
            _HOTEL_FIELDS,
            ["geoHash", "idPk"],
            bucket_by="geoHash",
        )

    def follow(
        self, hotel_topic: DataFrame, weather_topic: DataFrame, runner: StreamRunner
    ) -> StreamingQuery:
        """Consume both topics in one query, so each batch sees a consistent view of both."""
        hotels = latest_events(hotel_events(hotel_topic)).select(
            F.col("id").alias("idPk"), "name", "geoHash"
        )
        has_valid_key = (
            F.col("geoHash").isNotNull() & real_date("weatherDate").isNotNull()
        )
        means = daily_means(weather_topic).filter(has_valid_key)
        changes = hotels.unionByName(means, allowMissingColumns=True)
        return runner.on_changed_rows(changes, self._apply)

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        is_hotel = F.col("idPk").isNotNull()
        with cached(changes):
            store_means(self._means, changes.filter(~is_hotel), batch_id)
            self._by_id.upsert(changes.filter(is_hotel), batch_id)
        updates = self._by_id.upserted(batch_id)
        previous = self._by_id.matching(BatchKeys(updates, "idPk"), batch_id - 1)
        self._by_cell.upsert(
            _changed_hotel_cells(previous, updates), batch_id, F.col("has_left")
        )
        pairs = day_by_day(changed_pairs(self._by_cell, self._means, batch_id))
        self.table.upsert(
            pairs,
            batch_id,
            F.col(IS_DELETED_COL) | ~is_above_freezing(),
            new_if=F.col(IS_NEW_KEY_COL),
        )


def _changed_hotel_cells(previous: DataFrame, updates: DataFrame) -> DataFrame:
    """Return upserts for changed hotels, and old-cell tombstones for moved or deleted hotels."""
    attributes = F.struct("name", "geoHash")
    before, after = F.col("before"), F.col("after")
    has_moved = ~after["geoHash"].eqNullSafe(before["geoHash"])

    def build_change(hotel: Column, is_deleted: bool) -> Column:
        return F.struct(hotel.alias("place"), F.lit(is_deleted).alias("has_left"))

    changes = F.array(
        build_change(after, False), build_change(F.when(has_moved, before), True)
    )
    return (
        updates.select("idPk", attributes.alias("after"))
        .join(previous.select("idPk", attributes.alias("before")), "idPk", "left")
        .filter(~after.eqNullSafe(before))
        .select("idPk", F.inline(changes))
        .select("idPk", "place.*", "has_left")
        .filter(F.col("geoHash").isNotNull())
    )
