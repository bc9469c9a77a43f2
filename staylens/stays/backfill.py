"""Batch backfill of the stay-state stages directly from the raw inputs.

Use it to rebuild a stage's output, or feed a downstream stage, without running and persisting the
upstream stages. Results match the streaming jobs; only work that cannot affect them is skipped.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from staylens.bookings.checkins import checkin_counts
from staylens.functions.dates import in_year
from staylens.operators.joins import fan_out_join, lookup_join
from staylens.operators.rows import latest_per_key
from staylens.operators.shards import HotKeys
from staylens.scratch import materialize
from staylens.sources.topics import MESSAGE_ORDER
from staylens.stays import enrichment, state
from staylens.weather.messages import means_above_freezing


@dataclass(frozen=True)
class BackfillInputs:
    """Raw bookings and all messages from the hotel and weather topics."""

    bookings: DataFrame
    hotel_topic: DataFrame
    weather_topic: DataFrame

    def booking_weather(self, year: int | None = None) -> DataFrame:
        """Enrich clean bookings with hotel and mean temperature, optionally for one check-in year."""
        bookings = self.bookings if year is None else self._bookings_of(year)
        return enrichment.booking_weather(bookings, self._booked_hotel_days(bookings))

    def initial_state(self, base_year: int) -> DataFrame:
        """Compute each hotel's stay counts for the base year."""
        return state.initial_state(self.booking_weather(base_year), base_year)

    def state_bookings(self, base_year: int, next_year: int) -> DataFrame:
        """Join the next year's clean bookings with their hotel's initial state."""
        initial = materialize(self.initial_state(base_year), "initial-state")
        # Only hotels with clean bookings have a state, so the join filters out all others.
        return state.state_bookings(self._bookings_of(next_year), initial)

    def _booked_hotel_days(self, bookings: DataFrame) -> DataFrame:
        """Join hotels with their cell's final mean for each check-in date of a clean booking."""
        booked_days = (
            bookings.select("hotel_id", "srch_ci")
            .toDF("idPk", "weatherDate")
            .distinct()
        )
        hotels = self._matchable_hotels()
        hot_keys = HotKeys.measure(hotels, "idPk")
        hotel_days = fan_out_join(booked_days, hotels, hot_keys, ["weatherDate"])
        return lookup_join(
            hotel_days,
            means_above_freezing(self.weather_topic),
            ["geoHash", "weatherDate"],
        )

    def _matchable_hotels(self) -> DataFrame:
        """Return the latest message per hotel and geohash cell, for hotels with clean bookings."""
        clean_hotels = checkin_counts(self.bookings).withColumnRenamed(
            "hotel_id", "idPk"
        )
        located = enrichment.located_hotels(self.hotel_topic)
        latest = latest_per_key(located, ["idPk", "geoHash"], MESSAGE_ORDER)
        return materialize(
            lookup_join(latest, clean_hotels.select("idPk"), "idPk"), "hotels"
        )

    def _bookings_of(self, year: int) -> DataFrame:
        return self.bookings.filter(in_year("srch_ci", year))
