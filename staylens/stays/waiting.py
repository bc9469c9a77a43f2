"""Join a booking stream with a stream of base-year state that may arrive later."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylens import schemas
from staylens.operators.rows import latest_per_key
from staylens.scratch import cached
from staylens.sources.batch_folder import BATCH_ID_COL, BatchFolder
from staylens.sources.buckets import BatchKeys
from staylens.sources.files import Files
from staylens.sources.keyed_table import KeyedTable
from staylens.stays.state import state_bookings
from staylens.streaming.runner import StreamRunner

_STATE_KEY = "group_hotel_id"


class PendingBookingBuffer:
    """Appends each booking to `target` once, joined with its hotel's latest state at that time.

    Only bookings whose hotel has no state yet are buffered, in the `waiting` table.
    """

    def __init__(self, spark: SparkSession, folder: Files, target: BatchFolder):
        self.target = target
        self.waiting = KeyedTable(
            spark,
            folder / "waiting",
            schemas.NARROW_BOOKING,
            ["hotel_id"],
            bucket_by="hotel_id",
        )
        self._states = KeyedTable(
            spark,
            folder / "states",
            schemas.INITIAL_STATE,
            [_STATE_KEY],
            bucket_by=_STATE_KEY,
        )

    def follow(
        self, bookings: DataFrame, states: DataFrame, runner: StreamRunner
    ) -> StreamingQuery:
        """Start a query over both streams, using each hotel's state with the highest `batch_id`."""
        projected = bookings.select(self.waiting.schema.names).filter(
            F.col("hotel_id").isNotNull()
        )
        return runner.on_new_rows(
            projected.unionByName(states, allowMissingColumns=True), self._add
        )

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.waiting.has(batch_id):
            return
        is_booking = F.col("hotel_id").isNotNull()
        with cached(batch_df):
            latest_states = latest_per_key(
                batch_df.filter(~is_booking), [_STATE_KEY], [BATCH_ID_COL]
            )
            self._states.upsert(latest_states, batch_id)
            hotel_keys = BatchKeys(batch_df, F.coalesce("hotel_id", _STATE_KEY))
            states = self._states.matching(hotel_keys, batch_id)
            buffered = self.waiting.matching(hotel_keys, batch_id - 1)
            bookings = buffered.union(
                batch_df.filter(is_booking).select(buffered.columns)
            )
            self.target.write(state_bookings(bookings, states), batch_id)
            unmatched = bookings.join(
                states, F.col("hotel_id") == F.col(_STATE_KEY), "anti"
            )
            self.waiting.replace(buffered, unmatched, batch_id)
