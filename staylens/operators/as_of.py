"""As-of join: match each row to the latest event for its key at or before the row's timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.ordered import (
    with_balanced_slices,
    last_of,
    with_preceding_aggregate,
)
from staylens.operators.rows import top_n_per_key
from staylens.scratch import materialize

EVENT = "event"


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    event_order: Sequence[str],
    max_history_size: int = 32,
) -> DataFrame:
    """Add the matching event as an `event` struct, or null if none matches. All rows are preserved.

    `event_order` must start with the event time column and break all ties. Keys with at most
    `max_history_size` events use an array lookup, which avoids sorting the rows. Hot keys with more
    events use a sort-merge of rows and events over time-ordered slices.
    """
    payload_cols = [name for name in events.columns if name not in (key, *event_order)]
    event = F.struct(*event_order, *payload_cols).alias(EVENT)
    keyed_events = events.filter(F.col(key).isNotNull()).select(key, event)
    histories = materialize(
        _collect_short_histories(keyed_events, key, max_history_size), "histories"
    )

    past_events = F.filter("history", lambda e: e[event_order[0]] <= F.col(time_col))
    lookup_result = (
        df.join(histories, key, "left")
        .filter(~F.col("is_busy").eqNullSafe(True))
        .select(*df.columns, F.try_element_at(past_events, F.lit(-1)).alias(EVENT))
    )
    hot_keys = histories.filter("is_busy").select(key)
    if hot_keys.isEmpty():
        return lookup_result
    hot_rows, hot_events = (
        side.join(hot_keys, key, "semi") for side in (df, keyed_events)
    )
    return lookup_result.unionByName(
        _sort_merge_as_of(hot_rows, hot_events, key, time_col, event_order)
    )


def _collect_short_histories(
    events: DataFrame, key: str, max_history_size: int
) -> DataFrame:
    """Collect each key's sorted `history`, or only flag it `is_busy` if it exceeds the size limit."""
    # One event over the limit is enough to detect a hot key, and map tasks shuffle no more per key.
    earliest_events = top_n_per_key(
        events, [key], [EVENT], max_history_size + 1, "place"
    )
    is_hot_key = F.count("*") > max_history_size
    history = F.when(~is_hot_key, F.sort_array(F.collect_list(EVENT)))
    return earliest_events.groupBy(key).agg(
        history.alias("history"), is_hot_key.alias("is_busy")
    )


def _sort_merge_as_of(
    df: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    event_order: Sequence[str],
) -> DataFrame:
    event = F.col(EVENT)
    timed_events = events.select(
        key,
        EVENT,
        event[event_order[0]].alias(time_col),
        F.lit(False).alias("is_row"),
        F.struct(*(event[name].alias(name) for name in event_order)).alias(
            "event_place"
        ),
    )
    merged = df.withColumn("is_row", F.lit(True)).unionByName(
        timed_events, allowMissingColumns=True
    )
    order_cols = [time_col, "is_row", "event_place"]
    forward_filled = with_preceding_aggregate(
        with_balanced_slices(merged, [key], order_cols),
        [key],
        order_cols,
        "known",
        last_of(event),
    )
    return forward_filled.filter("is_row").select(
        *df.columns, F.col("known").alias(EVENT)
    )
