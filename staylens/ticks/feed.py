"""Parse tick lines of the form `epochMilliseconds,symbol,value` and profile their lateness."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.numbers import parse_double
from staylens.operators.ordered import (
    with_balanced_slices,
    max_of,
    with_preceding_aggregate,
)
from staylens.operators.rows import with_computed

CANDIDATE_DELAYS_MS = (0, 500, 10_000, 120_000, 600_000)


def parse_ticks(lines: DataFrame) -> DataFrame:
    """Replace `raw_line` with the parsed `time`, `symbol` and `value`, dropping malformed lines."""
    millis, symbol, value = (F.get("fields", i) for i in range(3))
    parsed = with_computed(
        with_computed(lines, fields=F.split("raw_line", ",", 4)),
        time=F.when(
            millis.rlike(r"\A\d{1,14}\z"), F.timestamp_millis(millis.try_cast("bigint"))
        ),
        symbol=symbol,
        value=parse_double(F.trim(value)),
    )
    return parsed.dropna(subset=["time", "value"]).drop("raw_line", "fields")


def lateness_profile(
    ticks: DataFrame, delays_ms: Sequence[int] = CANDIDATE_DELAYS_MS
) -> DataFrame:
    """Summarize the ticks that lag the maximum event time seen so far by more than each delay."""
    arrival_order = ["received_at", "line_id"]
    events = ticks.select(
        *arrival_order, F.unix_millis("time").alias("millis"), "value"
    )
    with_running_max = with_preceding_aggregate(
        with_balanced_slices(events, [], arrival_order),
        [],
        arrival_order,
        "newest",
        max_of(F.col("millis")),
    )

    def build_late_stats(delay_ms: int) -> Column:
        is_late = F.col("newest") - F.col("millis") > delay_ms
        return F.struct(
            F.lit(delay_ms).cast("bigint").alias("delay_ms"),
            F.count_if(is_late).alias("late_ticks"),
            F.zeroifnull(F.sum(F.when(is_late, F.col("value")))).alias("late_value"),
            F.try_divide(F.count_if(is_late), F.count("*")).alias("late_share"),
        )

    return with_running_max.agg(
        F.array(*map(build_late_stats, delays_ms)).alias("delays")
    ).select(F.inline("delays"))
