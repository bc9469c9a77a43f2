"""Skew-resistant running aggregates over the ordered rows of each key.

A window function processes each key in a single task. To avoid that, a key's rows are first split
into ordered slices. One window runs within each slice, and a second window, over one partial
aggregate per slice, supplies the aggregate of all preceding slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from staylens.scratch import materialize

SLICE_COL = "slice_no"


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate, defined by its window, per-slice aggregate and merge functions."""

    value: Column
    along: Callable[[Column], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def last_of(value: Column) -> RunningAggregate:
    """Build a running aggregate for the last non-null value."""
    return RunningAggregate(
        value,
        along=lambda values: F.last(values, ignorenulls=True),
        summarize=lambda values, sort_key: F.max_by(
            values, F.when(values.isNotNull(), sort_key)
        ),
        combine=lambda previous, current: F.coalesce(current, previous),
    )


def max_of(value: Column) -> RunningAggregate:
    """Build a running maximum."""
    return RunningAggregate(value, F.max, lambda values, _: F.max(values), F.greatest)


def sum_of(value: Column) -> RunningAggregate:
    """Build a running sum that is 0 when there are no values."""
    return RunningAggregate(
        value,
        along=F.sum,
        summarize=lambda values, _: F.sum(values),
        combine=lambda previous, current: F.zeroifnull(previous)
        + F.zeroifnull(current),
    )


def with_balanced_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add `SLICE_COL` by range-partitioning the rows into slices of roughly equal size.

    Needs no prior knowledge of the distribution and can split a run of identical rows. The result
    is materialized because range boundaries are sampled and all readers must see the same ones.
    """
    partitioned = df.withColumn(SLICE_COL, F.spark_partition_id()).repartitionByRange(
        *keys, *order_by, SLICE_COL
    )
    return materialize(
        partitioned.withColumn(SLICE_COL, F.spark_partition_id()), "slices"
    )


def _preceding_rows_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_preceding_aggregate(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    aggregate: RunningAggregate,
) -> DataFrame:
    """Add a column aggregating all preceding rows with the same key, excluding the current row.

    `sliced` must have non-null keys and a `SLICE_COL` that is non-decreasing in `order_by`. Use
    `with_balanced_slices`, or any bucketing of the sort order whose slices are known to be small.
    """
    slice_keys = [*keys, SLICE_COL]
    partial_agg = aggregate.summarize(aggregate.value, F.struct(*order_by))
    prefix_agg = aggregate.along(F.col("_summary")).over(
        _preceding_rows_window(keys, [SLICE_COL])
    )
    slice_prefixes = (
        sliced.groupBy(*slice_keys)
        .agg(partial_agg.alias("_summary"))
        .select(*slice_keys, prefix_agg.alias("_carried"))
        .filter(F.col("_carried").isNotNull())
    )
    within_slice_agg = aggregate.along(aggregate.value).over(
        _preceding_rows_window(slice_keys, order_by)
    )
    return (
        sliced.withColumn(output_col, within_slice_agg)
        .join(slice_prefixes, slice_keys, "left")
        .withColumn(output_col, aggregate.combine(F.col("_carried"), F.col(output_col)))
        .drop("_carried")
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per key, sorted ascending by `order_by`."""
    counted = with_preceding_aggregate(
        with_balanced_slices(df, keys, order_by),
        keys,
        order_by,
        output_col,
        sum_of(F.lit(1)),
    )
    return counted.withColumn(output_col, F.col(output_col) + 1).drop(SLICE_COL)
