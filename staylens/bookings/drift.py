"""Distribution drift of categorical booking columns relative to a baseline year."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.bookings.dates import booking_month, filter_valid_booking_times
from staylens.functions.numbers import snap_to_zero
from staylens.operators.joins import lookup_join
from staylens.scratch import materialize

CODED_FIELDS = """
    site_name posa_continent user_location_country user_location_region user_location_city
    is_mobile is_package channel srch_adults_cnt srch_children_cnt srch_rm_cnt
    srch_destination_id srch_destination_type_id hotel_id
""".split()


def monthly_drift(
    bookings: DataFrame, base_year: int, columns: Sequence[str] = CODED_FIELDS
) -> DataFrame:
    """Profile each integer column by booking month and compute its `drift` from `base_year`.

    Drift is the total variation distance between value distributions, treating null as a value: 0
    if identical, 1 if disjoint, and null if there is no baseline data. Bookings are scanned once
    and pre-aggregated by column, value and month, so frequent values do not cause skew.
    """
    count, value = F.col("count"), F.col("value")
    value_counts = (
        filter_valid_booking_times(bookings)
        .select(booking_month(), *columns)
        .unpivot("booking_month", list(columns), "column_name", "value")
        .groupBy("column_name", "value", "booking_month")
        .count()
    )
    value_counts = materialize(value_counts, "value-counts")
    first_col_counts = value_counts.filter(F.col("column_name") == columns[0])
    monthly_totals = first_col_counts.groupBy("booking_month").agg(
        F.sum(count).alias("row_count")
    )

    base_count = F.sum(F.when(F.year("booking_month") == base_year, count))
    base_value_count = base_count.over(Window.partitionBy("column_name", "value"))
    base_total = F.lit(first_col_counts.select(base_count).first()[0]).cast("bigint")
    overlap = F.least(count / F.col("row_count"), F.zeroifnull("in_base") / base_total)
    is_unseen = value.isNotNull() & F.col("in_base").isNull()
    return (
        lookup_join(
            value_counts.withColumn("in_base", base_value_count),
            monthly_totals,
            "booking_month",
        )
        .groupBy("booking_month", "column_name", "row_count")
        .agg(
            F.sum(F.when(value.isNull(), count).otherwise(0)).alias("null_count"),
            F.count(value).alias("distinct_values"),
            F.sum(F.when(is_unseen, count).otherwise(0)).alias("unseen_rows"),
            F.when(base_total > 0, snap_to_zero(1 - F.sum(overlap))).alias("drift"),
        )
    )
