"""Classification of bookings into stay types by number of nights."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_STAY_NIGHTS = 30

# Inclusive (min, max) nights per valid stay type. The "standart" spelling matches the stored tables.
NIGHT_RANGES = {
    "short_stay": (1, 1),
    "standart_stay": (2, 7),
    "standart_extended_stay": (8, 14),
    "long_stay": (15, MAX_STAY_NIGHTS),
}
ERRONEOUS = "erroneous_data"

# All stay types in tie-breaking order, and the names of their count columns.
STAY_TYPES = (ERRONEOUS, *NIGHT_RANGES)
STAY_COUNT_COLUMNS = tuple(f"{name}_cnt" for name in STAY_TYPES)


def is_valid_stay(nights: Column) -> Column:
    """Return whether a stay lasts between 1 and `MAX_STAY_NIGHTS` nights."""
    return nights.between(1, MAX_STAY_NIGHTS)


def _has_type(nights: Column, name: str) -> Column:
    return (
        ~is_valid_stay(nights)
        if name == ERRONEOUS
        else nights.between(*NIGHT_RANGES[name])
    )


def stay_type(nights: Column) -> Column:
    """Return the stay type name, or null if `nights` is null."""
    return F.coalesce(*(F.when(_has_type(nights, name), name) for name in STAY_TYPES))


def stay_flags(nights: Column) -> list[Column]:
    """Return one 0/1 indicator column per stay type."""
    return [
        F.zeroifnull(_has_type(nights, name).cast("int")).alias(name)
        for name in STAY_TYPES
    ]


def count_stay_types(nights: Column) -> list[Column]:
    """Return one count aggregate per stay type, aliased as in `STAY_COUNT_COLUMNS`."""
    return [
        F.count_if(_has_type(nights, name)).alias(count_col)
        for name, count_col in zip(STAY_TYPES, STAY_COUNT_COLUMNS)
    ]


def sum_stay_counts() -> list[Column]:
    """Return aggregates that sum the columns produced by `count_stay_types`."""
    return [F.sum(count_col).alias(count_col) for count_col in STAY_COUNT_COLUMNS]


def dominant_stay_type(totals: Sequence[Column | str]) -> Column:
    """Return the stay type with the highest total.

    `totals` must follow the order of `STAY_TYPES`. Ties go to the earlier type.
    """
    max_position = F.array_position(F.array(*totals), F.greatest(*totals))
    return F.get(F.lit(list(STAY_TYPES)), (max_position - 1).cast("int"))


def has_children(child_count: Column) -> Column:
    """Return whether the child count is positive, treating null as false."""
    return F.coalesce(child_count > 0, F.lit(False))
