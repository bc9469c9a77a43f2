"""Tests for the tables written by the booking data quality jobs."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from staylens.bookings import quality
from tests.comparison import assert_rows, collect_rows

STAY = "hotel_id bigint, srch_ci string, srch_co string"
DAYS = {f"2016-10-{day:02}": date(2016, 10, day) for day in (1, 3, 5, 9, 20)}


def booking(hotel_id: int, check_in: str | None, check_out: str | None) -> dict:
    return {"hotel_id": hotel_id, "srch_ci": check_in, "srch_co": check_out}


date_texts = st.sampled_from([None, "", "2016-10-04x", "n/a", *DAYS])


def test_validation_accepts_or_quarantines_each_row_exactly_once(spark, awkward, work):
    bookings = awkward.read("bookings")
    output = work / "bookings"
    validated = quality.validate(bookings, awkward.read("hotels"))
    quality.write_validated(validated, output, work / "report")

    accepted = output.part(quality.ACCEPTED).read(spark)
    quarantined = output.part(quality.QUARANTINE).read(spark)
    assert_rows(accepted.union(quarantined).drop("status"), collect_rows(bookings))
    assert_rows(accepted, collect_rows(validated.filter(F.col("status") == quality.OK)))
    assert_rows(
        (work / "report").read(spark), collect_rows(validated.groupBy("status").count())
    )


def test_writes_rows_with_null_id_to_separate_output(spark, awkward, work):
    bookings = awkward.read("bookings")
    quality.write_latest_versions(bookings, work / "latest", work / "without_id")
    assert_rows(
        (work / "without_id").read(spark), collect_rows(bookings.filter("id IS NULL"))
    )
