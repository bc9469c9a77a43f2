"""Batch job that produces idle days, check-ins by city and by country, and clean bookings."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens import schemas
from staylens.bookings.checkins import checkins_by
from staylens.bookings.clean import (
    PARTITION,
    clean_bookings,
    read_clean_bookings,
    write_clean_bookings,
)
from staylens.bookings.idle import idle_days
from staylens.hotels.messages import hotel_messages
from staylens.operators.rows import union_all
from staylens.session import run_concurrently
from staylens.sources.files import Files
from staylens.sources.topics import Topic

log = logging.getLogger(__name__)

LOCATION_COLUMNS = ("city", "country")


@dataclass(frozen=True)
class BookingBatchJob:
    """Booking batch job. Every output is fully overwritten, so any failed run is safe to retry."""

    bookings: Files
    hotel_topic: Topic
    output: Files

    def run(self, spark: SparkSession) -> None:
        """Write `idle_days`, `checkins_by_city`, `checkins_by_country` and `clean_bookings`."""
        bookings = self.bookings.read(spark, schemas.BOOKING, nested=True)
        hotel_totals = (self.output / "idle_days").write(idle_days(bookings))
        cleaned = clean_bookings(bookings, hotel_totals)
        run_concurrently(
            spark,
            lambda: self._write_reports(spark, hotel_totals),
            lambda: write_clean_bookings(cleaned, self.output / "clean_bookings"),
        )
        log.info(
            "idle days, check-in reports and clean bookings are in %s", self.output.path
        )

    def _write_reports(self, spark: SparkSession, hotel_totals: DataFrame) -> None:
        # Read the topic once, so that both reports use the same snapshot of messages.
        hotels = hotel_messages(self.hotel_topic.read(spark))
        counts = hotel_totals.withColumnRenamed("clean_hotel_id", "hotel_id")
        location_counts = (self.output / "checkins_by_place").write(
            checkins_by(counts, hotels, *LOCATION_COLUMNS)
        )
        for location_col in LOCATION_COLUMNS:
            report = location_counts.groupBy(location_col).agg(
                F.sum("checkin_count").alias("checkin_count")
            )
            (self.output / f"checkins_by_{location_col}").write(report)

    def report(self, spark: SparkSession, location_col: str) -> DataFrame:
        """Read the saved check-in report for 'city' or 'country'."""
        report_files = self.output / f"checkins_by_{location_col}"
        return report_files.read(spark, f"{location_col} string, checkin_count bigint")

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return both reports and monthly clean booking counts as `section`, `label`, `total`."""
        reports = [
            self.report(spark, location_col).select(F.lit(location_col), "*")
            for location_col in LOCATION_COLUMNS
        ]
        month = F.when(
            F.col("date_year").isNotNull(), F.format_string("%04d-%02d", *PARTITION)
        )
        monthly_counts = (
            read_clean_bookings(spark, self.output / "clean_bookings")
            .groupBy(PARTITION)
            .count()
            .select(F.lit("clean"), month, "count")
        )
        return union_all(
            df.toDF("section", "label", "total") for df in [*reports, monthly_counts]
        )
