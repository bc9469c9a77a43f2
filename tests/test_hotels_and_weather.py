"""Test the output written by the hotel and weather jobs."""

from pyspark.sql import functions as F

from staylens import schemas
from staylens.hotels import register
from staylens.sources.batch_folder import BatchFolder
from staylens.sources.topics import MessageTable
from staylens.weather import messages, series, storage
from tests.comparison import assert_rows, list_data_files, collect_rows


def test_every_csv_line_is_accepted_or_quarantined_unchanged(spark, awkward, work):
    lines = awkward.read("hotel_lines")
    accepted = register.load_hotel_lines(lines, work / "hotel", work / "rejects")
    assert_rows(
        (work / "rejects").read(spark),
        collect_rows(lines.join(accepted, "line_id", "anti")),
    )


def test_hotel_upsert_is_idempotent(spark, awkward, work):
    lines = awkward.read("hotel_lines")
    versions = BatchFolder(spark, work / "register", register.MERGED_HOTEL_SCHEMA)
    first = register.upsert_hotel_lines(
        awkward.read("hotels"), lines, versions, work / "rejects"
    )
    second = register.upsert_hotel_lines(first, lines, versions, work / "rejects")

    assert_rows(second.drop("outcome"), collect_rows(first.drop("outcome")))
    assert_rows(second.select("outcome").distinct(), [("kept",), ("unchanged",)])


def test_partition_overwrite_leaves_other_dates_untouched(spark, table, work):
    def write_readings(*readings: tuple) -> None:
        rows = [{"wthr_date": day, "avg_tmpr_c": celsius} for day, celsius in readings]
        storage.overwrite_date_partitions(table(schemas.WEATHER, rows), work.output)

    write_readings(
        ("2016-10-01", 1.0), ("2016-10-02", 2.0), ("2016-10-02", 2.5), (None, 3.0)
    )
    first_day_files = list_data_files(work / "wthr_date=2016-10-01")
    for _ in range(2):
        write_readings(("2016-10-02", 20.0), ("", 30.0), ("2016-10-04", 40.0))

    assert list_data_files(work / "wthr_date=2016-10-01") == first_day_files
    assert_rows(
        storage.read_date_partitions(spark, work.output).select(
            "wthr_date", "avg_tmpr_c"
        ),
        [("2016-10-01", 1.0), ("2016-10-02", 20.0), (None, 30.0), ("2016-10-04", 40.0)],
    )


def test_weather_feed_daily_means_match_source_files(spark, awkward, work):
    weather = awkward.read("weather")
    topic = MessageTable(work / "feed")
    messages.publish_as_feed(weather, topic, work / "unplaced")

    from_files = series.daily_weather(weather).select(
        F.col("weather_date").cast("string").alias("weatherDate"),
        series.cell_to_geohash(),
        "mean_c",
    )
    from_feed = messages.daily_means(topic.read(spark)).join(
        from_files, "weatherDate", "semi"
    )
    assert_rows(from_feed, collect_rows(from_files))
    assert (
        topic.read(spark).count() + (work / "unplaced").read(spark).count()
        == weather.count()
    )
