"""End-to-end CLI tests, including reruns and new input arriving between runs."""

import shlex
import shutil

import pytest
from staylens.bookings.by_month import month_partitioned_folder
from staylens.cli import main
from staylens.plans.booking_batch import BookingBatchJob
from staylens.sources.files import Files
from staylens.sources.topics import MESSAGE_ORDER, MessageTable
from staylens.streaming.workspace import Workspace
from staylens.ticks.windows import totals_table
from tests.comparison import assert_matches_sql, assert_rows, list_data_files


@pytest.fixture
def run(spark):
    return lambda *parts: main(shlex.split(" ".join(parts)), spark)


def test_batch_job_runs_on_avro_with_args_file(
    spark, run, awkward, awkward_dir, tmp_path, capsys
):
    bookings = Files(f"{tmp_path}/bookings", "avro")
    output = Files(f"{tmp_path}/out", "avro")
    bookings.write(awkward.read("bookings"))
    (tmp_path / "batch.args").write_text(
        f"--bookings '{bookings.path}/*.avro' --bookings-format avro  # as delivered\n"
        f"--hotel-topic {awkward.files('hotel_topic').path}\n"
    )

    for _ in range(2):
        run(
            f"booking-batch @{tmp_path}/batch.args --output {output.path} --format avro"
        )

    job = BookingBatchJob(bookings, awkward.topic("hotel_topic"), output)
    assert_matches_sql(job.summary(spark), "booking_batch_job", awkward_dir)
    assert "Alba" in capsys.readouterr().out


def test_warehouse_setup_is_idempotent_and_tables_can_be_published(
    spark, run, awkward, tmp_path
):
    # The hotel list is synthetic.
    (tmp_path / "hotels.csv").write_text(
        'Id,Name\n2,"Inn, Old",XA,Alba,,1,2\n1,Lodge,,,,NA,NA\n'
    )
    weather = awkward.read("weather")
    location = f"{tmp_path}/warehouse"
    for _ in range(2):
        run(
            f"warehouse --database stays --location {location} --hotel-csv {tmp_path}/hotels.csv",
            f"--bookings {awkward.files('bookings').path}",
            f"--weather {awkward.files('weather').path}",
        )
    assert_rows(
        spark.sql("SELECT hotel_name FROM stays.hotel"), [("Inn, Old",), ("Lodge",)]
    )
    assert spark.table("stays.weather_opt").count() == weather.count()

    run(f"publish-hotels --hotels {location}/hotel --size 1 --topic {tmp_path}/hotels")
    run(
        f"publish-weather-day --weather {location}/weather_opt",
        f"--day 2016-12-24 --topic {tmp_path}/day",
    )
    hotel_topic, weather_topic = (
        MessageTable(Files(f"{tmp_path}/{name}")) for name in ("hotels", "day")
    )
    assert_rows(
        hotel_topic.read(spark).select("msg_value"),
        [(b'{"id":1,"hotel_name":"Lodge"}',)],
    )
    assert (
        weather_topic.read(spark).count()
        == weather.filter("wthr_date = '2016-12-24'").count()
        > 0
    )


def test_weather_rows_are_published_or_rejected(spark, run, awkward, work):
    feed, rejects = work / "feed", work / "rejects"
    run(
        f"publish-weather-feed --weather {awkward.files('weather').path}",
        f"--topic {feed.path} --rejects {rejects.path}",
    )
    assert (
        feed.read(spark).count() + rejects.read(spark).count()
        == awkward.read("weather").count()
    )


def test_tick_totals_resume_from_checkpoint_with_new_input(spark, run, tmp_path, work):
    input_dir = tmp_path / "lines"
    input_dir.mkdir()
    for name, text in {"first": "1000,A,1.5\nbroken\n", "second": "2000,B,2\n"}.items():
        (input_dir / name).write_text(text)
        run(
            f"tick-totals --lines {input_dir}",
            f"--output {work.output.path} --checkpoint {work.checkpoints}",
        )
    assert_rows(totals_table(spark, work.output).read().select("total"), [(3.5,)])


def test_tick_totals_default_to_console_sink(spark, run, tmp_path, work):
    (tmp_path / "ticks.txt").write_text("1000,A,1.5\n")
    console_runner = work.runner("console")
    run(
        f"tick-totals --lines {tmp_path}/ticks.txt --checkpoint {console_runner.checkpoint}"
    )
    assert console_runner.batches_done(spark) == 1


def test_named_query_accepts_parameters(spark, run, awkward_dir, work):
    run(
        f"query publish_hotel_sample --set size=2 --data {awkward_dir} --output {work.output.path}"
    )
    assert_rows(work.output.read(spark).select("id"), [(1,), (2,)])


def test_named_stream_resumes_from_work_dir(spark, run, awkward, awkward_dir, tmp_path):
    landing_dir = tmp_path / "data" / "bookings.parquet"
    landing_dir.mkdir(parents=True)
    for file in list_data_files(awkward.files("bookings")):
        shutil.copy(awkward.files("bookings").path / file, landing_dir)
        run(
            f"query booking_dedup_stream --data {landing_dir.parent}",
            f"--set work_dir={tmp_path}/work --output {tmp_path}/result",
        )

    assert (
        Workspace.open(spark, f"{tmp_path}/work").runner("distinct").batches_done(spark)
        == 3
    )
    assert_matches_sql(
        Files(f"{tmp_path}/result").read(spark), "booking_dedup_stream", awkward_dir
    )
