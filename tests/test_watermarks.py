"""What streams drop, what they forget, and how they count by the clock."""

import json
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import functions as F

from staylens import schemas
from staylens.functions.stays import STAY_COUNT_COLUMNS, STAY_TYPES
from staylens.operators.shards import SHARD_COL
from staylens.sources.lines import stream_lines
from staylens.sources.topics import MessageTable
from staylens.stays import queries
from staylens.stays.recent_weather import (
    END_OF_STREAM,
    matchable_means,
    message_coverage_spans,
)
from staylens.stays.stages import start_recent_weather
from staylens.ticks import feed, windows
from staylens.weather.messages import encode_averages
from tests.comparison import assert_matches_sql, assert_rows, collect_rows


def test_the_interval_join_forgets_rows_and_reports_unmatched_ones_once_complete(
    spark, table, work
):
    def message(day: int, cell: str) -> dict:
        sent = datetime(2016, 1, 1, tzinfo=UTC) + timedelta(day)
        value = json.dumps({"id": day, "geoHash": cell}).encode()
        return {
            "msg_offset": day,
            "msg_partition": 0,
            "msg_time": sent,
            "msg_value": value,
        }

    sent = [message(0, "u4pr"), message(1, "gcpv"), message(200, "u4pr")]
    means = [
        (str(date(2016, 1, 1) + timedelta(day)), "u4pr", 5.0)
        for day in (-1, 0, 29, 30, 200)
    ]
    (work / "hotels").write(table(schemas.MESSAGE, sent))
    topics = MessageTable(work / "hotels"), MessageTable(work / "means")
    topics[1].publish(encode_averages(table(schemas.WEATHER_AVERAGE, means)))

    def pairs_until(day: date):
        counting = {
            "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"
        }
        runner = replace(work.runner("pairs"), settings=counting)
        stream = start_recent_weather(
            spark, *topics, work / "pairs", runner, 30, day, 1
        )
        stream.awaitTermination()
        held = [
            operator.numRowsTotal for operator in stream.lastProgress.stateOperators
        ]
        return (work / "pairs").read(spark).select("idPk", "weatherDate"), held

    pairs, held = pairs_until(date(2016, 7, 19))
    expected = [(0, "2016-01-01"), (0, "2016-01-30"), (1, None)]
    assert_rows(pairs, expected)
    assert held == [len(sent[-1:]), len(means[-1:])]
    assert_rows(pairs_until(date(2016, 7, 20))[0], [*expected, (200, "2016-07-19")])


def test_a_mean_is_matchable_if_a_message_reaches_it_or_may_still_come(table):
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    tick = timedelta(microseconds=1)
    reach = timedelta(7)
    starts = [epoch + timedelta(day) for day in (-14, -14, 3, 5, 14, 27)]
    cells = {"before": -tick, "at": 0 * tick, "after": tick}
    sent = [(cell, start + shift) for cell, shift in cells.items() for start in starts]
    means = [
        (cell, epoch + timedelta(day))
        for cell in (*cells, "")
        for day in range(-20, 45)
    ]
    until = epoch + timedelta(40)

    spans = message_coverage_spans(
        table("geoHash string, msg_time timestamp", sent), reach.days
    )
    timed = table("geoHash string, day timestamp", means).withColumn(
        "micros", F.unix_micros("day")
    )
    expected = [
        (cell, day.replace(tzinfo=None))
        for cell, day in means
        if day >= until
        or any(cell == place and time <= day < time + reach for place, time in sent)
    ]
    assert_rows(
        matchable_means(timed, spans, reach.days, until.date()).drop("micros"), expected
    )


def test_the_interval_join_stores_no_mean_that_cannot_match(spark, table, work):
    def message(offset: int, **fields) -> dict:
        sent = datetime(2016, 1, 1, tzinfo=UTC)
        value = json.dumps(fields).encode()
        return {
            "msg_offset": offset,
            "msg_partition": 0,
            "msg_time": sent,
            "msg_value": value,
        }

    def run(until: date, *means: tuple):
        topics[1].publish(encode_averages(table(schemas.WEATHER_AVERAGE, means)))
        stream = start_recent_weather(
            spark, *topics, work / "rows", work.runner("rows"), 30, until
        )
        stream.awaitTermination()
        return stream

    hotels = [(1, "a"), (1, "a"), (2, None), (None, "a")]
    sent = [
        message(number, id=hotel, geoHash=cell)
        for number, (hotel, cell) in enumerate(hotels)
    ]
    (work / "hotels").write(table(schemas.MESSAGE, sent))
    topics = MessageTable(work / "hotels"), MessageTable(work / "means")
    days = "2015-12-31", "2016-01-01", "n/a", None
    first = run(
        date(2016, 1, 10),
        *((day, cell, 5.0) for day in days for cell in ("a", "b", None))
    )
    assert (
        sum(batch.stateOperators[-1].numRowsRemoved for batch in first.recentProgress)
        == 1
    )

    # Messages that the topic has expired are still in the state, and meet later means.
    (work / "hotels").write(table(schemas.MESSAGE, []))
    run(END_OF_STREAM, ("2016-01-20", "a", 5.0))
    matches = [
        (offset, day) for offset in (0, 1) for day in ("2016-01-01", "2016-01-20")
    ]
    stored = (work / "rows").read(spark)
    assert_rows(stored.select("msg_offset", "weatherDate"), [*matches, (2, None)])


def test_a_join_that_started_on_empty_input_still_spreads_a_hot_key(spark, work):
    rows = spark.range(1000).withColumn("cell", F.lit("hot"))
    work.runner("join").hot_keys(rows.limit(0), "cell", least_shards=4)
    resumed = work.runner("join").hot_keys(rows, "cell", least_shards=9)
    assert resumed.deal(rows, "id").select(SHARD_COL).distinct().count() == 4


def test_counts_by_clock_add_up_to_those_of_all_bookings(spark, awkward_dir):
    counts = queries.stay_counts_clock_window_stream(spark, awkward_dir, "2 minutes")
    flags = queries.booking_stay_types(spark, awkward_dir).dropna(subset="hotel_id")

    expected = collect_rows(flags.groupBy("hotel_id").sum(*STAY_TYPES))
    assert_rows(counts.groupBy("hotel_id").sum(*STAY_COUNT_COLUMNS), expected)
    now = datetime.now(UTC).replace(tzinfo=None)
    for start, seen in collect_rows(counts.select("window_start", "last_seen")):
        assert start.minute % 2 == start.second == 0
        assert start <= seen < start + timedelta(minutes=2) and now - seen < timedelta(
            minutes=10
        )


def test_one_clock_window_holds_the_whole_final_state_of_a_backlog(spark, awkward_dir):
    windowed = queries.final_stay_state_clock_window_stream(spark, awkward_dir)
    assert windowed.select("window_start").distinct().count() == 1
    assert_matches_sql(
        windowed.drop("window_start"), "final_stay_state_stream", awkward_dir
    )


def test_a_stream_with_an_interval_keeps_running_and_forgets_closed_windows(
    spark, tmp_path, work
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    totals = windows.window_totals(feed.parse_ticks(stream_lines(spark, str(inbox))))
    stored = windows.totals_table(spark, work.output)

    stream = windows.start_totals(
        totals, stored, work.runner("totals", "100 milliseconds")
    )
    try:
        for number, line in enumerate(["1000,A,1", "25000,A,2", "26000,A,4\n2000,A,8"]):
            (tmp_path / "next").write_text(line)
            (tmp_path / "next").rename(inbox / str(number))
            while not stored.has(number):
                stream.processAllAvailable()
        stream.processAllAvailable()
    finally:
        stream.stop()

    assert_rows(
        stored.read().select(F.second("window_start"), "total"), [(0, 1.0), (20, 6.0)]
    )
    states = [
        state for batch in stream.recentProgress for state in batch.stateOperators
    ]
    assert sum(state.numRowsRemoved for state in states) >= 1
