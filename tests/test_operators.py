"""Test that skew-aware operators match plain window, join or loop implementations."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from staylens.operators import ordered
from staylens.operators.as_of import as_of_join
from staylens.operators.frequent import merge_counts
from staylens.operators.joins import (
    fan_out_join,
    lookup_join,
    null_safe_join,
    stream_lookup_join,
)
from staylens.operators.rows import repeat_rows, top_n_per_key
from staylens.operators.shards import SHARD_COL, HotKeys
from staylens.streaming.backlog import append_and_read
from tests.comparison import assert_rows, collect_rows, collect_values

HOT_KEY = 0


def skewed_keys(count: int, seed: int = 1) -> list[int]:
    rng = random.Random(seed)
    return [HOT_KEY if i % 3 == 0 else rng.randrange(1, 40) for i in range(count)]


@pytest.fixture(scope="module")
def readings(table):
    rng = random.Random(2)
    times = rng.sample(range(10_000), 6000)
    values = [rng.choice([None, rng.randrange(-99, 99)]) for _ in times]
    return table("key int, time int, value int", zip(skewed_keys(6000), times, values))


@pytest.mark.parametrize(
    "running, plain",
    [
        (
            ordered.last_of,
            lambda window: F.last("value", ignorenulls=True).over(window),
        ),
        (ordered.max_of, lambda window: F.max("value").over(window)),
        (ordered.sum_of, lambda window: F.zeroifnull(F.sum("value").over(window))),
    ],
    ids=["last", "max", "sum"],
)
def test_running_aggregates_match_window_functions(readings, running, plain):
    sliced = ordered.with_balanced_slices(readings, ["key"], ["time"])
    many_slices = sliced.withColumn(ordered.SLICE_COL, F.floor(F.col("time") / 50))
    window = (
        Window.partitionBy("key")
        .orderBy("time")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = collect_rows(readings.select("time", plain(window)))
    for df in (sliced, many_slices):
        result = ordered.with_preceding_aggregate(
            df, ["key"], ["time"], "so_far", running(F.col("value"))
        )
        assert_rows(result.select("time", "so_far"), expected)


def test_balanced_slices_split_duplicate_rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    duplicates = session.range(8000, numPartitions=16).selectExpr(
        "1 AS key", "id * 0 AS time"
    )

    sizes = (
        ordered.with_balanced_slices(duplicates, ["key"], ["time"])
        .groupBy(ordered.SLICE_COL)
        .count()
    )
    row_numbers = ordered.with_row_number(
        duplicates, ["key"], ["time"], "number"
    ).select("number")

    assert max(collect_values(sizes.select("count"))) <= 2000
    assert sorted(collect_values(row_numbers)) == list(range(1, 8001))


@pytest.mark.parametrize(
    "short_history", [0, 6, 1000], ids=["merged", "mixed", "searched"]
)
def test_as_of_join_matches_latest_event_at_or_before_row_time(table, short_history):
    rng = random.Random(3)
    events = [(key, rng.randrange(30), seq) for seq, key in enumerate(skewed_keys(200))]
    rows = [(key, rng.randrange(-2, 32)) for key in skewed_keys(500, seed=4)]
    rows += [(None, 5), (HOT_KEY, None), (99, 5)]

    def find_latest_event(key, time):
        history = [(ts, seq) for event_key, ts, seq in events if event_key == key]
        candidates = [
            (ts, seq) for ts, seq in history if time is not None and ts <= time
        ]
        return max(candidates, default=(None, None))[1]

    joined = as_of_join(
        table("key int, time int", rows),
        table("key int, at int, number int", [*events, (None, 0, -1)]),
        "key",
        "time",
        ["at", "number"],
        short_history,
    )
    expected = [(*row, find_latest_event(*row)) for row in rows]
    assert_rows(joined.select("key", "time", "event.number"), expected)


def test_only_hot_keys_are_sharded_and_shards_are_balanced(readings):
    hot_keys = HotKeys.measure(readings, "key")
    sizes = (
        hot_keys.deal(readings, "time")
        .groupBy("key", SHARD_COL)
        .count()
        .select("count")
    )
    assert list(hot_keys.shards) == [HOT_KEY]
    assert max(collect_values(sizes)) < 600


@pytest.mark.parametrize("shards", [{}, {HOT_KEY: 5, 7: 2}], ids=["whole", "sharded"])
def test_fan_out_join_matches_plain_join(table, readings, shards):
    days = table(
        "key int, day int",
        [(key, day) for key in (HOT_KEY, 7, 8, None) for day in range(3)],
    )
    result = fan_out_join(readings, days, HotKeys("key", shards), ["time"])
    assert_rows(result, collect_rows(readings.join(days, "key")))


@pytest.mark.parametrize("route", ["broadcast", "shuffled", "sharded"])
def test_stream_lookup_matches_batch_join_for_every_strategy(
    spark, table, readings, work, route
):
    names = table(
        "key int, name string", [(HOT_KEY, "hot"), (7, None), (None, "unknown")]
    )
    backlog = (work / "inbox").write(readings)
    joined = stream_lookup_join(
        (work / "inbox").stream(spark, readings.schema),
        names,
        "key",
        backlog if route == "sharded" else None,
        broadcast_bytes=1000 if route == "broadcast" else 10,
    )
    assert_rows(
        append_and_read(joined, work, "joined"),
        collect_rows(readings.join(names, "key")),
    )


def test_lookup_join_allows_aqe_to_split_skewed_partition(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    facts = session.range(30_000, numPartitions=8).selectExpr(
        "if(id < 99, id, 0) AS key", "id"
    )

    joined = lookup_join(facts, facts.groupBy("key").count(), "key")

    assert Counter(row["count"] for row in joined.collect()) == {1: 98, 29_902: 29_902}
    joined.explain()
    assert "skew=true" in capsys.readouterr().out


def test_null_safe_join_matches_null_with_null(table):
    left = table("key int, a int", [(None, 1), (2, 2)])
    right = table("key int, b int", [(None, 10), (3, 30)])
    assert_rows(
        null_safe_join(left, right, ["key"], "left"), [(None, 1, 10), (2, 2, None)]
    )


def test_top_n_per_key_ranks_within_each_key(table):
    df = table("key int, value int", [(1, 5), (1, 9), (1, 7), (None, 1)])
    result = top_n_per_key(df, ["key"], [F.desc("value")], 2, "rank")
    assert_rows(result, [(1, 9, 1), (1, 7, 2), (None, 1, 1)])


def test_repeated_rows_are_numbered_across_chunks(table):
    counts = table("times int", [(0,), (None,), (1,), (8,), (9,)])
    expected = [(repeats, i + 1) for repeats in (1, 8, 9) for i in range(repeats)]
    assert_rows(repeat_rows(counts, "times", "number", chunk=4), expected)


def test_frequent_key_estimates_stay_within_error_bound(table):
    capacity = 10
    schema = "key int, estimate bigint, total bigint"
    batches = [skewed_keys(300, seed) for seed in range(3)] + [[], [77] * 250]
    summary = []
    for batch in batches:
        counts = table("key int, count bigint", Counter(batch).items())
        summary = collect_rows(
            merge_counts(table(schema, summary), counts, "key", capacity)
        )

    exact_counts = Counter(key for batch in batches for key in batch)
    estimates = {key: estimate for key, estimate, _ in summary}
    assert len(summary) <= capacity and {total for *_, total in summary} == {
        exact_counts.total()
    }
    for key, count in exact_counts.items():
        assert 0 <= count - estimates.get(key, 0) <= exact_counts.total() / capacity
