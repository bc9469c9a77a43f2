"""Streaming sinks write each batch exactly once and never expose a partial batch."""

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from staylens.sources import paths
from staylens.sources.batch_folder import BatchFolder
from staylens.sources.buckets import BatchKeys
from staylens.sources.keyed_table import KeyedTable, SummaryTable
from tests.comparison import assert_rows, list_data_files

KEY_VALUE_SCHEMA = "key int, value bigint"


def test_write_skips_replayed_batch(spark, table, work):
    folder = BatchFolder(spark, work.output, KEY_VALUE_SCHEMA)
    assert folder.latest().isEmpty() and folder.read().isEmpty()
    for batch_id, value in [(0, 10), (1, 11), (1, 99)]:
        folder.write(table(KEY_VALUE_SCHEMA, [(1, value)]), batch_id)
    assert_rows(folder.read(), [(1, 10, 0), (1, 11, 1)])
    assert_rows(folder.latest(), [(1, 11)])


def test_latest_returns_previous_batch_after_failed_write(spark, table, work):
    folder = BatchFolder(spark, work.output, KEY_VALUE_SCHEMA)
    folder.write(table(KEY_VALUE_SCHEMA, [(1, 10)]), 0)
    failing_df = spark.range(8).selectExpr("1 AS key", "1 DIV (id - 7) AS value")

    with pytest.raises(PySparkException):
        folder.write(failing_df, 1)
    assert_rows(folder.latest(), [(1, 10)])

    folder.write(table(KEY_VALUE_SCHEMA, [(1, 11)]), 1)
    assert_rows(folder.latest(), [(1, 11)])


def test_stream_reads_rows_exactly_once_after_interrupted_write(
    spark, work, monkeypatch
):
    def simulate_crash(*_):
        raise KeyboardInterrupt

    def consume_and_count() -> int:
        work.runner("reader").append(
            folder.stream(), work / "consumed"
        ).awaitTermination()
        return (work / "consumed").read(spark, "id bigint").count()

    folder = BatchFolder(spark, work / "published", "id bigint")
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(paths, "move", simulate_crash)
        folder.write(spark.range(10), 0)
    assert consume_and_count() == 0

    # Simulate a non-atomic object store move that is interrupted after the first file.
    first_file = next(Path(folder.files.path).glob("_*/part-*"))
    paths.make_folder(spark, folder.location(0).path)
    paths.move(spark, str(first_file), f"{folder.location(0).path}/{first_file.name}")
    assert 0 < consume_and_count() < 10 and not folder.has(0)

    folder.write(spark.range(10), 0)
    assert consume_and_count() == 10 and folder.has(0)

    Path(folder.location(0).path, "_SUCCESS").unlink()
    folder.write(spark.range(10), 0)
    assert consume_and_count() == folder.latest().count() == 10


def test_single_row_batch_reads_and_writes_only_one_bucket(spark, table, work):
    target = SummaryTable(
        spark, work.output, KEY_VALUE_SCHEMA, {"value": F.sum}, bucket_by="key"
    )
    target.add(spark.range(10_000).selectExpr("int(id) AS key", "id AS value"), 0)
    initial_files = list_data_files(work.output)
    target.add(table(KEY_VALUE_SCHEMA, [(7, 1)]), 1)
    (new_file,) = list_data_files(work.output) - initial_files

    other_bucket_files = [
        file for file in initial_files if file.parent.name != new_file.parent.name
    ]
    for file in other_bucket_files:
        Path(work.output.path, file).write_text(
            "deliberately corrupted, so it must not be read"
        )
    assert len(other_bucket_files) == len(initial_files) - 1 >= 3
    assert_rows(target.groups_touched_by(1), [(7, 8)])


def test_upsert_replaces_all_rows_for_key_across_bucket_counts(spark, table, work):
    batches = [[(1, 1), (1, 2), (2, 3)], [(1, 4), (1, 4)], [(3, 5), (2, 6)]]
    for batch_id, num_partitions in enumerate((8, 1, 32)):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        target = KeyedTable(
            session, work.output, KEY_VALUE_SCHEMA, ["key"], bucket_by="key"
        )
        target.upsert(table(KEY_VALUE_SCHEMA, batches[batch_id]), batch_id)
    assert_rows(
        target.matching(BatchKeys(spark.range(3), "id")), [(1, 4), (1, 4), (2, 6)]
    )


def test_max_files_limits_output_file_count(spark, work):
    folder = BatchFolder(spark, work.output, "id bigint", max_files=1)
    folder.write(spark.range(100, numPartitions=4), 0)
    assert len(list(Path(folder.location(0).path).glob("*.parquet"))) == 1


def test_keyed_table_matches_reference_dict_across_compactions(spark, table, work):
    rng, expected, versions = random.Random(1), {}, []
    target = KeyedTable(spark, work.output, KEY_VALUE_SCHEMA, ["key"], compact_every=3)
    for batch_id in range(8):
        changes = {
            key: rng.randrange(-3, 9) for key in rng.sample([None, *range(7)], 4)
        }
        target.upsert(
            table(KEY_VALUE_SCHEMA, changes.items()),
            batch_id,
            delete_if=F.col("value") < 0,
        )
        expected = {
            key: value for key, value in (expected | changes).items() if value >= 0
        }
        versions.append(expected)
    for batch_id, version in enumerate(versions):
        assert_rows(target.read(up_to=batch_id), version.items())


def test_small_batches_compact_large_table_less_often_than_small_table(
    spark, table, work
):
    def upsert_and_list_snapshots(num_rows: int) -> list[str]:
        folder = work / str(num_rows)
        target = KeyedTable(spark, folder, KEY_VALUE_SCHEMA, ["key"], compact_every=2)
        target.upsert(
            spark.range(num_rows).selectExpr("int(id) AS key", "xxhash64(id) AS value"),
            0,
        )
        for batch_id in range(1, 6):
            target.upsert(table(KEY_VALUE_SCHEMA, [(0, batch_id)]), batch_id)
        assert target.read().count() == num_rows
        assert_rows(target.read(where=F.col("key") == 0), [(0, 5)])
        return sorted(
            snapshot.name for snapshot in Path(folder.path, "copies").iterdir()
        )

    assert upsert_and_list_snapshots(10) == ["batch_id=1", "batch_id=3", "batch_id=5"]
    assert upsert_and_list_snapshots(3_000_000) == ["batch_id=4"]


def test_read_ignores_incomplete_snapshot(spark, table, work):
    target = KeyedTable(spark, work.output, KEY_VALUE_SCHEMA, ["key"], compact_every=2)
    for batch_id in range(2):
        target.upsert(table(KEY_VALUE_SCHEMA, [(batch_id, 1)]), batch_id)
    for file in Path(work.output.path, "copies", "batch_id=1").iterdir():
        file.unlink()

    target.upsert(table(KEY_VALUE_SCHEMA, [(2, 1)]), 2)

    assert_rows(target.read(up_to=1), [(0, 1), (1, 1)])
    assert_rows(target.read(), [(0, 1), (1, 1), (2, 1)])


def test_batch_commits_when_success_markers_are_disabled(spark, work):
    session = spark.newSession()
    session.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    folder = BatchFolder(session, work.output, "id bigint")
    folder.write(session.range(3), 0)
    assert folder.latest().count() == 3


def test_replace_deletes_only_stale_keys_missing_from_new_rows(spark, table, work):
    target = KeyedTable(spark, work.output, KEY_VALUE_SCHEMA, ["key"])
    target.upsert(table(KEY_VALUE_SCHEMA, [(1, 1), (2, 2), (3, 3)]), 0)
    target.replace(
        target.read().filter("key < 3"), table(KEY_VALUE_SCHEMA, [(2, 20), (4, 40)]), 1
    )
    assert_rows(target.read(), [(2, 20), (3, 3), (4, 40)])


def test_summary_table_adds_each_batch_exactly_once(spark, table, work):
    target = SummaryTable(
        spark, work.output, KEY_VALUE_SCHEMA, {"value": F.sum}, 2, bucket_by="key"
    )
    batches = [{1: 1, None: 2}, {1: 10, 2: 5}, {2: 50, 3: 7}]
    for batch_id in (0, 1, 1, 2, 2):
        target.add(table(KEY_VALUE_SCHEMA, batches[batch_id].items()), batch_id)
    assert_rows(target.read(), sum(map(Counter, batches), Counter()).items())
    assert_rows(target.groups_touched_by(2), [(2, 55), (3, 7)])


def test_many_changed_keys_in_small_files_are_not_broadcast(spark, work, capsys):
    target = KeyedTable(
        spark, work.output, "hotel int, day int, value int", ["hotel", "day"]
    )
    keys_df = spark.range(500_000).selectExpr(
        "int(id / 500) AS hotel", "int(id % 500) AS day"
    )
    for batch_id in range(3):
        target.upsert(
            keys_df.withColumn("value", F.lit(batch_id)).filter("day >= value"),
            batch_id,
        )
    current_df = target.read()
    current_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert_rows(
        current_df.groupBy("value").count(), [(0, 1000), (1, 1000), (2, 498_000)]
    )


def test_inserted_keys_avoid_sort_merge_join_and_remain_updatable(
    spark, table, work, capsys
):
    target = KeyedTable(spark, work.output, KEY_VALUE_SCHEMA, ["key"])
    target.upsert(table(KEY_VALUE_SCHEMA, [(-1, 0), (None, 0)]), 0)
    target.upsert(
        spark.range(500_000).selectExpr("int(id) AS key", "1L AS value"), 1, new_if=True
    )
    target.upsert(
        table(KEY_VALUE_SCHEMA, [(7, 2), (None, None)]), 2, delete_if=F.isnull("value")
    )
    target.upsert(table(KEY_VALUE_SCHEMA, [(None, 3)]), 3, new_if=True)
    current_df = target.read()
    current_df.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
    assert_rows(
        current_df.groupBy("value").count(), [(0, 1), (1, 499_999), (2, 1), (3, 1)]
    )
