"""Tests that compaction between micro-batches neither loses nor duplicates rows."""

import math

import pytest
from staylens.sources import paths
from staylens.sources.compacting_folder import CompactingFolder
from tests.comparison import assert_rows, list_data_files

ROW = "id bigint, part int"
ROWS = [(row_id, [None, 1, 1, 2][row_id % 4]) for row_id in range(60)]


@pytest.fixture
def folder(spark, table, work) -> CompactingFolder:
    """Return a folder with three batches of small files. One partition needs no compaction."""
    compacting_folder = CompactingFolder(spark, work.output.path, ROW, ["part"])
    for batch_id, rows in enumerate([ROWS[:30], ROWS[30:], [(60, 3)]]):
        compacting_folder.append(table(ROW, rows).repartition(3), batch_id)
    return compacting_folder


def test_compaction_minimizes_files_per_partition_and_is_idempotent(
    table, folder, work
):
    files_before = list_data_files(work.output)
    folder.compact(rows_per_file=20)
    files_after = list_data_files(work.output)

    expected_row_counts = [(None, 15), (1, 20), (1, 10), (2, 15), (3, 1)]
    assert_rows(folder.files().select("part", "rows"), expected_row_counts)
    assert len(files_after) == 5 and [
        file.parts[0] for file in files_before & files_after
    ] == ["part=3"]

    folder.append(table(ROW, ROWS[30:]), 1)
    folder.compact(rows_per_file=20)
    assert list_data_files(work.output) == files_after
    assert_rows(folder.read(), [*ROWS, (60, 3)])


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, folder, work, monkeypatch
):
    def move_then_interrupt(*args):
        original_move(*args)
        raise KeyboardInterrupt

    original_move = paths.move
    files_before = list_data_files(work.output)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(paths, "move", move_then_interrupt)
        folder.compact(rows_per_file=100)

    restarted = CompactingFolder(spark, folder.path, ROW, ["part"])
    assert_rows(restarted.read(), [*ROWS, (60, 3)])
    restarted.compact(rows_per_file=100)
    assert_rows(restarted.read(), [*ROWS, (60, 3)])
    assert restarted.files().count() == 4
    assert len(restarted.superseded()) == 6 and files_before <= list_data_files(
        work.output
    )
