"""Test session settings and scratch storage."""

from contextlib import ExitStack
from dataclasses import replace
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest

from staylens.scratch import IterationCheckpoint, materialize, scratch_root
from staylens.session import preferred_settings, required_settings, run_concurrently
from staylens.sources import paths

SETTING = "spark.sql.files.maxRecordsPerFile"


def fake_cluster_session(settings: dict) -> SimpleNamespace:
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={"spark.master": "yarn", **settings}, sparkContext=context
    )


def test_scratch_root_uses_configured_checkpoint_dir():
    session = fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/scratch/"})
    assert scratch_root(session) == "hdfs:///shared/scratch"


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_root(fake_cluster_session({}))


def test_materialized_rows_are_read_from_scratch_files(spark):
    materialized = materialize(spark.range(5), "numbers")
    assert materialized.count() == 5
    assert all(
        Path(scratch_root(spark)).name in file for file in materialized.inputFiles()
    )


def test_iteration_checkpoint_retains_only_latest_table(spark):
    checkpoint = IterationCheckpoint("numbers")
    first = checkpoint.store(spark.range(5))
    first_file = first.inputFiles()[0]
    assert checkpoint.store(first.filter("id > 0")).count() == 4 and not paths.exists(
        spark, first_file
    )


def test_preferred_setting_persists_until_last_overlapping_context_exits(spark):
    with ExitStack() as stack:
        with preferred_settings(spark, {SETTING: "1"}):
            stack.enter_context(preferred_settings(spark, {SETTING: "1"}))
        assert spark.conf.get(SETTING, None) == "1"
    assert spark.conf.get(SETTING, None) is None


def test_make_temporary_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        paths.make_temporary_folder(spark, str(tmp_path))


def test_required_settings_override_user_config_and_preferred_settings_do_not(spark):
    session = spark.newSession()
    with preferred_settings(session, {SETTING: "1"}):
        assert session.conf.get(SETTING) == "1"
    assert session.conf.get(SETTING, None) is None

    session.conf.set(SETTING, "2")
    with preferred_settings(session, {SETTING: "1"}):
        assert session.conf.get(SETTING) == "2"
    with required_settings(session, {SETTING: "1"}):
        assert session.conf.get(SETTING) == "1"
    assert session.conf.get(SETTING) == "2"


def test_concurrent_streams_have_isolated_settings(spark, work):
    (work / "inbox").write(spark.range(1))
    stream = (work / "inbox").stream(spark, "id bigint")
    observed = {}

    def run_stream(value: str) -> None:
        def record_setting(batch_df, _):
            observed[value] = batch_df.sparkSession.conf.get(SETTING)

        runner = replace(work.runner(value), settings={SETTING: value})
        runner.on_new_rows(stream, record_setting).awaitTermination()

    run_concurrently(spark, *(partial(run_stream, value) for value in "1234"))

    assert observed == {value: value for value in "1234"}
    assert spark.conf.get(SETTING, None) is None


def test_run_concurrently_preserves_result_order_and_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(1).count, lambda: 1 / 0)
