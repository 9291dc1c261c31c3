from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from lendgauge.concurrency import run_concurrently
from lendgauge.errors import LendgaugeError, NotPublishedError
from lendgauge.functions.literals import create_literal_df
from lendgauge.sources import scratch
from lendgauge.sources.files import FileSystem
from lendgauge.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    materialize_with_totals,
)
from tests.conditions import jobs_started


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_literal_df(spark, pairs, "key int, value string")


def test_publish_updates_current_version_and_keeps_previous_readable(warehouse, rows):
    dataset = warehouse.dataset("things")
    first_version = dataset.publish({"a": rows((1, "old"))}, notes={"origin": "test"})
    dataset.publish({"a": rows((1, "new")), "b": rows()})
    assert {name: df.collect() for name, df in dataset.current().tables().items()} == {
        "a": [(1, "new")],
        "b": [],
    }
    assert dataset.version(first_version.name).table("a").collect() == [(1, "old")]
    assert dataset.version(first_version.name).notes == {"origin": "test"}


def test_failed_publish_leaves_dataset_unchanged(warehouse, rows):
    dataset = warehouse.dataset("things")
    dataset.publish({"a": rows((1, "old"))})
    failing_df = rows((1, "x")).selectExpr("int(raise_error('disk on fire')) as key")
    with pytest.raises(PySparkException, match="disk on fire"):
        dataset.publish({"a": rows((1, "new")), "b": failing_df})
    assert dataset.current().table("a").collect() == [(1, "old")]
    assert dataset.n_versions() == 1


def test_reading_unpublished_dataset_raises(warehouse):
    with pytest.raises(NotPublishedError):
        warehouse.dataset("things").current()


def test_totals_are_computed_during_write_even_for_empty_input(spark, rows):
    with jobs_started(spark) as jobs:
        materialized_df, totals = materialize_with_totals(
            rows((1, "a"), (2, None)), "test", n="count(value)", top="max(key)"
        )
    assert totals == {"n": 1, "top": 2} and len(jobs) == 1
    empty_df = materialized_df.groupBy("key").count().filter("false")
    assert materialize_with_totals(empty_df, "test", n="count(*)", top="max(key)")[
        1
    ] == {"n": 0, "top": None}


def test_materialize_writes_to_shared_checkpoint_dir(spark, rows):
    materialized_df = materialize(rows((1, "a")), "test")
    assert materialized_df.collect() == [(1, "a")]
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in path
        for path in materialized_df.inputFiles()
    )


def test_temporary_materialization_deletes_only_tables_created_in_scope(spark, rows):
    outer_df = materialize(rows((1, "a")), "test")
    with scratch.materialized_briefly(rows((2, "b")), "test") as temp_df:
        [derived_df] = run_concurrently(spark, lambda: materialize(temp_df, "test"))
        assert derived_df.collect() == [(2, "b")]
    assert not any(
        FileSystem(spark, file).exists(file)
        for file in temp_df.inputFiles() + derived_df.inputFiles()
    )
    assert materialize(outer_df, "test").count() == 1


def test_cluster_without_checkpoint_dir_does_not_fall_back_to_local_dir(
    monkeypatch, tmp_path
):
    monkeypatch.setattr(scratch, "_single_machine_folder", str(tmp_path))
    spark_context = SimpleNamespace(
        master="local-cluster[2,1,1024]", getCheckpointDir=lambda: None
    )
    with pytest.raises(LendgaugeError, match=CHECKPOINT_SETTING):
        scratch.new_scratch_path(
            SimpleNamespace(sparkContext=spark_context, conf={}), "test"
        )
