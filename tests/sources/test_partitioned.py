"""Tests for incrementally loaded tables: files read and written, external readers, and crash recovery."""

import re
from itertools import count

import pytest

from lendgauge.errors import NotPublishedError, IncompleteCommitError
from lendgauge.functions.literals import create_literal_df
from lendgauge.sources.files import FileSystem
from lendgauge.sources.partitioned import bucket_count_for_rows
from tests.conditions import (
    list_data_files,
    read_rows_without_spark,
    collect_scan_metrics,
)


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_literal_df(spark, pairs, "key int, value string")


def make_keyed_df(spark, n_rows: int, value: str, step: int = 1):
    return spark.range(0, n_rows, step).selectExpr(
        "int(id) as key", f"'{value}' as value"
    )


def test_upsert_replaces_all_rows_with_matching_keys(warehouse, rows):
    table = warehouse.keyed_table("things", ["key"])
    table.upsert(rows((1, "a"), (1, "b"), (2, "c")))
    table.upsert(rows((1, "d"), (3, "e")))
    assert sorted(table.read().collect()) == [(1, "d"), (2, "c"), (3, "e")]
    assert table.read(keys=rows((1, None), (9, None))).collect() == [(1, "d")]


def test_external_reader_sees_only_current_rows(warehouse, rows):
    table = warehouse.keyed_table("things", ["key"])
    with pytest.raises(NotPublishedError):
        table.read()
    table.upsert(rows())
    assert table.read(keys=rows((1, None))).collect() == []
    table.upsert(rows((1, "old"), (None, "old"), (3, "kept")))
    table.upsert(rows((1, "new"), (None, "new")))
    assert set(read_rows_without_spark(table.location, "key", "value")) == {
        (None, "new"),
        (1, "new"),
        (3, "kept"),
    }


def test_upsert_is_idempotent_per_label(warehouse, rows):
    table = warehouse.keyed_table("things", ["key"])
    for value, label in [
        ("first", "load-11"),
        ("second", "load-1"),
        ("repeated", "load-11"),
    ]:
        table.upsert(rows((1, value)), label)
    assert table.read().collect() == [(1, "second")]


def test_insert_new_skips_existing_keys(warehouse, rows):
    table = warehouse.keyed_table("things", ["key"])
    table.insert_new(rows((1, "kept")))
    table.insert_new(rows((1, "ignored"), (2, "added")))
    table.upsert_changed(rows((1, "kept"), (2, None)))
    assert sorted(table.read().collect()) == [(1, "kept"), (2, None)]


def test_table_rebuckets_on_growth_and_small_upsert_rewrites_few_buckets(
    spark, warehouse, rows
):
    table = warehouse.keyed_table("things", ["key"])
    table.upsert(rows((-1, "first")))
    assert table.n_buckets == 1
    table.upsert(make_keyed_df(spark, 100_000, "old"))
    files_before = list_data_files(table.location)
    assert table.n_buckets == len(files_before) == 128

    table.upsert(make_keyed_df(spark, 100_000, "new", step=5000))
    assert len(files_before & list_data_files(table.location)) >= 108
    assert dict(table.read().groupBy("value").count().collect()) == {
        "first": 1,
        "old": 99_980,
        "new": 20,
    }
    [scan] = collect_scan_metrics(table.read(keys=rows((5000, None))))
    assert (
        re.search(r"PartitionFilters: \[[^]]*bucket", scan.text) and scan.n_files == 1
    )


def test_bucket_count_and_size_grow_sublinearly():
    assert [bucket_count_for_rows(n_rows) for n_rows in (0, 15, 100_000, 10**10)] == [
        1,
        1,
        128,
        32_768,
    ]


def test_append_writes_only_new_rows(warehouse, rows):
    table = warehouse.append_table("things")
    data_files = set()
    for load_id in [*range(10), 3]:
        table.append(rows((load_id, "a")), f"load-{load_id}")
        assert data_files <= (data_files := list_data_files(table.location))
    assert len(data_files) == 10 and sorted(
        read_rows_without_spark(table.location, "key")
    ) == [(key,) for key in range(10)]
    assert table.read().columns == ["key", "value"]


def test_replace_overwrites_or_clears_only_target_partition(warehouse, rows):
    table = warehouse.partitioned_table("things", "key")
    for key, value in [(1, "a"), (2, "b"), (3, "c"), (1, "d")]:
        table.replace(str(key), rows((key, value)))
    table.replace("2", rows())
    assert sorted(table.read().collect()) == [(1, "d"), (3, "c")]
    assert table.partitions() == ["1", "3"]


def test_crash_at_any_step_exposes_no_partial_data_and_retry_is_idempotent(
    warehouse, rows, monkeypatch
):
    table = warehouse.keyed_table("things", ["key"], partition_by="key")
    original_rename = FileSystem.rename
    table.upsert(rows((1, "0"), (2, "0")))
    for fail_at in count(1):
        call_counter = count(1)

        def failing_rename(
            fs, path, new_path, call_counter=call_counter, fail_at=fail_at
        ):
            if next(call_counter) == fail_at:
                raise OSError("power cut")
            original_rename(fs, path, new_path)

        updates_df = rows((1, str(fail_at)), (2, str(fail_at)))
        label = f"load-{fail_at}"
        with monkeypatch.context() as patched:
            patched.setattr(FileSystem, "rename", failing_rename)
            try:
                table.upsert(updates_df, label)
                break
            except OSError:
                pass
        if fail_at == 1:
            assert {row.value for row in table.read().collect()} == {"0"}
        else:
            with pytest.raises(IncompleteCommitError):
                table.read()
        table.upsert(updates_df if fail_at == 1 else rows((1, "applied twice")), label)
        assert sorted(read_rows_without_spark(table.location, "key", "value")) == [
            (1, str(fail_at)),
            (2, str(fail_at)),
        ]
    assert fail_at > 6
