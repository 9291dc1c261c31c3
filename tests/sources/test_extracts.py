"""All file contents in these tests are synthetic."""

import gzip

import pytest
from pyspark.sql import SparkSession

from lendgauge.bank import ingest
from lendgauge.bank.records import extract_records
from lendgauge.errors import ExtractError
from lendgauge.functions.literals import create_literal_df
from lendgauge.sources.extracts import (
    EXTRACT_FORMAT,
    read_export,
    read_extract,
    write_export,
)
from lendgauge.sources.files import FileSystem
from tests.compare import assert_same_frames, assert_same_rows
from tests.conditions import jobs_started

SCHEMA = "id bigint, note string"


def test_parses_quotes_semicolons_backslashes_and_latin_1(spark, tmp_path):
    lines = [
        '"id";"note"',
        '1;"a;b"',
        '2;"say ""hi"""',
        '3;"c:\\"',
        '4;" é "',
        '5;""',
        "6;",
        "7; bare ",
        "x;#",
    ]
    (tmp_path / "part.asc").write_bytes("\r\n".join(lines).encode("latin-1"))
    notes = ["a;b", 'say "hi"', "c:\\", " é ", None, None, " bare "]
    assert_same_rows(
        read_extract(spark, str(tmp_path), SCHEMA).collect(),
        [*enumerate(notes, start=1), (None, "#")],
    )


def test_reads_files_with_different_column_order_names_and_compression(spark, tmp_path):
    (tmp_path / "first part.asc").write_text("id;note\n1;one\n1;one\n")
    (tmp_path / "second.asc").write_text('"REMARK";extra;ID\r\ntwo;ignored;2\r\n')
    (tmp_path / "third.asc.gz").write_bytes(gzip.compress(b"note;id\nthree;3\n"))
    (tmp_path / "empty.asc").write_text("")
    df = read_extract(spark, str(tmp_path), SCHEMA, aliases={"remark": "note"})
    assert_same_rows(df.collect(), [(1, "one"), (1, "one"), (2, "two"), (3, "three")])


def test_large_file_is_split_across_partitions(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "2000")
    expected = [(i, f"é;{i}") for i in range(1000)]
    lines = ["id;note", *(f'{i};"{note}"' for i, note in expected)]
    (tmp_path / "part.asc").write_bytes("\r\n".join(lines).encode("latin-1"))
    df = read_extract(spark, str(tmp_path), SCHEMA)
    assert df.selectExpr("spark_partition_id()").distinct().count() > 3
    assert_same_rows(df.collect(), expected)


def test_headers_of_many_files_are_read_in_one_job_not_on_driver(
    spark, tmp_path, monkeypatch
):
    for i in range(20):
        content = f"id;note\n{i};é" if i % 3 else f"größe;note;id\n;é;{i}"
        (tmp_path / f"{i}%.asc").write_bytes(content.encode("latin-1"))
    monkeypatch.delattr(FileSystem, "first_line")
    conf_before = spark.conf.getAll
    with jobs_started(spark) as jobs:
        df = read_extract(spark, str(tmp_path), SCHEMA)
    assert (
        len(jobs) == 1
        and spark.conf.getAll == conf_before
        and SparkSession.active() is spark
    )
    assert_same_rows(df.collect(), [(i, "é") for i in range(20)])


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert read_extract(spark, str(tmp_path), SCHEMA).collect() == []


def test_missing_column_error_names_file_and_column(spark, tmp_path):
    (tmp_path / "good.asc").write_text("id;note\n1;one\n")
    (tmp_path / "bad.asc").write_text("id\n2\n")
    with pytest.raises(ExtractError, match=r"bad\.asc lacks .* note"):
        read_extract(spark, str(tmp_path), SCHEMA)


def test_missing_extract_raises(spark, tmp_path):
    with pytest.raises(ExtractError, match="no extract"):
        read_extract(spark, str(tmp_path / "nowhere"), SCHEMA)


def test_export_round_trip_preserves_data(spark, tmp_path):
    notes = [
        "a,b",
        '"quoted"',
        " padded ",
        "back\\slash",
        "two\r\nlines",
        "≤ 🙂",
        "",
        None,
    ]
    df = create_literal_df(
        spark, [(1 / 3, note) for note in notes], "share double, note string"
    )
    write_export(df, str(tmp_path / "out"))
    assert_same_frames(read_export(spark, str(tmp_path / "out"), df.schema), df)


def test_nul_character_is_preserved_and_makes_amount_unparseable(spark, tmp_path):
    schema = "trans_id bigint, account_id bigint, trans_date string, trans_type string, amount string, k_symbol string"
    source_df = create_literal_df(
        spark, [(1, 1, "970601", "PRIJEM", "1\x000", 'a\x00"b')], schema
    )
    placeholder_exprs = [
        f"'1' as {name}" for name in ("operation", "balance", "bank", "partner_account")
    ]
    source_df.selectExpr("*", *placeholder_exprs).write.options(
        **EXTRACT_FORMAT, quoteAll=True
    ).csv(str(tmp_path / "trans"))
    assert (
        b'"1\x000";"a\x00""b"' in next((tmp_path / "trans").glob("*.csv")).read_bytes()
    )

    records_df = extract_records(spark, str(tmp_path), "trans")
    assert_same_frames(records_df.select(source_df.columns), source_df)
    assert (
        ingest.parse_records(records_df, "trans").first().reject_reason
        == "amount is missing or unreadable"
    )
