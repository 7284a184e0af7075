"""Tests for CSV directory I/O and line-based parsing. Ragged and malformed input is synthetic."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from chartmill.plans.bronze import run_bronze
from chartmill.plans.workflow import INGESTION_MODES
from chartmill.sources.csv_files import DIALECTS, MULTILINE_DIALECT, read_csv, write_csv
from chartmill.sources.csv_lines import (
    assemble_records,
    count_fields,
    assign_chunks,
    read_lines,
    split_fields,
)
from tests.comparison import assert_same_rows
from tests.records import to_arrow_table, make_drop_lines, write_file
from tests.sessions import session_settings


def generate_random_records(count):
    rng = random.Random(8)
    tokens = ["a", "007", " ", ",", '"', "\n", "\n\n", "\r\n", "\\", "é🙂", "#"]
    return [
        [
            str(n),
            *("".join(rng.choices(tokens, k=rng.randrange(6))) or None for _ in "ab"),
        ]
        for n in range(count)
    ]


def to_csv_text(records):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    return buffer.getvalue()


def test_reads_fields_as_strings_and_accepts_ragged_records(spark, tmp_path):
    write_file(tmp_path, "a.csv", 'a,b,c\n007, x ,""\n1\n\n1,2,3,4\n')
    expected = [("007", " x ", None), ("1", None, None), ("1", "2", "3")]
    assert_same_rows(read_csv(spark, str(tmp_path)), expected)


def test_quoted_newline_ends_record_unless_dialect_is_multiline(spark, tmp_path):
    write_file(tmp_path, "a.csv", 'a,b\n1,"x\ny"\n')
    assert read_csv(spark, str(tmp_path)).count() == 2
    assert_same_rows(read_csv(spark, str(tmp_path), MULTILINE_DIALECT), [("1", "x\ny")])


def test_columns_map_by_position_unless_headers_are_validated(spark, tmp_path):
    write_file(tmp_path, "a.csv", "a,b\n1,2\n")
    write_file(tmp_path, "b.csv", "b,a\n3,4\n")
    assert_same_rows(read_csv(spark, str(tmp_path)), [("1", "2"), ("3", "4")])
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_csv(spark, str(tmp_path), {"enforceSchema": "false"}).collect()


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rng = random.Random(10)
    characters = 'a ,"\\#\n\r\t\x00\x1a\x85\ufeff\uffff🙂'
    records = [
        ["".join(rng.choices(characters, k=rng.randrange(4))) or None for _ in "nab"]
        for _ in range(5000)
    ]
    write_csv(
        spark.createDataFrame(records, "n string, a string, b string"), str(tmp_path)
    )
    assert_same_rows(read_csv(spark, str(tmp_path), MULTILINE_DIALECT), records)


@pytest.mark.parametrize("block_lines", [1, 7, 10_000])
def test_records_are_assembled_across_blocks(spark, block_lines):
    records = [*generate_random_records(300), ["long", "line\n" * 40]]
    lines = to_arrow_table(
        "drop_lines",
        make_drop_lines("notes", "2025-01-01", "a.csv", to_csv_text(records)),
    )
    lines = spark.createDataFrame(lines)
    assembled = assemble_records(lines, block_lines)
    field_counts = count_fields(lines, block_lines)
    joined_df = assembled.join(field_counts, "first_line", "full")
    expected = [(record, len(record)) for record in records]
    assert_same_rows(joined_df.select(split_fields("record"), "fields"), expected)


def test_file_is_split_into_chunks_despite_unclosed_quote(spark):
    lines = to_arrow_table(
        "drop_lines",
        make_drop_lines("notes", "2025-01-01", "a.csv", 'a"\n' + "b\n" * 500),
    )
    chunk_sizes = (
        assign_chunks(spark.createDataFrame(lines), 20).groupBy("chunk").count()
    )
    assert chunk_sizes.agg(F.max("count")).first()[0] == 20


def test_read_lines_preserves_order_across_file_splits(spark, tmp_path):
    records = generate_random_records(400)
    write_file(tmp_path, "a.csv", to_csv_text(records))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assembled = assemble_records(read_lines(spark, str(tmp_path), "notes"), 300)
        parsed = (
            assembled.orderBy("first_line").select(split_fields("record")).collect()
        )
    assert [fields for (fields,) in parsed] == records


@pytest.mark.parametrize("dialect", DIALECTS)
def test_bronze_ingests_records_with_any_number_of_fields(lake, dialect):
    write_file(
        lake.drop_folder("patients"), "wide.csv", "Id,CITY\nP1,X" + ",y" * 21_000
    )
    run_bronze(lake, lake, dialect=DIALECTS[dialect], tables=["patients"])
    assert_same_rows(lake.read_history("patients").select("id", "city"), [("P1", "X")])


@pytest.mark.parametrize("landing", INGESTION_MODES)
def test_large_multiline_file_is_ingested_in_parallel(
    spark, lake, small_partitions, landing
):
    records = generate_random_records(2000)
    write_file(
        lake.drop_folder("notes"),
        "large.csv",
        to_csv_text([["\ufeffn", "a", "b"], *records]),
    )
    options = {"by-position": {"dialect": MULTILINE_DIALECT, "tables": ["notes"]}}.get(
        landing, {}
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        INGESTION_MODES[landing](lake, lake, **options)
    bronze_df = lake.read_batches("notes")
    assert_same_rows(bronze_df.select("n", "a", "b"), records)
    assert len(bronze_df.inputFiles()) > 4
