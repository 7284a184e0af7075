"""Tests for the CLI, run against a lake of synthetic records."""

import json

import pytest

from chartmill.cli import find_queries, main
from chartmill.plans.gold import build_gold
from chartmill.plans.silver import DerivedSilver
from chartmill.sources.tables import open_lake_tables
from chartmill.streaming.upserts import UpsertTable
from tests.comparison import assert_same_rows
from tests.exports import (
    FIRST_EXPORT,
    EXPECTED_GOLD_AFTER_BOTH_EXPORTS,
    SECOND_EXPORT,
    write_export_to_lake,
)
from tests.records import write_file


def test_layer_jobs_run_individually(lake, capsys):
    write_export_to_lake(lake, FIRST_EXPORT)
    assert main(["bronze", "--lake", lake.root]) == 0
    assert main(["silver", "--lake", lake.root, "--date", "2024-01-01"]) == 0
    assert (
        main(
            ["gold", "--lake", lake.root, "--date", "2024-01-01", "--one-per-encounter"]
        )
        == 0
    )
    assert json.loads(capsys.readouterr().out.splitlines()[-1])["rows"] == 4


def test_files_with_different_columns_can_be_ingested_by_header(lake):
    write_file(
        lake.drop_folder("patients"), "a.csv", 'Id,CITY\r\nP1,"two\r\nlines"\r\n\r\n'
    )
    write_file(lake.drop_folder("patients"), "b.csv", "zip,id\n007,P2")
    assert main(["bronze", "--lake", lake.root, "--by-header"]) == 0
    bronze_df = lake.read_history("patients").select("id", "city", "zip")
    assert_same_rows(bronze_df, [("P1", "two\r\nlines", None), ("P2", None, "007")])


@pytest.mark.parametrize("change", ["new batch", "backfill", "code list"])
def test_refresh_from_future_dated_version_matches_full_rebuild(lake, caplog, change):
    write_export_to_lake(lake, FIRST_EXPORT)
    assert main(["workflow", "--lake", lake.root, "--date", "2099-01-01"]) == 0
    write_export_to_lake(lake, SECOND_EXPORT | {"notes": ["E1,Amended"]})
    if change == "code list":
        write_file(f"{lake.root}/code-lists", "diagnosis_codes.csv", "code\nZZZ")
    else:
        batch_date = "2099-01-01" if change == "backfill" else "2024-01-02"
        assert main(["bronze", "--lake", lake.root, "--batch-date", batch_date]) == 0
    assert (
        main(
            [
                "refresh",
                "--lake",
                lake.root,
                "--since",
                "2099-01-01",
                "--date",
                "2099-01-02",
            ]
        )
        == 0
    )
    assert_same_rows(
        lake.read_version(lake.versions()[-1]),
        build_gold(DerivedSilver(open_lake_tables(lake))),
    )
    assert ("rebuilding all" in caplog.text) == (change != "new batch")


def test_failed_stage_is_logged_and_sets_exit_status(lake, caplog):
    assert main(["workflow", "--lake", lake.root, "--date", "2024-01-01"]) == 1
    assert "the bronze stage of the run for 2024-01-01 failed" in caplog.text


def test_queries_read_from_lake(spark, filled_lake, tmp_path):
    for name in ("gold_features", "drop_zone_file_check"):
        output = str(tmp_path / name)
        assert (
            main(["query", name, "--data", filled_lake.root, "--output", output]) == 0
        )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "gold_features")),
        EXPECTED_GOLD_AFTER_BOTH_EXPORTS,
    )
    files_df = spark.read.parquet(str(tmp_path / "drop_zone_file_check")).where(
        "record_count > 0"
    )
    expected = [("encounters", 2, 1), ("patients", 1, 0), ("notes", 1, 0)]
    assert_same_rows(
        files_df.select("table_name", "record_count", "short_records"), expected
    )


def test_query_parameters_can_be_set(spark, filled_lake, tmp_path, caplog):
    command = ["query", "late_arrival_report", "--data", filled_lake.root]
    assert (
        main([*command, "--set", "late_days=1400", "--output", str(tmp_path / "late")])
        == 0
    )
    late_counts = spark.read.parquet(str(tmp_path / "late")).select(
        "organization", "late_count"
    )
    assert_same_rows(late_counts, [("A", 5), ("NEW", 0)])
    for name in find_queries():
        assert (
            main(["query", name, "--data", filled_lake.root, "--set", "other=1"]) == 1
        )
        assert f"{name} has no parameter 'other'" in caplog.text


def test_gold_stream_processes_incrementally_ingested_files(spark, lake):
    for file_name, export in (
        ("first.csv", FIRST_EXPORT),
        ("second.csv", SECOND_EXPORT),
    ):
        write_export_to_lake(lake, export, file_name)
        assert main(["land-new", "--lake", lake.root]) == 0
        assert main(["stream", "gold", "--lake", lake.root]) == 0
    table = UpsertTable(spark, f"{lake.root}/live/gold", ["encounter_id"])
    assert_same_rows(table.read(), EXPECTED_GOLD_AFTER_BOTH_EXPORTS)


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        ("encounters", 6),
        ("conditions", 4),
        ("notes", 5),
        ("weekly-visits", 4),
        ("matches", 6),
    ],
)
def test_other_streaming_jobs_consume_bronze(spark, filled_lake, capsys, job, rows):
    assert main(["stream", job, "--lake", filled_lake.root]) == 0
    assert spark.read.parquet(json.loads(capsys.readouterr().out)).count() == rows


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(find_queries())
