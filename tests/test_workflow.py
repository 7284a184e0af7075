"""End-to-end tests from CSV to Gold, including the state of storage after reruns and failures."""

from pathlib import Path

import pytest

from chartmill.plans.bronze import run_bronze
from chartmill.plans.dates import today_utc
from chartmill.plans.gold import has_all_splits, run_gold
from chartmill.plans.incremental import run_encounter_merge, run_gold_refresh
from chartmill.plans.silver import read_snapshot
from chartmill.plans.versions import (
    diff_versions,
    outline_gold,
    summarize_stored_gold,
    republish_version,
    compute_version_sizes,
)
from chartmill.plans.workflow import StageFailedError
from chartmill.reports.stored import (
    profile_batch_columns,
    count_output_rows,
    count_latest_rows_per_batch,
)
from chartmill.sources.files import HadoopFileSystem
from chartmill.sources.lake import Lake, RefusedVersionError, UnfinishedOutputError
from chartmill.sources.tables import open_lake_tables
from tests.comparison import assert_same_rows, bag
from tests.exports import (
    DAY_1,
    DAY_2,
    FIRST_EXPORT,
    EXPECTED_GOLD_AFTER_BOTH_EXPORTS,
    SECOND_EXPORT,
    write_export_to_lake,
    run,
)
from tests.outages import CrashDuringSwap


def files_below(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def test_two_runs_produce_expected_gold(filled_lake):
    assert_same_rows(filled_lake.read_version(DAY_2), EXPECTED_GOLD_AFTER_BOTH_EXPORTS)
    assert filled_lake.read_version(DAY_1).count() == 4


def test_rerun_is_idempotent_and_reports_counts_per_stage(filled_lake):
    day_1_dirs = [
        filled_lake.batch_folder("notes", DAY_1),
        filled_lake.snapshot_folder(DAY_1),
        filled_lake.version_folder(DAY_1),
    ]
    files_before = list(map(files_below, day_1_dirs))
    counts = run(filled_lake, DAY_2)
    assert counts == {
        "bronze": {
            "encounters": 2,
            "conditions": 0,
            "procedures": 0,
            "patients": 1,
            "notes": 1,
        },
        "silver": {
            **{
                "encounters": 6,
                "conditions": 4,
                "procedures": 3,
                "patients": 4,
                "notes": 6,
            },
            **{
                "missing_fields": 3,
                "duplicate_encounters": 1,
                "invalid_codes": 3,
                "null_notes": 1,
            },
        },
        "gold": {"test": 2, "train": 1, "val": 3, "rows": 6},
    }
    assert_same_rows(filled_lake.read_version(DAY_2), EXPECTED_GOLD_AFTER_BOTH_EXPORTS)
    assert list(map(files_below, day_1_dirs)) == files_before


def test_silver_preserves_lineage_and_source_columns(spark, filled_lake):
    silver_df = spark.read.parquet(filled_lake.silver_folder("encounters", DAY_2))
    row = silver_df.where("id = 'E1'").first()
    assert (row.START, row.PAYER, row.ingestion_date) == (
        "2020-06-05T08:30:00Z",
        "fund",
        DAY_2,
    )
    assert row["_source_path"].endswith("/drop-zone/encounters/")
    assert row["_ingestion_timestamp"] is not None


def test_bronze_ingests_strings_and_defaults_to_current_date(lake):
    write_export_to_lake(lake, FIRST_EXPORT)
    run_bronze(lake, lake)
    (ingestion_date,) = lake.batch_dates("notes")
    assert (today_utc() - ingestion_date).days in (0, 1)
    profile_df = (
        profile_batch_columns(lake, ingestion_date)
        .where("table_name = 'conditions'")
        .drop("table_name")
    )
    assert_same_rows(profile_df, [("ENCOUNTER", 7, 0, 18), ("CODE", 7, 1, 28)])


def test_backfill_takes_precedence_as_latest_write(filled_lake):
    assert_same_rows(
        count_latest_rows_per_batch(filled_lake), [(DAY_1, 8, 5), (DAY_2, 2, 1)]
    )
    write_export_to_lake(filled_lake, FIRST_EXPORT)
    run_bronze(filled_lake, filled_lake, DAY_1, tables=["encounters"])
    assert_same_rows(
        count_latest_rows_per_batch(filled_lake), [(DAY_1, 8, 6), (DAY_2, 2, 0)]
    )


def test_version_overwrite_removes_empty_split(filled_lake):
    counts = run_gold(filled_lake, filled_lake, DAY_2, train_ratio=0.8, val_ratio=0.2)
    assert (counts["test"], counts["rows"]) == (0, 6)
    splits_df = compute_version_sizes(filled_lake).select("version", "split")
    assert set(bag(splits_df)) & {(DAY_1, "test"), (DAY_2, "test")} == {(DAY_1, "test")}


def test_rejected_or_failed_overwrite_preserves_published_output(spark, filled_lake):
    files_before = files_below(filled_lake.root)
    with pytest.raises(RefusedVersionError):
        run_gold(filled_lake, filled_lake, DAY_2, 0.8, 0.2, check=has_all_splits)
    failing_df = spark.range(9).selectExpr(
        "assert_true(id < 8) IS NULL AS fine", "'val' AS split"
    )
    with pytest.raises(Exception, match="is not true"):
        filled_lake.write_version(failing_df, DAY_2)
    with pytest.raises(Exception, match="is not true"):
        filled_lake.write_batch("notes", failing_df, DAY_1)
    assert {
        path: files_below(filled_lake.root).get(path) for path in files_before
    } == files_before
    assert_same_rows(filled_lake.read_version(DAY_2), EXPECTED_GOLD_AFTER_BOTH_EXPORTS)


def test_failed_swap_is_rolled_back(filled_lake, monkeypatch):
    original_move = HadoopFileSystem.move

    def fail_on_candidate_move(fs, path, target):
        if path.endswith("candidate"):
            raise OSError("an outage made up for the test")
        original_move(fs, path, target)

    monkeypatch.setattr(HadoopFileSystem, "move", fail_on_candidate_move)
    with pytest.raises(OSError):
        run_gold(filled_lake, filled_lake, DAY_2, train_ratio=1, val_ratio=0)
    assert_same_rows(filled_lake.read_version(DAY_2), EXPECTED_GOLD_AFTER_BOTH_EXPORTS)


def test_history_includes_batch_after_crash_during_swap(spark, filled_lake):
    history_before = bag(filled_lake.read_history("notes"))
    batch_df = spark.read.parquet(filled_lake.batch_folder("notes", DAY_1))
    with pytest.raises(SystemExit):
        CrashDuringSwap(spark, filled_lake.root).write_batch("notes", batch_df, DAY_1)
    assert not Path(filled_lake.batch_folder("notes", DAY_1)).exists()
    assert bag(filled_lake.read_history("notes")) == history_before


def test_version_is_readable_after_crash_during_swap(spark, filled_lake):
    with pytest.raises(SystemExit):
        run_gold(filled_lake, CrashDuringSwap(spark, filled_lake.root), DAY_2, 1, 0)
    assert_same_rows(filled_lake.read_version(DAY_2).select("split"), [("train",)] * 6)
    assert filled_lake.versions() == [DAY_1, DAY_2]


def test_read_during_swap_does_not_fail_writer(filled_lake, monkeypatch):
    original_move = HadoopFileSystem.move
    observed_versions = []

    def move_and_read(fs, path, target):
        original_move(fs, path, target)
        if target.endswith("superseded"):
            observed_versions.append(filled_lake.versions())

    monkeypatch.setattr(HadoopFileSystem, "move", move_and_read)
    assert run_gold(filled_lake, filled_lake, DAY_2)["rows"] == 6
    assert observed_versions == [[DAY_1, DAY_2]]
    assert_same_rows(filled_lake.read_version(DAY_2), EXPECTED_GOLD_AFTER_BOTH_EXPORTS)


def test_incremental_ingestion_skips_processed_files_in_drop_zone(lake):
    for run_date, export in ((DAY_1, FIRST_EXPORT), (DAY_2, SECOND_EXPORT)):
        write_export_to_lake(lake, export, f"{run_date}.csv")
        run(lake, run_date, landing="new-files")
    assert not any(run(lake, DAY_2, landing="new-files")["bronze"].values())
    assert_same_rows(lake.read_version(DAY_2), EXPECTED_GOLD_AFTER_BOTH_EXPORTS)


def test_gold_can_be_built_after_merge_into_completed_snapshot(filled_lake):
    incoming_df = filled_lake.read_history("encounters").where(
        f"ingestion_date = '{DAY_2}'"
    )
    run_encounter_merge(filled_lake, incoming_df, DAY_1, DAY_2)
    run_gold(filled_lake, filled_lake, DAY_2)
    assert_same_rows(filled_lake.read_version(DAY_2), EXPECTED_GOLD_AFTER_BOTH_EXPORTS)


def test_diff_versions_supports_stored_and_unmaterialized_versions(filled_lake):
    before = summarize_stored_gold(filled_lake.read_version(DAY_1))
    expected = [
        ("E1", "train", "train", 1, 1, "changed", 0, 0),
        ("E48", "val", "val", 1, 2, "same", 0, 0),
        ("E58", "val", "val", 1, 1, "same", 0, 0),
        ("E114", "test", "test", 1, 2, "changed", 0, 0),
    ]
    for after in (
        summarize_stored_gold(filled_lake.read_version(DAY_2)),
        outline_gold(read_snapshot(filled_lake, DAY_2)),
    ):
        assert_same_rows(diff_versions(before, after), expected)


class LakeWithFailingNotesWrite(Lake):
    def _write_silver_table(self, table, df, folder):
        if table == "notes":
            raise OSError("an outage made up for the test")
        return super()._write_silver_table(table, df, folder)


def test_silver_failure_publishes_nothing_and_is_resumable(spark, lake):
    write_export_to_lake(lake, FIRST_EXPORT)
    with pytest.raises(StageFailedError) as exc_info:
        run(LakeWithFailingNotesWrite(spark, lake.root), DAY_1)
    assert (exc_info.value.stage, list(exc_info.value.completed)) == (
        "silver",
        ["bronze"],
    )
    row_counts = {
        (layer, name): count
        for layer, name, count in count_output_rows(lake, DAY_1).collect()
    }
    assert (row_counts["bronze", "notes"], row_counts["gold", "val"]) == (5, 0)
    assert row_counts["silver", "patients"] is None
    with pytest.raises(UnfinishedOutputError):
        run_gold(lake, lake, DAY_1)

    bronze_files = files_below(f"{lake.root}/bronze")
    assert run(Lake(spark, lake.root), DAY_1)["gold"]["rows"] == 4
    assert files_below(f"{lake.root}/bronze") == bronze_files


def test_failed_overwrite_leaves_completed_snapshot_readable(spark, filled_lake):
    files_before = files_below(filled_lake.snapshot_folder(DAY_2))
    with pytest.raises(StageFailedError):
        run(LakeWithFailingNotesWrite(spark, filled_lake.root), DAY_2)
    assert files_below(filled_lake.snapshot_folder(DAY_2)) == files_before
    run_gold(filled_lake, filled_lake, DAY_2)
    assert_same_rows(filled_lake.read_version(DAY_2), EXPECTED_GOLD_AFTER_BOTH_EXPORTS)


def test_partially_swapped_snapshot_is_hidden_until_rebuilt(spark, filled_lake):
    tables = {
        name: filled_lake.read_silver_files(name, DAY_1)
        for name in ("patients", "notes")
    }
    with pytest.raises(SystemExit):
        CrashDuringSwap(spark, filled_lake.root).write_snapshot(tables, DAY_2)
    assert [filled_lake.snapshot_dates(name) for name in tables] == [[DAY_1], [DAY_1]]
    run(filled_lake, DAY_2)
    assert_same_rows(filled_lake.read_version(DAY_2), EXPECTED_GOLD_AFTER_BOTH_EXPORTS)


def test_gold_refresh_matches_full_rebuild_and_preserves_base_version(filled_lake):
    files_before = files_below(filled_lake.version_folder(DAY_1))
    history = open_lake_tables(filled_lake)
    incoming_tables = history.where(f"ingestion_date = '{DAY_2}'")
    run_gold_refresh(filled_lake, history, incoming_tables, DAY_1, DAY_2)
    assert_same_rows(filled_lake.read_version(DAY_2), EXPECTED_GOLD_AFTER_BOTH_EXPORTS)
    assert files_below(filled_lake.version_folder(DAY_1)) == files_before


def test_encounter_merge_matches_full_rebuild_and_is_idempotent(filled_lake):
    incoming_df = filled_lake.read_history("encounters").where(
        f"ingestion_date = '{DAY_2}'"
    )
    rebuilt_df = filled_lake.read_silver_table("encounters", DAY_2)
    base_date = DAY_1
    for run_date, updated_ids in (
        (DAY_2.replace(day=3), ["E1"]),
        (DAY_2.replace(day=4), []),
    ):
        run_encounter_merge(filled_lake, incoming_df, base_date, run_date)
        merged_df = filled_lake.read_silver_table("encounters", run_date)
        assert [
            row.id for row in merged_df.where("merge_action <> 'kept'").collect()
        ] == updated_ids
        assert_same_rows(merged_df.drop("merge_action"), rebuilt_df)
        base_date = run_date


def test_jobs_reject_overwriting_their_input(lake):
    with pytest.raises(ValueError):
        republish_version(lake, DAY_1, DAY_1)
    with pytest.raises(ValueError):
        run_gold_refresh(lake, None, None, DAY_1, DAY_1)
    with pytest.raises(ValueError):
        run_encounter_merge(lake, None, DAY_1, DAY_1)


def test_table_names_are_escaped_to_prevent_path_traversal(lake):
    names = ("..", "../gold", "", "_x", "a*", "a+2a+")
    table_dirs = {Path(lake.bronze_folder(name)) for name in names}
    assert len(table_dirs) == 6
    assert {table_dir.resolve().parent for table_dir in table_dirs} == {
        Path(lake.root, "bronze").resolve()
    }
