"""Tests for erasing patient data from a lake. All patients and notes are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chartmill.cli import main
from chartmill.plans import erasure
from chartmill.plans.drop_zone import run_bronze_by_header
from chartmill.plans.erasure import erase_patients
from chartmill.plans.gold import build_gold, run_gold
from chartmill.plans.silver import DerivedSilver, run_silver
from chartmill.session import PARQUET_CODEC
from chartmill.sources.tables import open_lake_tables
from tests.comparison import assert_same_rows
from tests.exports import DAY_1, DAY_2, EXPECTED_GOLD_AFTER_BOTH_EXPORTS
from tests.records import write_file
from tests.sessions import session_settings
from tests.test_workflow import files_below

DAY_3 = DAY_2.replace(day=3)
ERASED_VALUES = {"P1", "E1", "E2", "E3", "E7", "Misfiled", "misfiled"}


@pytest.fixture
def patients(spark):
    return spark.createDataFrame([("P1",), ("P1",), (None,), ("p2",)], "id string")


@pytest.fixture
def grown_lake(filled_lake):
    """Return a lake where P1 also has a note and a record version on other patients' encounters."""
    exports = {
        "encounters": "Id,PATIENT,START\nE7,P1,\nE7,P3,2020",
        "notes": "encounter_id,note_text,patient_id\nE58,Misfiled,P1\nE7,Merged,P3",
        "patients": "Id",
    }
    for table, text in exports.items():
        write_file(filled_lake.drop_folder(table), "export.csv", text)
    for _ in range(2):
        run_bronze_by_header(filled_lake, filled_lake, DAY_3)
    run_silver(filled_lake, filled_lake, filled_lake.code_list_path(), DAY_3)
    for _ in range(2):
        run_gold(filled_lake, filled_lake, DAY_3)
    return filled_lake


def assert_erased(lake):
    files = (
        path for path in Path(lake.root).rglob("*.parquet") if "runs" not in path.parts
    )
    rows = (row for path in files for row in pq.ParquetFile(path).read().to_pylist())
    assert not ERASED_VALUES & {str(value) for row in rows for value in row.values()}
    for gold in (
        *map(lake.read_version, (DAY_2, DAY_3)),
        build_gold(DerivedSilver(open_lake_tables(lake))),
    ):
        assert_same_rows(gold, EXPECTED_GOLD_AFTER_BOTH_EXPORTS[1:])
    assert lake.read_version(DAY_1).count() == 3


def test_erasure_removes_patient_rows_and_skips_unaffected_files(
    grown_lake, patients, tmp_path
):
    unaffected_files = files_below(grown_lake.batch_folder("notes", DAY_2))
    counts = erase_patients(grown_lake, patients)
    assert (counts["bronze/conditions"], counts["silver/patients"]) == (4, 3)
    assert_erased(grown_lake)
    assert files_below(grown_lake.batch_folder("notes", DAY_2)) == unaffected_files

    layer_dirs = [
        f"{grown_lake.root}/{layer}" for layer in ("bronze", "silver", "gold", "aside")
    ]
    files_before = list(map(files_below, layer_dirs))
    write_file(tmp_path, "list.csv", "id\nP1")
    assert (
        main(["erase", "--lake", grown_lake.root, "--patients", f"{tmp_path}/list.csv"])
        == 0
    )
    assert list(map(files_below, layer_dirs)) == files_before


def test_erasure_can_be_retried_after_failure_during_folder_replacement(
    grown_lake, patients, monkeypatch
):
    original_finish = erasure._Journal._finish

    def delete_notes_and_fail(journal, path):
        folder = Path(grown_lake.files.read_status(path)["folder"])
        if folder.name != "notes" or folder.parent.name == "bronze":
            return original_finish(journal, path)
        for file in folder.glob("*.parquet"):
            file.unlink()
        raise OSError("an outage made up for the test")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(erasure._Journal, "_finish", delete_notes_and_fail)
        erase_patients(grown_lake, patients)
    erase_patients(grown_lake, patients)
    assert_erased(grown_lake)


@pytest.mark.parametrize(
    ("settings", "codec"), [({}, "ZSTD"), ({PARQUET_CODEC: "gzip"}, "GZIP")]
)
def test_batch_and_both_rewrites_use_configured_compression_codec(
    spark, lake, patients, monkeypatch, settings, codec
):
    original_finish = erasure._Journal._finish
    codecs = {}

    def record_codecs():
        for path in Path(lake.root).rglob("*.parquet"):
            if "runs" not in path.parts:
                codecs[path] = pq.read_metadata(path).row_group(0).column(0).compression

    def finish_spy(journal, path):
        record_codecs()
        original_finish(journal, path)
        record_codecs()

    monkeypatch.setattr(erasure._Journal, "_finish", finish_spy)
    batch_df = spark.range(9, numPartitions=1).selectExpr("concat('P', id) AS id")
    with session_settings(spark, settings):
        lake.write_batch("patients", batch_df, DAY_1)
        assert erase_patients(lake, patients) == {"bronze/patients": 1}
    assert list(codecs.values()) == [codec] * 3
