"""Tests for registering the lake's layers as SQL catalog tables."""

import shutil
import uuid
from pathlib import Path

import pytest

from chartmill.plans.bronze import with_lineage
from chartmill.plans.gold import run_gold
from chartmill.sources.catalog import LayerCatalog, catalog_layer
from chartmill.sources.lake import Lake
from chartmill.streaming.bronze import ingest_new_files
from tests.comparison import assert_same_rows, bag
from tests.exports import (
    DAY_1,
    DAY_2,
    FIRST_EXPORT,
    EXPECTED_GOLD_AFTER_BOTH_EXPORTS,
    SECOND_EXPORT,
    write_export_to_lake,
)
from tests.outages import CrashDuringSwap


@pytest.fixture
def catalog(lake):
    return LayerCatalog(lake, prefix=f"t{uuid.uuid4().hex}")


def write_patients_batch(lake, batch_date, **values):
    df = lake.spark.createDataFrame([tuple(values.values())], list(values))
    lake.write_batch("patients", with_lineage(df, "test"), batch_date)


def test_all_layers_are_queryable_by_name(spark, filled_lake, catalog):
    assert len(catalog.refresh()) == 11
    gold = spark.sql(
        f"SELECT * FROM {catalog.prefix}_gold_dev.features WHERE version = '{DAY_2}'"
    )
    assert_same_rows(gold.drop("version"), EXPECTED_GOLD_AFTER_BOTH_EXPORTS)
    counts = bag(catalog.partition_counts())
    assert ("silver", "notes", "processing_date=2024-01-01", 5) in counts
    assert ("gold", "features", "version=2024-01-02/split=test", 2) in counts

    run_gold(filled_lake, filled_lake, DAY_2, train_ratio=1, val_ratio=0)
    catalog.refresh()
    rewritten = ("gold", "features", "version=2024-01-02/split=train", 6)
    unchanged = [row for row in counts if not row[2].startswith("version=2024-01-02")]
    assert_same_rows(catalog.partition_counts(), [rewritten, *unchanged])


def test_refresh_adds_partitions_and_columns_without_dropping_any(
    spark, lake, catalog, caplog
):
    write_patients_batch(lake, DAY_1, id="P1", zip="007")
    (table_name,) = catalog.refresh()
    write_patients_batch(lake, DAY_2, ID="P2", city="X")
    catalog.refresh()
    expected = [("P1", "007", None), ("P2", None, "X")]
    assert_same_rows(spark.table(table_name).select("id", "zip", "city"), expected)
    assert_same_rows(
        lake.read_history("patients").select("id", "zip", "city"), expected
    )

    write_patients_batch(lake, DAY_1, id="P1")
    catalog.refresh()
    assert "zip" in spark.table(table_name).columns
    assert "no longer stored: ['zip']" in caplog.text


def test_incrementally_ingested_table_exposes_only_committed_files(
    spark, lake, catalog
):
    write_export_to_lake(lake, FIRST_EXPORT)
    ingest_new_files(lake, lake, "patients", DAY_1)
    (committed_file,) = Path(lake.batch_folder("patients", DAY_1)).glob("*.parquet")
    staging_dir = Path(lake.aside_folder("bronze", "patients", "portion-1"))
    staging_dir.mkdir()
    shutil.copy(committed_file, staging_dir / "left-by-a-lost-task.parquet")
    (table_name,) = catalog.refresh()
    assert spark.table(table_name).count() == 3

    write_export_to_lake(lake, SECOND_EXPORT, "second.csv")
    ingest_new_files(lake, lake, "patients", DAY_2)
    catalog.refresh()
    assert spark.table(table_name).count() == 4


def test_refresh_unregisters_incomplete_snapshots_and_empty_splits(
    spark, filled_lake, catalog
):
    catalog.refresh()
    run_gold(filled_lake, filled_lake, DAY_2, train_ratio=0.8, val_ratio=0.2)
    failing_df = spark.range(1).selectExpr("assert_true(id < 0) IS NULL AS fine")
    patients = filled_lake.read_silver_files("patients", DAY_1)
    with pytest.raises(Exception, match="is not true"):
        filled_lake.write_snapshot({"patients": patients, "notes": failing_df}, DAY_2)
    catalog.refresh()
    assert ("silver", "patients", f"processing_date={DAY_2}", 4) in bag(
        catalog.partition_counts()
    )

    tables = {
        "patients": patients,
        "notes": filled_lake.read_silver_files("notes", DAY_1),
    }
    with pytest.raises(SystemExit):
        CrashDuringSwap(spark, filled_lake.root).write_snapshot(tables, DAY_2)
    catalog.refresh()
    visible_dates = spark.table(catalog.table_name("silver", "patients")).select(
        "processing_date"
    )
    assert set(bag(visible_dates)) == {(DAY_1,)}
    assert filled_lake.files.is_committed(filled_lake.silver_folder("patients", DAY_2))
    partitions = bag(
        spark.sql(f"SHOW PARTITIONS {catalog.table_name('gold', 'features')}")
    )
    assert (f"version={DAY_2}/split=test",) not in partitions


def test_any_table_is_discovered_and_stays_registered_after_deletion(
    spark, lake, catalog, caplog
):
    def catalog_bronze():
        return catalog_layer(spark, f"{lake.root}/bronze/", prefix=catalog.prefix)

    lake.write_batch(
        "devices", spark.createDataFrame([("pump",), (None,)], ["Kind"]), DAY_1
    )
    assert_same_rows(catalog_bronze(), [("devices", "kind", "added", 2, 1, 1)])
    assert catalog.discover("bronze") == []
    shutil.rmtree(lake.bronze_folder("devices"))
    assert_same_rows(catalog_bronze(), [("devices", "kind", "missing", 0, 0, 0)])
    assert "table that is no longer stored" in caplog.text


def test_refresh_rejects_table_name_registered_to_another_lake(
    spark, lake, catalog, tmp_path
):
    other_lake = Lake(spark, str(tmp_path / "other"))
    for target_lake in (lake, other_lake):
        write_patients_batch(target_lake, DAY_1, id="P1")
    catalog.refresh()
    with pytest.raises(ValueError, match="other data"):
        LayerCatalog(other_lake, prefix=catalog.prefix).refresh()


def test_stage_must_be_a_valid_identifier(lake):
    with pytest.raises(ValueError):
        LayerCatalog(lake, stage="dev; --")
