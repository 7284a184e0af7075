"""Erase patients from every stored copy of Bronze, Silver and Gold, so no rebuild restores them.

Only folders containing rows to erase are rewritten. The remaining rows are first staged and the
rewrite is journaled, so an interrupted erasure loses no other patient's data and is safe to rerun.
The drop zone and the tables under `live/` and `quarantine/` are not covered.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections import Counter
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.functions.rows import column
from chartmill.operators.skew import KeySet, salted_join
from chartmill.operators.tables import union_all
from chartmill.plans.gold import build_gold, build_one_per_encounter
from chartmill.plans.incremental import filter_affected_history
from chartmill.plans.silver import DerivedSilver, Silver, read_snapshot
from chartmill.session import run_in_parallel, materialize, create_parquet_writer
from chartmill.sources.lake import RECIPE_FILE, Lake
from chartmill.sources.schemas import ENCOUNTER_KEY, EXPORTS, PATIENT_KEY
from chartmill.sources.tables import open_lake_tables

log = logging.getLogger(__name__)

# The patient and encounter key columns of each table, including Gold.
KEY_COLUMNS_BY_TABLE = {
    table: (PATIENT_KEY[table], ENCOUNTER_KEY.get(table)) for table in EXPORTS
}
KEY_COLUMNS_BY_TABLE["features"] = ("patient_id", "encounter_id")


class TableLocation(NamedTuple):
    """A table's storage folder and optional partition column (`by`)."""

    layer: str
    table: str
    folder: str
    by: str | None = None


def _list_table_locations(lake: Lake) -> list[TableLocation]:
    """List all non-empty Bronze, Silver and Gold folders: published, incomplete or staged."""
    silver_root = f"{lake.root}/silver"
    gold_root = lake.gold_folder()
    versions = [f"{gold_root}/{name}" for name in lake.files.subfolders(gold_root)]
    locations = [
        TableLocation("gold", "features", folder, "split")
        for folder in versions + lake.aside_folders("gold", "features")
    ]
    for table in EXPORTS:
        snapshots = [
            f"{silver_root}/{name}/{table}"
            for name in lake.files.subfolders(silver_root)
        ]
        locations += [
            TableLocation("silver", table, f)
            for f in snapshots + lake.aside_folders("silver", table)
        ]
        locations += [
            TableLocation("bronze", table, folder)
            for folder in lake.aside_folders("bronze", table)
        ]
        locations.append(
            TableLocation("bronze", table, lake.bronze_folder(table), "ingestion_date")
        )
    return [location for location in locations if lake.files.children(location.folder)]


def _read(lake: Lake, location: TableLocation) -> DataFrame:
    """Read a location and add `_patient` and `_encounter` key columns, null where absent."""
    df = lake.spark.read.parquet(location.folder, mergeSchema=True)
    columns_by_name = {name.lower(): column(name) for name in df.columns}
    patient_key, encounter_key = (
        columns_by_name.get(key, F.lit(None).cast("string"))
        for key in KEY_COLUMNS_BY_TABLE[location.table]
    )
    return df.withColumns({"_patient": patient_key, "_encounter": encounter_key})


class _Journal:
    """Write-ahead journal that stages, then commits, folder rewrites. Commits are safe to retry."""

    def __init__(self, lake: Lake):
        self.lake = lake
        self.folder = lake.run_path("erasure/rewrites")

    def replace(
        self, location: TableLocation, remaining_df: DataFrame, **metadata: Any
    ) -> None:
        entry_id = uuid.uuid4().hex
        staging_path = self.lake.aside_folder(
            location.layer, location.table, f"remaining-{entry_id}"
        )
        self.lake.files.claim(staging_path)
        create_parquet_writer(
            remaining_df.drop("_patient", "_encounter", "_erased")
        ).parquet(staging_path)
        entry = {
            "copy": staging_path,
            "folder": location.folder,
            "by": location.by,
            **metadata,
        }
        self.lake.files.write_status(f"{self.folder}/{entry_id}.json", entry)
        self._finish(f"{self.folder}/{entry_id}.json")

    def finish_all(self) -> None:
        for name in self.lake.files.children(self.folder):
            self._finish(f"{self.folder}/{name}")

    def _finish(self, path: str) -> None:
        files = self.lake.files
        entry = self.lake.files.read_status(path)
        if not entry:
            return
        staged_df = self.lake.spark.read.parquet(entry["copy"])
        overwrite_mode = "dynamic" if entry["by"] == "ingestion_date" else "static"
        writer = create_parquet_writer(staged_df).option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.parquet(entry["folder"], "overwrite", entry["by"])
        for batch_path in entry.get("emptied_batches", ()):
            staged_df.drop("ingestion_date").limit(0).write.parquet(
                batch_path, "overwrite"
            )
        if "recipe" in entry:
            files.write_status(f"{entry['folder']}/{RECIPE_FILE}", entry["recipe"])
        files.write_status(path, {})
        files.remove_if_own(entry["copy"])


class _Erasure:
    """Erases a set of patients, tracking which encounters are deleted and which only lose rows."""

    def __init__(
        self, lake: Lake, patients: DataFrame, contents: dict[TableLocation, DataFrame]
    ):
        self.lake = lake
        self.contents = contents
        self.journal = _Journal(lake)
        self.patients = KeySet(materialize(patients.toDF("id").distinct()))
        encounters = self._remember_encounters()
        self.erased = KeySet(encounters.where("is_erased").select("_encounter"))
        self.affected = KeySet(encounters.select("_encounter"))

    def _remember_encounters(self) -> DataFrame:
        """Persist the affected encounter IDs before deleting the rows linking them to patients."""
        checksum = self.patients.keys.agg(F.hex(F.bit_xor(F.xxhash64("id")))).first()[0]
        folder = self.lake.run_path(f"erasure/encounters-{checksum}")
        references_df = union_all(
            df.select("_patient", "_encounter", F.lit(location.table).alias("table"))
            for location, df in self.contents.items()
        )
        by_encounter = self.patients.inside(references_df.dropna(), "_patient").groupBy(
            "_encounter"
        )
        is_erased = F.bool_or(F.col("table").isin("encounters", "features"))
        by_encounter.agg(is_erased.alias("is_erased")).write.parquet(folder, "append")
        return self.lake.spark.read.parquet(folder)

    def _marked(self, location: TableLocation) -> DataFrame:
        df = self.patients.mark(self.contents[location], "_patient", "_listed")
        df = self.erased.mark(df, "_encounter", "_erased")
        return df.withColumn("_erased", F.col("_listed") | F.col("_erased")).drop(
            "_listed"
        )

    def clear_export(self, location: TableLocation) -> int:
        """Delete matching rows from a Bronze or Silver folder and return the number deleted."""
        df = self._marked(location)
        batch = F.col(location.by) if location.by else F.lit(True)
        batch_stats = df.groupBy(batch.alias("batch")).agg(
            F.count_if("_erased").alias("erased"),
            F.bool_and("_erased").alias("is_emptied"),
        )
        affected_batches = batch_stats.where("erased > 0").collect()
        if affected_batches:
            remaining_df = df.where(
                ~F.col("_erased") & batch.isin([row.batch for row in affected_batches])
            )
            emptied_dates = (
                row.batch for row in affected_batches if location.by and row.is_emptied
            )
            emptied_paths = [
                self.lake.batch_folder(location.table, day) for day in emptied_dates
            ]
            self.journal.replace(location, remaining_df, emptied_batches=emptied_paths)
        return sum(row.erased for row in affected_batches)

    def clear_gold(self, location: TableLocation) -> int:
        """Rebuild a version's affected encounters, keeping splits. Return the deleted row count."""
        df = self.contents[location]
        stale_df = self.affected.inside(df, "_encounter")
        stale_count = stale_df.count()
        if not stale_count:
            return 0
        recipe = self.lake.files.read_status(f"{location.folder}/{RECIPE_FILE}") or {}
        build = (
            build_one_per_encounter if recipe.get("one_per_encounter") else build_gold
        )
        rebuilt_df = build(self._source_of(location)).drop("split")
        splits_df = stale_df.select("encounter_id", "split").distinct()
        rebuilt_df = materialize(
            salted_join(materialize(rebuilt_df), splits_df, ["encounter_id"])
        )
        unaffected_df = self.affected.outside(df, "_encounter")
        self.journal.replace(
            location, union_all([unaffected_df, rebuilt_df]), recipe=recipe
        )
        return stale_count - rebuilt_df.count()

    def _source_of(self, location: TableLocation) -> Silver:
        """Load remaining rows for affected encounters from the version's snapshot, else Bronze."""
        for day in self._whole_snapshots():
            if self.lake.version_folder(day) == location.folder:
                return Silver(
                    filter_affected_history(
                        read_snapshot(self.lake, day).tables, self.affected
                    )
                )
        return DerivedSilver(
            filter_affected_history(open_lake_tables(self.lake), self.affected)
        )

    def _whole_snapshots(self) -> set[dt.date]:
        return set.intersection(
            *(set(self.lake.snapshot_dates(table)) for table in EXPORTS)
        )


def erase_patients(lake: Lake, patients: DataFrame) -> dict[str, int]:
    """Erase the given patients and return the deleted row counts per layer and table.

    `patients` is a single-column DataFrame of IDs. A row is deleted if it references one of these
    patients or an encounter linked to one in any version. IDs are matched exactly, and merged
    charts are not included automatically. No other job may write to the lake during the erasure.
    """
    _Journal(lake).finish_all()
    contents = run_in_parallel(
        lake.spark, lambda location: _read(lake, location), _list_table_locations(lake)
    )
    if not contents:
        return {}
    erasure = _Erasure(lake, patients, contents)
    counts = Counter()
    gold_locations = {location for location in contents if location.layer == "gold"}
    export_locations = contents.keys() - gold_locations
    for erase, locations in (
        (erasure.clear_export, export_locations),
        (erasure.clear_gold, gold_locations),
    ):
        for location, row_count in run_in_parallel(
            lake.spark, erase, locations
        ).items():
            counts[f"{location.layer}/{location.table}"] += row_count
    log.info("Erased rows: %s", dict(counts))
    return dict(sorted(counts.items()))
