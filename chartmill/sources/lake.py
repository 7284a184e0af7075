"""Storage layout of the data lake, relative to its root folder.

drop-zone/<table>/                          CSV exports awaiting ingestion
code-lists/<name>.csv                       valid diagnosis codes and their changes
bronze/<table>/ingestion_date=<date>/       one overwritable, all-string batch per date
silver/processing_date=<date>/<table>/      one validated snapshot per date
gold/version=<date>/split=<split>/          one training dataset per date
quarantine/<table>/processing_date=<date>/  rows rejected by Silver
aside/<layer>/<table>/copy=<name>/          staged or superseded output
live/<job>/                                 tables maintained by streaming jobs
runs/                                       status files and stream checkpoints
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from chartmill.functions.rows import column
from chartmill.functions.splits import SPLITS
from chartmill.session import (
    run_in_parallel,
    create_parquet_writer,
    create_scratch_folder,
)
from chartmill.sources.files import HadoopFileSystem
from chartmill.sources.schemas import (
    EXPORTS,
    GOLD_SCHEMA,
    RENAMED_HEADERS,
    SOURCE_COLUMNS,
    SOURCE_PATH,
    INGESTION_TIMESTAMP,
    bronze_schema,
)

# Metadata file recording how a Gold version was built.
RECIPE_FILE = "_recipe.json"

# Takes the row count per split and returns whether the version may be published.
SplitCheck = Callable[[Mapping[str, int]], bool]


class RefusedVersionError(RuntimeError):
    """Raised when a Gold version fails split validation and is not published."""


class UnfinishedOutputError(RuntimeError):
    """Raised when a requested snapshot or version is missing or partially written."""


def normalize_column_name(table: str, stored_name: str) -> str:
    """Return the canonical name that jobs use for a stored column."""
    renames = {**RENAMED_HEADERS.get(table, {}), INGESTION_TIMESTAMP: "ingested_at"}
    return renames.get(stored_name.lower(), stored_name.lower())


def restore_column_names(table: str, df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Rename conformed columns back to their original names in `stored_df`."""
    stored_names = {
        normalize_column_name(table, name): name for name in stored_df.columns
    }
    return df.toDF(*(stored_names.get(name, name) for name in df.columns))


def conform_schema(table: str, stored_df: DataFrame) -> DataFrame:
    """Conform a stored table to the column names and order that jobs expect.

    Headers may arrive in any case and order. Standard columns come first, then extra columns, then
    lineage columns, because ties between versions of a row are broken from left to right.
    """
    variants: dict[str, list[Column]] = {}
    for name in stored_df.columns:
        variants.setdefault(normalize_column_name(table, name), []).append(column(name))
    standard_cols = SOURCE_COLUMNS.get(table, ())
    lineage_cols = ("ingestion_date", "ingested_at", SOURCE_PATH)
    extra_cols = (name for name in variants if name not in standard_cols + lineage_cols)
    names = [
        name
        for name in (*standard_cols, *extra_cols, *lineage_cols)
        if name in variants
    ]
    return stored_df.select(
        *(F.coalesce(*variants[name]).alias(name) for name in names)
    )


def _to_safe_folder_name(table: str) -> str:
    """Escape a table name as one path segment, preventing traversal, hidden names and globbing."""
    return (
        re.sub(r"^_|[^A-Za-z0-9_-]", lambda match: f"+{ord(match[0]):x}+", table) or "+"
    )


def _replace(
    df: DataFrame, folder: str, *metrics: Column, by: str | None = None
) -> dict[str, int]:
    """Overwrite an entire folder and return the `metrics` observed during the write."""
    observation = Observation()
    observed_df = df.observe(observation, *metrics)
    writer = create_parquet_writer(observed_df).option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(folder, mode="overwrite", partitionBy=by)
    return observation.get


def _replace_table(df: DataFrame, folder: str) -> int:
    return _replace(df, folder, F.count("*").alias("rows"))["rows"]


class Lake:
    """Readers and writers for the layers under `root`, a path on any Hadoop file system."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = HadoopFileSystem(spark)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the shared scratch space."""
        return cls(spark, create_scratch_folder(spark, "lake"))

    def drop_folder(self, table: str) -> str:
        return f"{self.root}/drop-zone/{_to_safe_folder_name(table)}/"

    def drop_tables(self) -> list[str]:
        """List the tables that have a folder in the drop zone."""
        folders = self.files.subfolders(f"{self.root}/drop-zone")
        tables = [
            re.sub(r"\+([0-9a-f]+)\+", lambda m: chr(int(m[1], 16)), name)
            for name in folders
        ]
        if list(map(_to_safe_folder_name, tables)) != folders:
            raise ValueError(
                f"name table folders with letters, digits, - and _ only: {folders}"
            )
        return tables

    def code_list_path(self, name: str = "diagnosis_codes") -> str:
        return f"{self.root}/code-lists/{name}.csv"

    def bronze_folder(self, table: str) -> str:
        return f"{self.root}/bronze/{_to_safe_folder_name(table)}"

    def batch_folder(self, table: str, ingestion_date: dt.date) -> str:
        return (
            f"{self.bronze_folder(table)}/ingestion_date={ingestion_date.isoformat()}"
        )

    def snapshot_folder(self, processing_date: dt.date) -> str:
        return f"{self.root}/silver/processing_date={processing_date.isoformat()}"

    def silver_folder(self, table: str, processing_date: dt.date) -> str:
        return f"{self.snapshot_folder(processing_date)}/{_to_safe_folder_name(table)}"

    def gold_folder(self) -> str:
        return f"{self.root}/gold"

    def version_folder(self, version: dt.date) -> str:
        return f"{self.gold_folder()}/version={version.isoformat()}"

    def quarantine_folder(self, table: str, processing_date: dt.date) -> str:
        day = processing_date.isoformat()
        return f"{self.root}/quarantine/{_to_safe_folder_name(table)}/processing_date={day}"

    def run_path(self, name: str) -> str:
        return f"{self.root}/runs/{name}"

    def aside_folder(self, layer: str, table: str, copy_name: str) -> str:
        return (
            f"{self.root}/aside/{layer}/{_to_safe_folder_name(table)}/copy={copy_name}"
        )

    def aside_folders(self, layer: str, table: str) -> list[str]:
        """List a table's unpublished (staged or superseded) folders."""
        parent = self.aside_folder(layer, table, "").rpartition("/")[0]
        return [f"{parent}/{name}" for name in self.files.children(parent)]

    @contextmanager
    def _replacing(
        self, folder: str, layer: str, table: str, day: dt.date
    ) -> Iterator[str]:
        """Yield a staging folder that replaces `folder` only if the block succeeds."""
        prefix = self.aside_folder(layer, table, f"{day}-{uuid.uuid4().hex}")
        staging_folder = f"{prefix}-candidate"
        self.files.claim(staging_folder)
        try:
            yield staging_folder
            self._switch(folder, staging_folder, f"{prefix}-superseded")
        finally:
            self.files.remove_if_own(staging_folder)

    def _switch(self, folder: str, staging_folder: str, backup_folder: str) -> None:
        """Swap in a staging folder, keeping a backup of the previous data for rollback."""
        if self.files.exists(folder):
            self.files.move(folder, backup_folder)
        try:
            self._move_in(staging_folder, folder)
        finally:
            if self.files.exists(backup_folder) and not self.files.exists(folder):
                self.files.move(backup_folder, folder)

    def _move_in(self, staging_folder: str, folder: str) -> None:
        """Move a staging folder into place, unless a concurrent job has already moved it."""
        try:
            self.files.move(staging_folder, folder)
        except OSError:
            if self.files.exists(staging_folder) or not self.files.exists(folder):
                raise

    def _finish_switches(
        self, layer: str, table: str, folder_fn: Callable[[dt.date], str]
    ) -> None:
        """Complete folder swaps left by jobs that were killed between the two renames.

        A staging folder is known to be complete once its backup folder exists. Without recovery,
        its date would be silently missing from the table.
        """
        unpublished_paths = self.aside_folders(layer, table)
        for path in unpublished_paths:
            match = re.fullmatch(r"(.*/copy=(.{10})-[0-9a-f]+)-candidate", path)
            if match and f"{match[1]}-superseded" in unpublished_paths:
                folder = folder_fn(dt.date.fromisoformat(match[2]))
                if not self.files.exists(folder):
                    self._move_in(path, folder)

    def _dates(self, folder: str, name: str) -> list[dt.date]:
        return [
            dt.date.fromisoformat(day)
            for day in self.files.partition_values(folder, name)
        ]

    # Bronze

    def batch_dates(self, table: str) -> list[dt.date]:
        self._finish_switches("bronze", table, partial(self.batch_folder, table))
        return self._dates(self.bronze_folder(table), "ingestion_date")

    def landing_folder(self, table: str) -> str:
        """Return the folder that holds a table's incremental ingestion state."""
        return self.run_path(f"landing-{_to_safe_folder_name(table)}")

    def is_landed_incrementally(self, table: str) -> bool:
        return self.files.exists(self.landing_folder(table))

    def _check_takes_batches(self, table: str) -> None:
        if self.is_landed_incrementally(table):
            raise ValueError(
                f"{table} is landed incrementally; a batch would repeat its files"
            )

    def write_batch(self, table: str, df: DataFrame, ingestion_date: dt.date) -> int:
        """Overwrite only this date's batch, keeping it intact on failure. Return the row count."""
        self._check_takes_batches(table)
        folder = self.batch_folder(table, ingestion_date)
        if ingestion_date not in self.batch_dates(table):
            return _replace_table(df, folder)
        with self._replacing(folder, "bronze", table, ingestion_date) as staging_folder:
            return _replace_table(df, staging_folder)

    def extend_batch(
        self, table: str, df: DataFrame, day: dt.date, batch_id: int
    ) -> int:
        """Idempotently append a micro-batch to one date's batch.

        Rows are staged and recorded as complete before their files are moved into the partition.
        A retry moves only the remaining files. Returns the micro-batch's row count.
        """
        staging_folder = self.aside_folder("bronze", table, f"portion-{batch_id}")
        status_path = f"{self.landing_folder(table)}/portion.json"
        status = self.files.read_status(status_path) or {}
        if status.get("portion") != batch_id:
            self.files.claim(staging_folder)
            status = {
                "portion": batch_id,
                "day": str(day),
                "rows": _replace_table(df, staging_folder),
            }
            self.files.write_status(status_path, status)
        folder = self.batch_folder(table, dt.date.fromisoformat(status["day"]))
        for name in self.files.children(staging_folder):
            self.files.move(f"{staging_folder}/{name}", f"{folder}/{name}")
        self.files.remove_if_own(staging_folder)
        return status["rows"]

    def import_batches(
        self, table: str, history_df: DataFrame, source_path: str
    ) -> None:
        """Write rows that already have `ingestion_date` and `ingested_at` as one batch per date."""
        self._check_takes_batches(table)
        bronze_df = history_df.withColumnRenamed("ingested_at", INGESTION_TIMESTAMP)
        writer = create_parquet_writer(
            bronze_df.withColumn(SOURCE_PATH, F.lit(source_path))
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.bronze_folder(table), mode="overwrite", partitionBy="ingestion_date"
        )

    def read_batches(self, table: str) -> DataFrame:
        """Read all batches as stored, merging their schemas.

        Falls back to the table's standard schema if no rows have been ingested yet.
        """
        reader = self.spark.read.option("mergeSchema", True)
        if not self.batch_dates(table):
            reader = reader.schema(bronze_schema(table))
        return reader.parquet(self.bronze_folder(table))

    def read_history(self, table: str) -> DataFrame:
        """Read all batches, conformed to the schema that the Silver job and reports expect."""
        return conform_schema(table, self.read_batches(table))

    # Silver

    def _manifest_path(self, processing_date: dt.date) -> str:
        return f"{self.snapshot_folder(processing_date)}/_snapshot.json"

    def has_silver_table(self, table: str, processing_date: dt.date) -> bool:
        """Return whether the table is part of a fully committed snapshot.

        Snapshots from other writers have no manifest, so the table's `_SUCCESS` marker is used.
        """
        manifest = self.files.read_status(self._manifest_path(processing_date))
        if manifest is None:
            return self.files.is_committed(self.silver_folder(table, processing_date))
        return table in manifest

    def snapshot_dates(self, table: str) -> list[dt.date]:
        dates = self._dates(f"{self.root}/silver", "processing_date")
        return [day for day in dates if self.has_silver_table(table, day)]

    def snapshot_inputs(self, processing_date: dt.date) -> dict[str, Any] | None:
        """Return a snapshot's input lineage, if it was recorded and applies to all its tables."""
        return (self.files.read_status(self._manifest_path(processing_date)) or {}).get(
            "_inputs"
        )

    def write_snapshot(
        self,
        tables: Mapping[str, DataFrame],
        processing_date: dt.date,
        inputs: Mapping[str, Any] | None = None,
    ) -> dict[str, int]:
        """Overwrite the given tables in one date's snapshot and return the row count per table.

        Committed tables stay readable until all replacements are written. They are removed from the
        manifest only during the folder swap, so readers never accept a mix of old and new data.
        Other tables in the snapshot are left unchanged.
        """
        day = processing_date
        manifest_path = self._manifest_path(processing_date)
        committed = [
            table for table in (*EXPORTS, *tables) if self.has_silver_table(table, day)
        ]
        unchanged = {table: None for table in committed if table not in tables}
        if not self.files.exists(manifest_path):
            self.files.write_status(manifest_path, dict.fromkeys(committed))
        folders = {table: self.silver_folder(table, day) for table in tables}
        with ExitStack() as stack:
            for table in filter(committed.__contains__, tables):
                replacement = self._replacing(folders[table], "silver", table, day)
                folders[table] = stack.enter_context(replacement)
            counts = run_in_parallel(
                self.spark,
                lambda table: self._write_silver_table(
                    table, tables[table], folders[table]
                ),
                tables,
            )
            self.files.write_status(manifest_path, unchanged)
        self.files.write_status(
            manifest_path, {**unchanged, **counts, "_inputs": inputs}
        )
        return counts

    def _write_silver_table(self, table: str, df: DataFrame, folder: str) -> int:
        return _replace_table(
            df.withColumnRenamed("ingested_at", INGESTION_TIMESTAMP), folder
        )

    def read_silver_files(self, table: str, processing_date: dt.date) -> DataFrame:
        """Read a table from a committed snapshot with its stored schema."""
        if not self.has_silver_table(table, processing_date):
            raise UnfinishedOutputError(
                f"no finished Silver {table} for {processing_date}"
            )
        return self.spark.read.parquet(self.silver_folder(table, processing_date))

    def read_silver_table(self, table: str, processing_date: dt.date) -> DataFrame:
        """Read a table from a committed snapshot and conform its schema."""
        return conform_schema(table, self.read_silver_files(table, processing_date))

    def write_quarantine(
        self, table: str, df: DataFrame, processing_date: dt.date
    ) -> int:
        """Overwrite one date's quarantined rows and return the row count."""
        return _replace_table(df, self.quarantine_folder(table, processing_date))

    def read_quarantine(self, table: str, processing_date: dt.date) -> DataFrame:
        return self.spark.read.parquet(self.quarantine_folder(table, processing_date))

    # Gold

    def versions(self) -> list[dt.date]:
        """List the committed Gold versions."""
        self._finish_switches("gold", "features", self.version_folder)
        dates = self._dates(self.gold_folder(), "version")
        return [
            day for day in dates if self.files.is_committed(self.version_folder(day))
        ]

    def write_version(
        self,
        gold_df: DataFrame,
        version: dt.date,
        split_check: SplitCheck | None = None,
        recipe: Mapping[str, Any] | None = None,
    ) -> dict[str, int]:
        """Overwrite an entire version, including now-empty splits. Return the row count per split.

        Rows are staged and counted first. If the write fails or `split_check` rejects the counts,
        the published version is left unchanged.
        """
        metrics = (
            F.count_if(F.col("split") == split).alias(split) for split in sorted(SPLITS)
        )
        folder = self.version_folder(version)
        self._finish_switches("gold", "features", self.version_folder)
        with self._replacing(folder, "gold", "features", version) as staging_folder:
            counts = dict(
                sorted(_replace(gold_df, staging_folder, *metrics, by="split").items())
            )
            if split_check and not split_check(counts):
                raise RefusedVersionError(
                    f"Gold version {version} was refused with {counts}"
                )
            self.files.write_status(
                f"{staging_folder}/{RECIPE_FILE}", dict(recipe or {})
            )
        return counts

    def version_recipe(self, version: dt.date) -> dict[str, Any]:
        """Return the build metadata of a committed version."""
        return (
            self.files.read_status(f"{self._finished_folder(version)}/{RECIPE_FILE}")
            or {}
        )

    def _finished_folder(self, version: dt.date) -> str:
        self._finish_switches("gold", "features", self.version_folder)
        if not self.files.is_committed(self.version_folder(version)):
            raise UnfinishedOutputError(f"no finished Gold version {version}")
        return self.version_folder(version)

    def read_version(self, version: dt.date, *extra_fields: StructField) -> DataFrame:
        """Read a committed version with the Gold columns followed by any stored `extra_fields`."""
        folder = self._finished_folder(version)
        schema = StructType([*GOLD_SCHEMA, *extra_fields])
        return self.spark.read.schema(schema).parquet(folder).select(*schema.names)

    def read_versions(self) -> DataFrame:
        """Read all committed versions, including the `version` partition column."""
        schema = StructType(list(GOLD_SCHEMA)).add("version", "date")
        reader = self.spark.read.schema(schema).option("basePath", self.gold_folder())
        return reader.parquet(*map(self.version_folder, self.versions())).select(
            *schema.names
        )
