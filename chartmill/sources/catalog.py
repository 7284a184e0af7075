"""Register the lake's layers as external SQL tables."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartmill.functions.rows import column, quote_identifier
from chartmill.operators.tables import union_all
from chartmill.session import run_in_parallel
from chartmill.sources.files import HadoopFileSystem
from chartmill.sources.lake import Lake
from chartmill.sources.schemas import LINEAGE_COLUMNS

log = logging.getLogger(__name__)

# The partition columns of each layer's tables, with their types.
PARTITION_COLUMNS = {
    "bronze": {"ingestion_date": "DATE"},
    "silver": {"processing_date": "DATE"},
    "gold": {"version": "DATE", "split": "STRING"},
}

# The table property that records which lake a table was registered from.
LAKE_PROPERTY = "chartmill.lake"

PARTITION_COUNTS_SCHEMA = (
    "layer string, table_name string, partition_name string, row_count long"
)
COLUMN_REPORT_SCHEMA = (
    "table_name string, column_name string, status string,"
    " row_count long, filled_count long, batch_count long"
)


class CatalogChange(NamedTuple):
    """A table, column or partition that discovery found `added` to storage or `missing` from it."""

    table: str
    kind: str
    name: str
    status: str


def _diff_catalog_entries(
    table: str, kind: str, registered: Iterable[str], stored: Iterable[str]
) -> list[CatalogChange]:
    registered, stored = set(registered), set(stored)
    statuses = {
        name: "added" if name in stored else "missing"
        for name in sorted(registered ^ stored)
    }
    return [
        CatalogChange(table, kind, name, status) for name, status in statuses.items()
    ]


def _quote_sql_literal(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


class LayerCatalog:
    """Catalog of a lake's external tables, with one database per layer: `<prefix>_<layer>_<stage>`.

    Tables and columns are discovered from storage. Schema evolution is additive: anything missing
    from storage is logged for investigation and reads as null or empty. Tables are never dropped or
    repointed at another lake. Only missing or incomplete partitions are dropped from the catalog.
    """

    def __init__(self, lake: Lake, stage: str = "dev", prefix: str = "clinical"):
        if not re.fullmatch(r"\w+", prefix + stage, re.ASCII):
            raise ValueError(
                "stage and prefix may hold only letters, digits and underscores"
            )
        self.spark = lake.spark
        self.lake = Lake(lake.spark, lake.files.qualified(lake.root))
        self.stage = stage
        self.prefix = prefix

    def database(self, layer: str) -> str:
        return f"{self.prefix}_{layer}_{self.stage}"

    def table_name(self, layer: str, table: str) -> str:
        return f"{self.database(layer)}.{quote_identifier(table)}"

    def refresh(self) -> list[str]:
        """Register all fully written data without copying it, and return the table names.

        Call this after each workflow run to expose new tables, columns and partitions. It is
        idempotent.
        """
        run_in_parallel(self.spark, self.discover, PARTITION_COLUMNS)
        return [self.table_name(*table) for table in self._all_defined()]

    def discover(self, layer: str) -> list[CatalogChange]:
        """Sync one layer's database with storage and return the differences found."""
        # Keep the database outside the layer's folder so that dropping it cannot delete data.
        location = _quote_sql_literal(f"{self.lake.root}/catalog/{layer}")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database(layer)} LOCATION {location}"
        )
        tables = sorted({*self._stored_tables(layer), *self._defined(layer)})
        changes_by_table = run_in_parallel(
            self.spark, lambda table: self._register(layer, table), tables
        )
        changes = [change for table in tables for change in changes_by_table[table]]
        for (table, kind), group in groupby(changes, lambda change: change[:2]):
            if missing := [
                change.name for change in group if change.status == "missing"
            ]:
                name = self.table_name(layer, table)
                log.warning(
                    "%s has a %s that is no longer stored: %s", name, kind, missing
                )
        return changes

    def partition_counts(self) -> DataFrame:
        """Count the rows in each partition of each registered table, querying via the catalog."""
        dfs = [self._partition_of_each_row(*table) for table in self._all_defined()]
        if not dfs:
            return self.spark.createDataFrame([], PARTITION_COUNTS_SCHEMA)
        return (
            union_all(dfs).groupBy(dfs[0].columns).agg(F.count("*").alias("row_count"))
        )

    def column_report(self, layer: str, changes: Iterable[CatalogChange]) -> DataFrame:
        """Report each registered source column's completeness and its status in `changes`."""
        statuses = {(c.table, c.name): c.status for c in changes if c.kind == "column"}

        def profile_table(table: str) -> DataFrame:
            df = self.spark.table(self.table_name(layer, table))
            batch_column, *_ = partition_columns = list(PARTITION_COLUMNS[layer])
            names = df.drop(*LINEAGE_COLUMNS, *partition_columns).columns
            non_null_counts = (
                F.count(column(name)).alias(f"filled_{n}")
                for n, name in enumerate(names)
            )
            batch_counts_df = df.groupBy(batch_column).agg(
                F.count("*").alias("rows"), *non_null_counts
            )
            column_stats = (
                F.struct(
                    F.lit(table),
                    F.lit(name),
                    F.lit(statuses.get((table, name), "kept")),
                    *(
                        F.zeroifnull(F.sum(count_column))
                        for count_column in ("rows", f"filled_{n}")
                    ),
                    F.count("*"),
                )
                for n, name in enumerate(map(str.lower, names))
            )
            stats_array = F.array(*column_stats).cast(
                f"array<struct<{COLUMN_REPORT_SCHEMA}>>"
            )
            return batch_counts_df.agg(stats_array.alias("entries")).select(
                F.inline("entries")
            )

        reports = list(map(profile_table, self._defined(layer)))
        return (
            union_all(reports)
            if reports
            else self.spark.createDataFrame([], COLUMN_REPORT_SCHEMA)
        )

    def _defined(self, layer: str) -> list[str]:
        """List the tables in a layer's database that were registered from this lake."""
        if not self.spark.catalog.databaseExists(self.database(layer)):
            return []
        table_rows = self.spark.sql(f"SHOW TABLES IN {self.database(layer)}").collect()
        tables = (row.tableName for row in table_rows if not row.isTemporary)
        return sorted(
            table for table in tables if self._owner(layer, table) == self.lake.root
        )

    def _all_defined(self) -> list[tuple[str, str]]:
        return [
            (layer, table)
            for layer in PARTITION_COLUMNS
            for table in self._defined(layer)
        ]

    def _owner(self, layer: str, table: str) -> str:
        statement = (
            f"SHOW TBLPROPERTIES {self.table_name(layer, table)} ('{LAKE_PROPERTY}')"
        )
        return self.spark.sql(statement).collect()[0]["value"]

    def _stored_tables(self, layer: str) -> set[str]:
        if layer == "gold":
            return {"features"}
        fs, parents = self.lake.files, [f"{self.lake.root}/{layer}"]
        if layer == "silver":
            parents = [
                f"{parents[0]}/{snapshot}" for snapshot in fs.subfolders(parents[0])
            ]
        folders = {name for parent in parents for name in fs.subfolders(parent)}
        tables = {name for name in folders if re.fullmatch("[a-z0-9_]+", name)}
        if tables != folders:
            log.warning(
                "These %s folders cannot name a table: %s",
                layer,
                sorted(folders - tables),
            )
        return tables

    def _partition_of_each_row(self, layer: str, table: str) -> DataFrame:
        parts = (F.concat(F.lit(f"{name}="), name) for name in PARTITION_COLUMNS[layer])
        return self.spark.table(self.table_name(layer, table)).select(
            F.lit(layer).alias("layer"),
            F.lit(table).alias("table_name"),
            F.concat_ws("/", *parts).alias("partition_name"),
        )

    def _stored_partitions(self, layer: str, table: str) -> dict[str, str]:
        """Map each complete partition's name, e.g. `version=2025-01-06/split=val`, to its folder."""
        lake = self.lake
        if layer == "bronze":
            return {
                f"ingestion_date={d}": lake.batch_folder(table, d)
                for d in lake.batch_dates(table)
            }
        if layer == "silver":
            days = lake.snapshot_dates(table)
            return {
                f"processing_date={day}": lake.silver_folder(table, day) for day in days
            }
        return {
            f"version={version}/split={split}": f"{lake.version_folder(version)}/split={split}"
            for version in lake.versions()
            for split in lake.files.partition_values(
                lake.version_folder(version), "split"
            )
        }

    def _register(self, layer: str, table: str) -> list[CatalogChange]:
        name = self.table_name(layer, table)
        partitions = self._stored_partitions(layer, table)
        table_exists = self.spark.catalog.tableExists(name)
        stored_schema = StructType()
        existing_columns = []
        if partitions:
            reader = self.spark.read.options(mergeSchema=True, recursiveFileLookup=True)
            stored_schema = (
                reader.parquet(*partitions.values())
                .drop(*PARTITION_COLUMNS[layer])
                .schema
            )
        if table_exists:
            existing_columns = self._extend(layer, table, stored_schema)
        elif partitions:
            self._create(layer, table, stored_schema)
        else:
            return []
        existing_partitions = self._serve(name, partitions)
        return [
            *_diff_catalog_entries(
                table, "table", [table] * table_exists, [table] * bool(partitions)
            ),
            *_diff_catalog_entries(
                table, "column", existing_columns, map(str.lower, stored_schema.names)
            ),
            *_diff_catalog_entries(table, "partition", existing_partitions, partitions),
        ]

    def _serve(self, name: str, partitions: dict[str, str]) -> set[str]:
        """Sync the table's partitions (metadata only) and return those registered before."""

        def format_spec(partition: str) -> str:
            pairs = (part.split("=") for part in partition.split("/"))
            return f"PARTITION ({', '.join(f'{key} = {_quote_sql_literal(value)}' for key, value in pairs)})"

        existing = {
            row[0] for row in self.spark.sql(f"SHOW PARTITIONS {name}").collect()
        }
        if stale := existing - partitions.keys():
            self.spark.sql(
                f"ALTER TABLE {name} DROP IF EXISTS {', '.join(map(format_spec, stale))}"
            )
        if new := partitions.keys() - existing:
            clauses = (
                f"{format_spec(p)} LOCATION {_quote_sql_literal(partitions[p])}"
                for p in new
            )
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(clauses)}")
        self.spark.catalog.refreshTable(name)
        return existing

    def _table_folder(self, layer: str, table: str) -> str:
        if layer == "bronze":
            return self.lake.bronze_folder(table)
        if layer == "gold":
            return self.lake.gold_folder()
        # Silver is laid out by date, then table, so no folder contains only this table's partitions.
        placeholder = f"{self.lake.root}/catalog/silver/{table}"
        self.lake.files.make_folder(placeholder)
        return placeholder

    def _create(self, layer: str, table: str, stored_schema: StructType) -> None:
        partition_ddl = ", ".join(
            f"{key} {dtype}" for key, dtype in PARTITION_COLUMNS[layer].items()
        )
        location = _quote_sql_literal(self._table_folder(layer, table))
        self.spark.sql(
            f"CREATE TABLE {self.table_name(layer, table)} ({stored_schema.toDDL()}) USING parquet"
            f" PARTITIONED BY ({partition_ddl}) LOCATION {location}"
            f" TBLPROPERTIES ('{LAKE_PROPERTY}' = {_quote_sql_literal(self.lake.root)})"
        )

    def _extend(self, layer: str, table: str, stored_schema: StructType) -> list[str]:
        """Add new columns to the table's schema and return its previous column names, lowercased."""
        name = self.table_name(layer, table)
        if self._owner(layer, table) != self.lake.root:
            raise ValueError(
                f"{name} belongs to other data; choose another stage or prefix"
            )
        existing_columns = [
            c.lower()
            for c in self.spark.table(name).drop(*PARTITION_COLUMNS[layer]).columns
        ]
        new_columns = StructType(
            [
                field
                for field in stored_schema
                if field.name.lower() not in existing_columns
            ]
        )
        if new_columns.fields:
            self.spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({new_columns.toDDL()})")
        return existing_columns


def catalog_layer(
    spark: SparkSession, folder: str, stage: str = "dev", prefix: str = "clinical"
) -> DataFrame:
    """Register the tables in one layer's folder and return a report on the registered columns."""
    root, _, layer = HadoopFileSystem(spark).qualified(folder).rpartition("/")
    if layer not in PARTITION_COLUMNS:
        raise ValueError(
            f"{folder} is not the folder of one of {list(PARTITION_COLUMNS)}"
        )
    catalog = LayerCatalog(Lake(spark, root), stage, prefix)
    return catalog.column_report(layer, catalog.discover(layer))
