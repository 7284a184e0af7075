"""Validate drop zone CSV files, track schema changes and ingest them into Bronze by header name."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartmill.functions.rows import column
from chartmill.operators.tables import collect_sorted_set, union_all
from chartmill.plans.bronze import with_lineage
from chartmill.plans.dates import today_utc
from chartmill.session import run_in_parallel, create_scratch_folder
from chartmill.sources.csv_lines import (
    FILE_KEY_COLUMNS,
    count_fields,
    parse_data_records,
    field_at,
    find_headers,
    header_names,
    read_lines,
    split_fields,
)
from chartmill.sources.lake import Lake
from chartmill.sources.schemas import LINEAGE_COLUMNS, REQUIRED_HEADERS
from chartmill.sources.tables import open_tables

log = logging.getLogger(__name__)

BATCH_KEY_COLUMNS = ("table_name", "drop_date")
BatchKey = tuple[str, dt.date]

COMPLETENESS_SCHEMA = "table_name string, drop_date date, column_name string, row_count long, filled_count long"


def _coalesce_empty_array(names: Column | str) -> Column:
    return F.coalesce(names, F.array().cast("array<string>"))


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's `header_line` and header `names` (empty if the file has no records)."""
    names = _coalesce_empty_array(header_names("header")).alias("names")
    return find_headers(lines).select(*FILE_KEY_COLUMNS, "header_line", names)


def batch_columns(headers: DataFrame) -> DataFrame:
    """Return the sorted union of header names for each table and date as `columns`."""
    names = headers.select(*BATCH_KEY_COLUMNS, F.explode_outer("names").alias("name"))
    return names.groupBy(*BATCH_KEY_COLUMNS).agg(
        collect_sorted_set("name").alias("columns")
    )


def validate_files(lines: DataFrame) -> DataFrame:
    """Report each file's record count, ragged records, missing columns and header mismatch.

    Bronze uses one header per folder and maps columns by position, so a file whose header differs
    from the first in its batch would have its values loaded into the wrong columns.
    """
    field_counts = (
        count_fields(lines)
        .groupBy(*FILE_KEY_COLUMNS, "fields")
        .agg(F.count("*").alias("records"))
    )
    expected_fields = F.size("names")

    def count_records_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("records")).otherwise(0))

    file_stats = (
        extract_file_headers(lines)
        .join(field_counts, list(FILE_KEY_COLUMNS), "left")
        .groupBy(*FILE_KEY_COLUMNS, "names")
        .agg(
            F.zeroifnull(F.sum("records") - 1).alias("record_count"),
            count_records_where(F.col("fields") < expected_fields).alias(
                "short_records"
            ),
            count_records_where(F.col("fields") > expected_fields).alias(
                "long_records"
            ),
        )
    )
    first_headers = file_stats.groupBy(*BATCH_KEY_COLUMNS).agg(
        F.min_by("names", "file_name").alias("first_names")
    )
    required_by_table = F.create_map(
        *chain.from_iterable(
            (F.lit(t), F.lit(sorted(c))) for t, c in REQUIRED_HEADERS.items()
        )
    )
    missing = F.array_except(
        _coalesce_empty_array(F.try_element_at(required_by_table, "table_name")),
        "names",
    )
    return file_stats.join(first_headers, list(BATCH_KEY_COLUMNS)).select(
        *FILE_KEY_COLUMNS,
        "record_count",
        "short_records",
        "long_records",
        missing.alias("missing_columns"),
        (F.col("names") != F.col("first_names")).alias("header_differs"),
    )


def log_schema_changes(lines: DataFrame) -> DataFrame:
    """List the columns each batch adds, removes or restores, with the cumulative column count."""
    date_window = Window.partitionBy("table_name").orderBy("drop_date")
    preceding_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
    batches = batch_columns(extract_file_headers(lines)).withColumns(
        {
            "previous": _coalesce_empty_array(F.lag("columns").over(date_window)),
            "known": F.flatten(F.collect_set("columns").over(preceding_window)),
        }
    )
    changed_columns = F.concat(
        F.array_except("columns", "previous"), F.array_except("previous", "columns")
    )
    column_name = F.col("column_name")
    change_type = (
        F.when(F.array_contains("previous", column_name), "removed")
        .when(F.array_contains("known", column_name), "restored")
        .otherwise("added")
    )
    return batches.withColumn("column_name", F.explode(changed_columns)).select(
        *BATCH_KEY_COLUMNS,
        column_name,
        change_type.alias("change_type"),
        F.size(F.array_union("known", "columns")).alias("catalog_columns"),
    )


def _get_columns_by_batch(headers: DataFrame) -> dict[BatchKey, dict[str, str]]:
    """Map each batch's lowercase column names to their casing in the first file that has them."""
    distinct_headers = headers.groupBy(*BATCH_KEY_COLUMNS, "header").agg(
        F.min("file_name").alias("first_file")
    )
    name_arrays = (
        _coalesce_empty_array(parse("header")) for parse in (header_names, split_fields)
    )
    header_rows = distinct_headers.select(
        *BATCH_KEY_COLUMNS, "first_file", *name_arrays
    ).collect()
    columns_by_batch: dict[BatchKey, dict[str, str]] = {}
    for table, drop_date, _, *name_lists in sorted(header_rows):
        columns = columns_by_batch.setdefault((table, drop_date), {})
        for normalized_name, original_name in zip(*name_lists):
            if normalized_name and normalized_name not in LINEAGE_COLUMNS:
                columns.setdefault(normalized_name, original_name)
    return columns_by_batch


def parse_by_header(lines: DataFrame) -> dict[BatchKey, DataFrame]:
    """Return a DataFrame per table and date, mapping each file's fields by its own header.

    Each batch has exactly the columns in its headers; only distinct headers are collected to the
    driver. Multiple batches are parsed in one pass and staged in scratch storage partitioned by
    batch, so each DataFrame reads only its own partition.
    """
    spark = lines.sparkSession
    headers = find_headers(lines)
    columns_by_batch = _get_columns_by_batch(headers)
    batch_labels = F.lit([f"{table}/{day}" for table, day in columns_by_batch]).cast(
        "array<string>"
    )
    batch_index = (
        F.array_position(batch_labels, F.concat_ws("/", *BATCH_KEY_COLUMNS)) - 1
    )
    target_columns = F.lit(list(map(list, columns_by_batch.values()))).cast(
        "array<array<string>>"
    )[batch_index]
    positions = F.transform(
        target_columns, lambda name: F.array_position(header_names("header"), name) - 1
    )
    layouts = headers.withColumns({"batch": batch_index, "positions": positions}).drop(
        "header"
    )
    records = parse_data_records(lines, layouts).select("batch", "positions", "fields")
    if len(columns_by_batch) > 1:
        staging_path = f"{create_scratch_folder(spark, 'records')}/parsed"
        records.write.parquet(staging_path, partitionBy="batch")
        records = spark.read.schema(records.schema).parquet(staging_path)

    def select_batch(index: int, names: Iterable[str]) -> DataFrame:
        values = (
            field_at(F.col("positions")[i]).alias(name) for i, name in enumerate(names)
        )
        return records.where(F.col("batch") == index).select(*values)

    return {
        key: select_batch(index, columns_by_batch[key].values())
        for index, key in enumerate(columns_by_batch)
    }


def parse_one_batch(lines: DataFrame) -> DataFrame:
    """Parse one table's files as a single batch, ignoring dates. Empty input yields no columns."""
    batches = parse_by_header(lines.withColumn("drop_date", F.lit(today_utc())))
    return next(iter(batches.values()), lines.limit(0).select())


def land_by_header(
    lines: DataFrame, lake: Lake, source_path: str
) -> dict[str, dict[dt.date, int]]:
    """Write a Bronze batch for each table and date in `lines` and return their row counts."""
    batches = parse_by_header(lines)

    def ingest_batch(key: BatchKey) -> int:
        return lake.write_batch(key[0], with_lineage(batches[key], source_path), key[1])

    counts: dict[str, dict[dt.date, int]] = {}
    for (table, drop_date), row_count in run_in_parallel(
        lake.spark, ingest_batch, batches
    ).items():
        counts.setdefault(table, {})[drop_date] = row_count
    return counts


def run_bronze_by_header(
    source: Lake,
    destination: Lake,
    ingestion_date: dt.date | None = None,
    *,
    written_at: dt.datetime | None = None,
) -> dict[str, int]:
    """Ingest any drop zone tables like `run_bronze`, allowing columns to differ between files.

    Supports multiline records, CRLF line endings and byte order marks. Any file can be split across
    tasks, at the cost of an extra scan for headers and, for multiline records, a shuffle.
    """
    batch_date = ingestion_date or today_utc()

    def ingest_table(table: str) -> int:
        folder = source.drop_folder(table)
        df = parse_one_batch(read_lines(source.spark, folder))
        return destination.write_batch(
            table, with_lineage(df, folder, written_at), batch_date
        )

    counts = run_in_parallel(source.spark, ingest_table, source.drop_tables())
    log.info("Bronze batch %s: %s", batch_date, counts)
    return counts


def compute_column_completeness(
    lake: Lake, table: str, dates: Iterable[dt.date]
) -> DataFrame:
    """Count rows and non-null values per batch date and column of the combined Bronze table."""
    bronze_df = lake.read_batches(table)
    names = [name for name in bronze_df.columns if name not in LINEAGE_COLUMNS]
    counts_df = bronze_df.groupBy(F.col("ingestion_date").alias("drop_date")).agg(
        F.count("*").alias("rows"),
        F.array(*(F.count(column(name)) for name in names))
        .cast("array<long>")
        .alias("filled"),
    )
    exploded_dates = F.explode(F.lit(list(dates))).alias("drop_date")
    dates_df = lake.spark.range(1, numPartitions=1).select(exploded_dates)
    exploded_names = F.posexplode(F.lit(names).cast("array<string>")).alias(
        "at", "column_name"
    )
    return (
        dates_df.join(counts_df, "drop_date", "left")
        .select("*", exploded_names)
        .select(
            F.lit(table).alias("table_name"),
            "drop_date",
            F.lower("column_name").alias("column_name"),
            F.zeroifnull("rows").alias("row_count"),
            F.zeroifnull(F.get("filled", "at")).alias("filled_count"),
        )
    )


def drop_zone_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each drop zone file for missing columns, ragged records and a mismatched header."""
    return validate_files(open_tables(spark, data_dir)["drop_lines"])


def schema_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns each export adds or removes. The catalog schema only gains columns."""
    return log_schema_changes(open_tables(spark, data_dir)["drop_lines"])


def evolving_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest batches with different schemas, read them as one table and report completeness."""
    lake = Lake.temporary(spark)
    dates = land_by_header(open_tables(spark, data_dir)["drop_lines"], lake, data_dir)
    if not dates:
        return spark.createDataFrame([], COMPLETENESS_SCHEMA)
    completeness = run_in_parallel(
        spark,
        lambda table: compute_column_completeness(lake, table, dates[table]),
        dates,
    )
    return union_all(completeness.values())
