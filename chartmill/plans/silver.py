"""Silver layer: deduplicated encounters, validated diagnoses and cleaned notes."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chartmill.functions.parsing import parse_amount, parse_timestamp
from chartmill.functions.rows import all_not_null, get_matching_names
from chartmill.functions.text import clean_note, survives_cleaning
from chartmill.operators.code_list import CodeList, with_canonical_code
from chartmill.operators.skew import HotKeys, find_hot_keys
from chartmill.operators.tables import (
    get_latest_per_key,
    drop_null_rows,
    drop_blank_text,
)
from chartmill.session import run_in_parallel
from chartmill.sources.csv_files import SINGLE_LINE_DIALECT, Dialect, read_csv
from chartmill.sources.inputs import describe_inputs
from chartmill.sources.lake import Lake, conform_schema, restore_column_names
from chartmill.sources.schemas import EXPORTS, SOURCE_COLUMNS
from chartmill.sources.tables import LazyTables, open_tables, add_missing_text_columns

log = logging.getLogger(__name__)

# An encounter row is complete if all of these are non-null. Blank or malformed values are allowed.
REQUIRED_FIELDS = ("id", "patient", "start_time")


def filter_complete_encounters(encounters: DataFrame) -> DataFrame:
    """Drop encounter rows with a null required field, without deduplicating."""
    return drop_null_rows(encounters, REQUIRED_FIELDS)


def get_latest_encounters(encounters: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Return the latest complete row per id, with any `agg_exprs` computed over its complete rows.

    Incomplete rows are dropped first, so a newer incomplete row never replaces an older complete
    one. Rows are ordered by ingestion time, not batch date, so a backfill takes precedence.
    """
    return get_latest_per_key(
        filter_complete_encounters(encounters), "id", ["ingested_at"], *agg_exprs
    )


def get_latest_encounter_values(encounters: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` from `get_latest_encounters`, pruning early to reduce scan and shuffle size.

    Ties are broken by column order, so columns to the right of the last selected or required one
    cannot affect the result and are dropped, except for `ingested_at`.
    """
    last_index = max(map(encounters.columns.index, (*REQUIRED_FIELDS, *columns)))
    unused_columns = (
        name for name in encounters.columns[last_index + 1 :] if name != "ingested_at"
    )
    return get_latest_encounters(encounters.drop(*unused_columns)).select(*columns)


def get_latest_patients(patients: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Return the latest row per patient id, with any `agg_exprs` computed over all its rows."""
    return get_latest_per_key(
        drop_null_rows(patients, ["id"]), "id", ["ingested_at"], *agg_exprs
    )


def with_cleaned_note_text(notes: DataFrame) -> DataFrame:
    """Clean `note_text` in every row, setting it to null if the result is empty."""
    return notes.withColumn("note_text", clean_note("note_text"))


def get_usable_notes(notes: DataFrame) -> DataFrame:
    """Clean raw notes, dropping those with a null encounter id or no text after cleaning."""
    notes_with_encounter_id = drop_null_rows(notes, ["encounter_id"])
    return with_cleaned_note_text(
        notes_with_encounter_id.where(survives_cleaning("note_text"))
    )


class Silver:
    """Expose already transformed Silver `tables` to the Gold layer and the reports.

    Hot keys are computed lazily and cached. They are detected directly on `tables`, which only
    requires scanning the key column.
    """

    _MEASUREMENTS = ("busy_patients", "busy_encounters", "repeated_charts")

    def __init__(self, tables: LazyTables):
        self.tables = tables

    def measure_all(self) -> None:
        """Precompute the `_MEASUREMENTS` properties in parallel, for jobs that need them all."""
        run_in_parallel(
            self.patients.sparkSession, partial(getattr, self), self._MEASUREMENTS
        )

    def encounters(self, *columns: str) -> DataFrame:
        """Select `columns` from the deduplicated encounters."""
        return self.tables["encounters"].select(*columns)

    @cached_property
    def diagnoses(self) -> DataFrame:
        """The valid conditions, with their `canonical_code`."""
        return with_canonical_code(self.tables["conditions"])

    @cached_property
    def notes(self) -> DataFrame:
        """The cleaned notes with non-blank text."""
        return drop_blank_text(self.tables["notes"], "note_text")

    @property
    def procedures(self) -> DataFrame:
        return self.tables["procedures"]

    @property
    def patients(self) -> DataFrame:
        return self.tables["patients"]

    @cached_property
    def busy_patients(self) -> HotKeys:
        """Hot patient keys in encounters, such as the placeholder id for unidentified patients."""
        return self._hot_keys("encounters", "patient")

    @cached_property
    def busy_encounters(self) -> HotKeys:
        """Hot encounter keys in the notes table."""
        return self._hot_keys("notes", "encounter_id")

    @cached_property
    def repeated_charts(self) -> HotKeys:
        """Hot keys in the patients table, caused by repeated exports of the same patient."""
        return self._hot_keys("patients", "id")

    def _hot_keys(self, table: str, key: str) -> HotKeys:
        return find_hot_keys(drop_null_rows(self.tables[table], [key]), key)


class DerivedSilver(Silver):
    """Silver computed on the fly from export history and `diagnosis_codes`, not materialized."""

    _MEASUREMENTS = (*Silver._MEASUREMENTS, "code_list")

    @cached_property
    def code_list(self) -> CodeList:
        return CodeList(self.tables["diagnosis_codes"])

    def encounters(self, *columns: str) -> DataFrame:
        return get_latest_encounter_values(self.tables["encounters"], *columns)

    @cached_property
    def diagnoses(self) -> DataFrame:
        return self.code_list.accepted(self.tables["conditions"])

    @cached_property
    def notes(self) -> DataFrame:
        return get_usable_notes(self.tables["notes"])


def open_silver(spark: SparkSession, data_dir: str) -> DerivedSilver:
    """Return a Silver view over the full export history in `data_dir`."""
    return DerivedSilver(open_tables(spark, data_dir))


def read_snapshot(lake: Lake, processing_date: dt.date) -> Silver:
    """Read all five Silver tables from the completed snapshot for `processing_date`."""
    tables = run_in_parallel(
        lake.spark, lambda t: lake.read_silver_table(t, processing_date), EXPORTS
    )
    return Silver(LazyTables.of(**tables))


def _deduplicate_encounters_with_audit(
    encounters: DataFrame, observation: Observation
) -> DataFrame:
    """Deduplicate like `get_latest_encounters`, recording dropped row counts in `observation`.

    Incomplete rows are ranked last instead of being filtered first. This moves metric collection
    after the shuffle, into the write stage, where a retried task is only counted once.
    """
    flagged_df = encounters.withColumn("_complete", all_not_null(REQUIRED_FIELDS))
    incomplete_count = F.count_if(~F.col("_complete")).alias("_missing")
    duplicate_count = F.greatest(F.count_if("_complete") - 1, F.lit(0)).alias(
        "_surplus"
    )
    latest_df = get_latest_per_key(
        flagged_df,
        "id",
        ["_complete", "ingested_at"],
        incomplete_count,
        duplicate_count,
    ).observe(
        observation,
        F.sum("_missing").alias("missing_fields"),
        F.sum("_surplus").alias("duplicate_encounters"),
    )
    return latest_df.where("_complete").drop("_complete", "_missing", "_surplus")


def _validate_conditions_with_audit(
    conditions: DataFrame, codes: CodeList, observation: Observation
) -> DataFrame:
    invalid_count = F.count_if(~F.col("_valid")).alias("invalid_codes")
    flagged_df = codes.checked(conditions, "_valid").observe(observation, invalid_count)
    return flagged_df.where("_valid").drop("_valid", "canonical_code")


def _clean_notes_with_audit(notes: DataFrame, observation: Observation) -> DataFrame:
    null_count = F.count_if(F.col("note_text").isNull()).alias("null_notes")
    return with_cleaned_note_text(notes).observe(observation, null_count)


def publish_snapshot(
    history: LazyTables,
    lake: Lake,
    processing_date: dt.date,
    bronze_tables: Mapping[str, DataFrame] | None = None,
) -> dict[str, int]:
    """Transform `history` and write it as a Silver snapshot, reading each table once.

    Patients and procedures pass through unchanged. Returns the row count per table and the audit
    metrics `missing_fields`, `duplicate_encounters`, `invalid_codes` and `null_notes`. If
    `bronze_tables` is given, the snapshot keeps their column names and records input metadata.
    """
    observations = {
        table: Observation() for table in ("encounters", "conditions", "notes")
    }
    codes = CodeList(history["diagnosis_codes"])
    silver_tables = {
        "encounters": _deduplicate_encounters_with_audit(
            history["encounters"], observations["encounters"]
        ),
        "conditions": _validate_conditions_with_audit(
            history["conditions"], codes, observations["conditions"]
        ),
        "procedures": history["procedures"],
        "patients": history["patients"],
        "notes": _clean_notes_with_audit(history["notes"], observations["notes"]),
    }
    input_metadata = None
    if bronze_tables:
        silver_tables = {
            table: restore_column_names(table, df, bronze_tables[table])
            for table, df in silver_tables.items()
        }
        input_metadata = describe_inputs(history)
    counts = lake.write_snapshot(silver_tables, processing_date, input_metadata)
    for observation in observations.values():
        counts.update({metric: count or 0 for metric, count in observation.get.items()})
    log.info("Silver snapshot %s: %s", processing_date, counts)
    return counts


def run_silver(
    source: Lake,
    destination: Lake,
    code_list_path: str,
    processing_date: dt.date,
    *,
    dialect: Dialect = SINGLE_LINE_DIALECT,
    allow_absent: bool = False,
) -> dict[str, int]:
    """Rebuild a Silver snapshot from all Bronze batches; `processing_date` only labels the output.

    `code_list_path` is a CSV file with a header row and a `code` column. With `allow_absent`, an
    expected column missing from every batch is filled with nulls instead of raising an error.
    Returns the counts from `publish_snapshot`.
    """

    def read_table(name: str) -> DataFrame:
        if name in EXPORTS:
            return source.read_batches(name)
        return read_csv(source.spark, code_list_path, dialect)

    source_tables = run_in_parallel(
        source.spark, read_table, (*EXPORTS, "diagnosis_codes")
    )
    history = source_tables | {
        table: conform_schema(table, source_tables[table]) for table in EXPORTS
    }
    if allow_absent:
        history |= {
            t: add_missing_text_columns(history[t], columns)
            for t, columns in SOURCE_COLUMNS.items()
        }
    return publish_snapshot(
        LazyTables.of(**history), destination, processing_date, source_tables
    )


def silver_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently ingested complete version of each encounter."""
    return get_latest_encounters(open_tables(spark, data_dir)["encounters"])


def silver_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conditions with a valid diagnosis code, ignoring dots, padding and case."""
    return open_silver(spark, data_dir).diagnoses.drop("canonical_code")


def silver_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all notes lowercased, with boilerplate removed and whitespace collapsed."""
    return with_cleaned_note_text(open_tables(spark, data_dir)["notes"])


def latest_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row per patient, with an export count and a birth date conflict flag."""
    has_conflict = ~F.min("birthdate").eqNullSafe(F.max("birthdate"))
    return get_latest_patients(
        open_tables(spark, data_dir)["patients"],
        F.count("*").alias("export_count"),
        has_conflict.alias("birthdate_conflict"),
    )


def silver_typed_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse Silver encounter timestamps and amounts, listing the columns that fail to parse."""
    typed_df = silver_encounters(spark, data_dir).withColumns(
        {
            "start_ts": parse_timestamp("start_time"),
            "stop_ts": parse_timestamp("stop_time"),
            "claim_cost": parse_amount("total_claim_cost"),
        }
    )
    raw_to_parsed = {
        "start_time": "start_ts",
        "stop_time": "stop_ts",
        "total_claim_cost": "claim_cost",
    }
    parse_failures = {
        raw: F.isnotnull(raw) & F.isnull(parsed)
        for raw, parsed in raw_to_parsed.items()
    }
    return typed_df.select(
        "id",
        "start_ts",
        "stop_ts",
        (F.unix_seconds("stop_ts") - F.unix_seconds("start_ts")).alias(
            "duration_seconds"
        ),
        "claim_cost",
        get_matching_names(parse_failures).alias("failed_columns"),
    )
