"""Queries for inspecting intermediate results of the Bronze, Silver and Gold jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.functions.parsing import parse_date
from chartmill.functions.rows import all_not_null
from chartmill.functions.splits import DEFAULT_RATIOS, SplitRatios, hash_bucket
from chartmill.functions.text import (
    normalize_text,
    collapse_whitespace,
    strip_boilerplate,
)
from chartmill.operators.code_list import with_canonical_code
from chartmill.operators.tables import counts_to_dataframe, drop_blank_text, union_all
from chartmill.plans import gold
from chartmill.plans.bronze import with_lineage
from chartmill.plans.dates import EARLIER_RUN_DATE, RUN_DATE
from chartmill.plans.silver import (
    REQUIRED_FIELDS,
    filter_complete_encounters,
    open_silver,
    publish_snapshot,
    read_snapshot,
)
from chartmill.plans.versions import write_snapshot_pair, compute_version_sizes
from chartmill.session import run_in_parallel
from chartmill.sources.lake import Lake
from chartmill.sources.schemas import EXPORTS, SOURCE_COLUMNS
from chartmill.sources.tables import LazyTables, open_tables


def encounters_with_lineage(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Return encounters with Bronze lineage columns, timestamped at midnight UTC on `run_date`."""
    encounters = open_tables(spark, data_dir)["encounters"].select(
        *SOURCE_COLUMNS["encounters"]
    )
    ingested_at = dt.datetime.combine(run_date, dt.time(), dt.timezone.utc)
    return with_lineage(encounters, "drop-zone/encounters/", ingested_at)


def complete_encounter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return encounter rows that have all required fields, before deduplication."""
    return filter_complete_encounters(open_tables(spark, data_dir)["encounters"])


def missing_field_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count encounter rows with a null required field."""
    incomplete_count = F.count_if(~all_not_null(REQUIRED_FIELDS)).alias(
        "missing_fields"
    )
    return open_tables(spark, data_dir)["encounters"].agg(incomplete_count)


def duplicate_encounter_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the complete encounter rows dropped when deduplicating by id."""
    duplicate_count = (F.count("*") - F.count_distinct("id")).alias(
        "duplicate_encounters"
    )
    return complete_encounter_rows(spark, data_dir).agg(duplicate_count)


def canonical_condition_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each condition's raw code and the canonical code used for lookups."""
    conditions = open_tables(spark, data_dir)["conditions"]
    return with_canonical_code(conditions.select("encounter", "code"))


def conditions_listed_verbatim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conditions whose raw code has an exact match in the code list."""
    silver = open_silver(spark, data_dir)
    return silver.code_list.codes.inside(silver.tables["conditions"], "code")


def listed_code_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matching conditions for each distinct code in the code list."""
    silver = open_silver(spark, data_dir)
    reference_codes = (
        silver.tables["diagnosis_codes"].select("code", F.lit(0).alias("rows")).dropna()
    )
    matched_codes = silver.diagnoses.select(
        F.col("canonical_code").alias("code"), F.lit(1).alias("rows")
    )
    return (
        reference_codes.unionByName(matched_codes)
        .groupBy("code")
        .agg(F.sum("rows").alias("row_count"))
    )


def invalid_code_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conditions that fail validation, including those with null codes."""
    silver = open_silver(spark, data_dir)
    invalid_conditions = silver.code_list.rejected(silver.tables["conditions"])
    return invalid_conditions.agg(F.count("*").alias("invalid_codes"))


def _select_note_text(
    spark: SparkSession, data_dir: str, text_expr: Column
) -> DataFrame:
    return open_tables(spark, data_dir)["notes"].select(
        "encounter_id", text_expr.alias("note_text")
    )


def folded_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return notes with their text lowercased and trimmed."""
    return _select_note_text(spark, data_dir, normalize_text("note_text"))


def notes_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normalized notes with boilerplate removed and line breaks preserved."""
    return _select_note_text(
        spark, data_dir, strip_boilerplate(normalize_text("note_text"))
    )


def single_spaced_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return notes with whitespace collapsed and no other cleaning applied."""
    return _select_note_text(spark, data_dir, collapse_whitespace("note_text"))


def notes_with_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw notes whose text is not null, empty or only spaces."""
    return drop_blank_text(open_tables(spark, data_dir)["notes"], "note_text")


def parsed_birth_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed birth date for each patient row."""
    patients = open_tables(spark, data_dir)["patients"]
    return patients.select(
        "id", "birthdate", parse_date("birthdate").alias("birth_date")
    )


def renamed_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Silver encounter columns used by Gold, renamed to match the Gold schema."""
    records = gold.build_gold_records(
        open_silver(spark, data_dir), details=gold.VISIT_DETAIL_COLUMNS
    )
    return records.select("encounter_id", "patient_id", *gold.VISIT_DETAIL_COLUMNS)


def encounter_birth_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visit and birth dates used to compute age, per encounter and patient export."""
    silver = open_silver(spark, data_dir)
    records = gold.build_gold_records(silver, gold.with_patient_age)
    return gold.expand_copies(
        records, silver, "encounter_id", "visit_date", "birth_date"
    )


def diagnosis_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect valid diagnosis codes per encounter id, including ids with no matching encounter."""
    return gold.collect_label_sets(
        open_silver(spark, data_dir).diagnoses, "code", "icd10_labels"
    )


def procedure_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect procedure codes per encounter id, including ids with no matching encounter."""
    return gold.collect_label_sets(
        open_silver(spark, data_dir).procedures, "code", "cpt_labels"
    )


def _select_gold_step_column(
    spark: SparkSession, data_dir: str, step: gold.EnrichmentStep, output_column: str
) -> DataFrame:
    return gold.build_gold_records(open_silver(spark, data_dir), step).select(
        "encounter_id", output_column
    )


def encounter_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Silver encounter's diagnosis labels, or null if it has none."""
    return _select_gold_step_column(
        spark, data_dir, gold.with_diagnoses, "icd10_labels"
    )


def encounter_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Silver encounter's procedure labels, or null if it has none."""
    return _select_gold_step_column(spark, data_dir, gold.with_procedures, "cpt_labels")


def encounter_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, non-empty notes that match a Silver encounter."""
    return _select_gold_step_column(spark, data_dir, gold.with_notes, "clinical_note")


def encounter_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hash bucket for each raw encounter row, or null if its id is null."""
    encounters = open_tables(spark, data_dir)["encounters"]
    return encounters.select("id", hash_bucket("id").alias("hash_bucket"))


def bucket_sizes(
    spark: SparkSession, data_dir: str, ratios: SplitRatios = DEFAULT_RATIOS
) -> DataFrame:
    """Count Silver encounters by hash bucket and split."""
    records = gold.build_gold_records(open_silver(spark, data_dir), ratios=ratios)
    return records.groupBy("hash_bucket", "split").agg(
        F.count("*").alias("encounter_count")
    )


def rows_per_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the Gold rows in each split."""
    return gold.compute_split_totals(open_silver(spark, data_dir)).select(
        "split", "row_count"
    )


def rows_per_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each Bronze table and in Gold."""
    silver = open_silver(spark, data_dir)
    counts = {
        table: silver.tables[table].agg(F.count("*").alias("row_count"))
        for table in EXPORTS
    }
    total_row_count = F.zeroifnull(F.sum("row_count")).alias("row_count")
    counts["gold"] = gold.compute_split_totals(silver).agg(total_row_count)
    return union_all(
        count_df.select(F.lit(name).alias("table_name"), "row_count")
        for name, count_df in counts.items()
    )


def _build_silver_snapshot(spark: SparkSession, data_dir: str) -> LazyTables:
    lake = Lake.temporary(spark)
    publish_snapshot(open_tables(spark, data_dir), lake, RUN_DATE)
    return read_snapshot(lake, RUN_DATE).tables


def stored_snapshot_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a temporary Silver snapshot and count the stored rows in each table."""
    snapshot = _build_silver_snapshot(spark, data_dir)
    counts = run_in_parallel(spark, lambda table: snapshot[table].count(), EXPORTS)
    return counts_to_dataframe(spark, counts, "table_name", "row_count")


def unrefined_silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union a stored snapshot's patients and procedures, which pass through Silver unchanged."""
    snapshot = _build_silver_snapshot(spark, data_dir)
    return union_all([snapshot["patients"], snapshot["procedures"]])


def earlier_snapshot_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write two temporary snapshots and read the earlier one's encounters by processing date."""
    lake = Lake.temporary(spark)
    write_snapshot_pair(open_tables(spark, data_dir), lake, EARLIER_RUN_DATE, RUN_DATE)
    return lake.read_silver_table("encounters", EARLIER_RUN_DATE)


def stored_split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a temporary Gold version and count the stored rows in each split partition."""
    lake = Lake.temporary(spark)
    lake.write_version(gold.build_gold(open_silver(spark, data_dir)), RUN_DATE)
    return compute_version_sizes(lake).select("split", "row_count")
