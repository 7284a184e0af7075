"""Build Gold: clinical notes with patient age, diagnosis and procedure labels and a stable split.

Records start as one row per encounter and are enriched by `with_*` steps, so each report joins only
what it needs. All inputs except notes are aggregated before joining. The patient join runs first,
so all later joins share the same partitioning by encounter and note text is shuffled only once.

A patient chart exported n times produces n identical Gold rows. They are represented as one row
with `copies` = n and expanded only in the final step; reports sum `copies` instead.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.functions.parsing import age_at, parse_date
from chartmill.functions.splits import DEFAULT_RATIOS, SplitRatios
from chartmill.operators.skew import repeat_rows, salted_join
from chartmill.operators.tables import assign_split, collect_sorted_set
from chartmill.plans.dates import RUN_DATE
from chartmill.plans.silver import (
    Silver,
    get_latest_patients,
    open_silver,
    publish_snapshot,
    read_snapshot,
)
from chartmill.sources.lake import Lake, SplitCheck
from chartmill.sources.schemas import GOLD_COLUMNS
from chartmill.sources.tables import open_tables

log = logging.getLogger(__name__)

DEFAULT_SEED = 42

# Maps Gold visit detail columns to their source columns in the encounters table.
VISIT_DETAIL_COLUMNS = {"visit_type": "encounter_class", "organization": "organization"}

EnrichmentStep = Callable[[DataFrame, Silver], DataFrame]


def build_gold_records(
    silver: Silver,
    *steps: EnrichmentStep,
    details: Iterable[str] = (),
    ratios: SplitRatios = DEFAULT_RATIOS,
) -> DataFrame:
    """Return each encounter's IDs, `visit_date`, split and `details`, enriched by `steps`."""
    column_mapping = {
        "encounter_id": "id",
        "patient_id": "patient",
        "visit_date": "start_time",
    }
    column_mapping.update({name: VISIT_DETAIL_COLUMNS[name] for name in details})
    encounters = silver.encounters(*column_mapping.values()).toDF(*column_mapping)
    encounters = encounters.withColumn("visit_date", parse_date("visit_date"))
    records = assign_split(encounters, "encounter_id", ratios)
    for step in steps:
        records = step(records, silver)
    return records


def count_birth_dates(patients: DataFrame) -> DataFrame:
    """Count rows per patient and distinct birth date as `copies`."""
    return patients.groupBy(
        F.col("id").alias("patient_id"),
        F.isnotnull("birthdate").alias("has_birthdate"),
        parse_date("birthdate").alias("birth_date"),
    ).agg(F.count("*").alias("copies"))


def count_patient_rows(patients: DataFrame) -> DataFrame:
    """Count rows per patient as `charts`."""
    return patients.groupBy(F.col("id").alias("patient_id")).agg(
        F.count("*").alias("charts")
    )


def collect_label_sets(df: DataFrame, code_col: str, output_col: str) -> DataFrame:
    """Collect each encounter's distinct non-null `code_col` values, ascending, as `output_col`."""
    valid_df = df.dropna(subset="encounter")
    return valid_df.groupBy(F.col("encounter").alias("encounter_id")).agg(
        collect_sorted_set(code_col).alias(output_col)
    )


def _with_patient_age(
    records: DataFrame, patients: DataFrame, silver: Silver
) -> DataFrame:
    birth_dates = count_birth_dates(patients)
    return salted_join(
        records, birth_dates, ["patient_id"], "left", silver.busy_patients
    ).withColumns(
        {
            "patient_age": age_at("visit_date", "birth_date"),
            "copies": F.coalesce("copies", F.lit(1)),
        }
    )


def with_patient_age(records: DataFrame, silver: Silver) -> DataFrame:
    """Add `patient_age` and `copies` from all chart exports; a missing chart counts as one copy."""
    return _with_patient_age(records, silver.patients, silver)


def with_current_age(records: DataFrame, silver: Silver) -> DataFrame:
    """Add `patient_age` from the latest chart export only, which avoids join fan-out."""
    return _with_patient_age(records, get_latest_patients(silver.patients), silver)


def with_chart_count(records: DataFrame, silver: Silver) -> DataFrame:
    """Add the patient's `charts` count (null if none) and total `copies`, without adding rows."""
    chart_counts = count_patient_rows(silver.patients)
    joined_df = salted_join(
        records, chart_counts, ["patient_id"], "left", silver.busy_patients
    )
    return joined_df.withColumn("copies", F.coalesce("charts", F.lit(1)))


def with_diagnoses(records: DataFrame, silver: Silver) -> DataFrame:
    """Add `icd10_labels` in their source format; null if there is no valid diagnosis."""
    labels = collect_label_sets(silver.diagnoses, "code", "icd10_labels")
    return records.join(labels, "encounter_id", "left")


def with_canonical_diagnoses(records: DataFrame, silver: Silver) -> DataFrame:
    """Add `icd10_labels` using the canonical code for each diagnosis."""
    labels = collect_label_sets(silver.diagnoses, "canonical_code", "icd10_labels")
    return records.join(labels, "encounter_id", "left")


def with_procedures(records: DataFrame, silver: Silver) -> DataFrame:
    """Add `cpt_labels`: null if there are no procedures, empty if all their codes are null."""
    labels = collect_label_sets(silver.procedures, "code", "cpt_labels")
    return records.join(labels, "encounter_id", "left")


def _join_notes(records: DataFrame, silver: Silver, note_col: Column) -> DataFrame:
    notes = silver.notes.select("encounter_id", note_col)
    return salted_join(notes, records, ["encounter_id"], hot=silver.busy_encounters)


def with_notes(records: DataFrame, silver: Silver) -> DataFrame:
    """Add `clinical_note` with one row per note, dropping encounters without a usable note."""
    return _join_notes(records, silver, F.col("note_text").alias("clinical_note"))


def with_note_lengths(records: DataFrame, silver: Silver) -> DataFrame:
    """Like `with_notes`, but add `note_chars` instead of the text to avoid shuffling it."""
    return _join_notes(records, silver, F.length("note_text").alias("note_chars"))


def with_note_totals(records: DataFrame, silver: Silver) -> DataFrame:
    """Filter to encounters included in Gold and add their `notes` count and total `note_chars`."""
    totals = silver.notes.groupBy("encounter_id").agg(
        F.count("*").alias("notes"), F.sum(F.length("note_text")).alias("note_chars")
    )
    return records.join(totals, "encounter_id")


def with_latest_note(records: DataFrame, silver: Silver) -> DataFrame:
    """Add the most recently ingested usable note, breaking ties by the text that sorts last."""
    latest_note = F.max(F.struct("ingested_at", "note_text"))["note_text"].alias(
        "clinical_note"
    )
    return records.join(
        silver.notes.groupBy("encounter_id").agg(latest_note), "encounter_id"
    )


def expand_copies(records: DataFrame, silver: Silver, *columns: str) -> DataFrame:
    """Select the given columns and repeat each record `copies` times."""
    has_repeated_charts = bool(silver.repeated_charts)
    return repeat_rows(
        records.select(*columns, "copies"), "copies", spread=has_repeated_charts
    )


def build_gold(silver: Silver, ratios: SplitRatios = DEFAULT_RATIOS) -> DataFrame:
    """Build Gold with one row per encounter, patient chart export and usable note."""
    silver.measure_all()
    steps = (with_patient_age, with_diagnoses, with_procedures, with_notes)
    records = build_gold_records(
        silver, *steps, details=VISIT_DETAIL_COLUMNS, ratios=ratios
    )
    return expand_copies(records, silver, *GOLD_COLUMNS)


def build_one_per_encounter(
    silver: Silver, ratios: SplitRatios = DEFAULT_RATIOS
) -> DataFrame:
    """Build exactly one row per encounter, with the same encounters and splits as `build_gold`."""
    steps = (
        with_current_age,
        with_canonical_diagnoses,
        with_procedures,
        with_latest_note,
    )
    return build_gold_records(
        silver, *steps, details=VISIT_DETAIL_COLUMNS, ratios=ratios
    ).select(*GOLD_COLUMNS)


def compute_split_totals(silver: Silver) -> DataFrame:
    """Count rows, encounters and patients per split without building the full Gold table.

    Chart counts are joined after aggregating by patient, which removes any hot keys.
    """
    patient_totals = (
        build_gold_records(silver, with_note_totals)
        .groupBy("patient_id", "split")
        .agg(F.sum("notes").alias("notes"), F.count("*").alias("encounters"))
        .join(count_patient_rows(silver.patients), "patient_id", "left")
    )
    return patient_totals.groupBy("split").agg(
        F.sum(F.col("notes") * F.coalesce("charts", F.lit(1))).alias("row_count"),
        F.sum("encounters").alias("encounter_count"),
        F.count("*").alias("patient_count"),
    )


def has_all_splits(counts: Mapping[str, int]) -> bool:
    """Return whether every split is non-empty. Intended as the `check` for `run_gold`."""
    return all(counts.values())


def run_gold(
    source: Lake,
    destination: Lake,
    processing_date: dt.date,
    train_ratio: float = DEFAULT_RATIOS.train,
    val_ratio: float = DEFAULT_RATIOS.val,
    seed: int = DEFAULT_SEED,
    *,
    one_per_encounter: bool = False,
    check: SplitCheck | None = None,
) -> dict[str, int]:
    """Publish a date's Gold version from its Silver snapshot, overwriting the entire version.

    The seed is only logged: splits are hash-based, so new data never reassigns an encounter. Row
    counts per split are logged and passed to `check` before the version is committed. Returns
    these counts, ordered by split name, and their total as `rows`.
    """
    ratios = SplitRatios(train_ratio, val_ratio)

    def validate_splits(counts: Mapping[str, int]) -> bool:
        log.info(
            "Gold candidate %s with %s and seed %s: %s",
            processing_date,
            ratios,
            seed,
            counts,
        )
        return check is None or check(counts)

    build = build_one_per_encounter if one_per_encounter else build_gold
    gold_df = build(read_snapshot(source, processing_date), ratios)
    recipe = {
        "one_per_encounter": one_per_encounter,
        "inputs": source.snapshot_inputs(processing_date),
    }
    counts = destination.write_version(
        gold_df, processing_date, validate_splits, recipe
    )
    log.info("Gold version %s is published", processing_date)
    return {**counts, "rows": sum(counts.values())}


def gold_features(
    spark: SparkSession, data_dir: str, version: dt.date = RUN_DATE
) -> DataFrame:
    """Build Gold from a stored Silver snapshot and read back the published version."""
    lake = Lake.temporary(spark)
    publish_snapshot(open_tables(spark, data_dir), lake, version)
    run_gold(lake, lake, version)
    return lake.read_version(version)


def gold_one_per_encounter(
    spark: SparkSession, data_dir: str, version: dt.date = RUN_DATE
) -> DataFrame:
    """Return Gold with one record per encounter and canonical diagnosis codes."""
    lake = Lake.temporary(spark)
    lake.write_version(build_one_per_encounter(open_silver(spark, data_dir)), version)
    return lake.read_version(version)


def encounter_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient's age at each encounter, with one row per chart export."""
    silver = open_silver(spark, data_dir)
    records = build_gold_records(silver, with_patient_age)
    return expand_copies(records, silver, "encounter_id", "patient_id", "patient_age")


def encounter_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each encounter's valid diagnosis codes and its procedure codes as two label sets."""
    records = build_gold_records(
        open_silver(spark, data_dir), with_diagnoses, with_procedures
    )
    return records.select("encounter_id", "icd10_labels", "cpt_labels")


def encounter_split(
    spark: SparkSession, data_dir: str, ratios: SplitRatios = DEFAULT_RATIOS
) -> DataFrame:
    """Return each encounter's hash bucket and split."""
    records = build_gold_records(open_silver(spark, data_dir), ratios=ratios)
    return records.select("encounter_id", "hash_bucket", "split")
