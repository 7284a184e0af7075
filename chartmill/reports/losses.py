"""Reports on where rows and values are lost between Bronze and Gold."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.functions.rows import all_not_null, column
from chartmill.functions.text import survives_cleaning
from chartmill.operators.skew import find_hot_keys, repeat_rows, salted_join
from chartmill.operators.tables import union_all
from chartmill.plans.dates import RUN_DATE
from chartmill.plans.gold import build_gold_records, with_chart_count, with_patient_age
from chartmill.plans.silver import (
    REQUIRED_FIELDS,
    filter_complete_encounters,
    get_latest_encounters,
    open_silver,
)
from chartmill.sources.lake import Lake
from chartmill.sources.schemas import ENCOUNTER_KEY
from chartmill.sources.tables import open_tables


def get_dropped_encounters(encounters: DataFrame) -> DataFrame:
    """Return every row that `get_latest_encounters` drops, duplicates included, with a `reason`."""
    columns = [column(name) for name in encounters.columns]
    missing_reason = (
        F.when(F.isnull("id"), "missing_id")
        .when(F.isnull("patient"), "missing_patient")
        .otherwise("missing_start")
    )
    incomplete = encounters.where(~all_not_null(REQUIRED_FIELDS)).withColumn(
        "reason", missing_reason
    )

    complete = filter_complete_encounters(encounters)
    hot_keys = find_hot_keys(complete, "id")
    versions = complete.groupBy(*columns).agg(F.count("*").alias("copies"))
    latest = get_latest_encounters(complete, F.count("*").alias("_rows")).where(
        F.col("_rows") > 1
    )
    latest = latest.select("id", F.struct(*columns).alias("_kept"))
    is_latest = F.struct(*columns) == F.col("_kept")
    reason = (
        F.when(F.col("_kept.ingested_at") > F.col("ingested_at"), "superseded")
        .when(is_latest, "repeat")
        .otherwise("conflict")
    )
    duplicates = salted_join(versions, latest, ["id"], hot=hot_keys).select(
        *columns,
        reason.alias("reason"),
        (F.col("copies") - is_latest.cast("int")).alias("copies"),
    )
    return incomplete.unionByName(
        repeat_rows(duplicates, "copies", spread=bool(hot_keys))
    )


def encounter_quarantine(
    spark: SparkSession, data_dir: str, processing_date: dt.date = RUN_DATE
) -> DataFrame:
    """Quarantine and return the encounter rows that Silver drops, so they can be fixed upstream."""
    lake = Lake.temporary(spark)
    dropped = get_dropped_encounters(open_tables(spark, data_dir)["encounters"])
    lake.write_quarantine("encounters", dropped, processing_date)
    return lake.read_quarantine("encounters", processing_date)


def _count_key_references(df: DataFrame, table: str, foreign_key: str) -> DataFrame:
    return df.groupBy(
        F.lit(table).alias("table_name"), F.col(foreign_key).alias("missing_id")
    ).agg(F.count("*").alias("row_count"), F.min("ingestion_date").alias("first_date"))


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report encounter and patient foreign keys that have no match in Gold's joins.

    Rows are aggregated per id before any join, so every join has one row per key on both sides.
    """
    silver = open_silver(spark, data_dir)
    history = silver.tables
    encounter_refs = union_all(
        _count_key_references(history[table], table, ENCOUNTER_KEY[table])
        for table in ("conditions", "procedures", "notes")
    )
    encounter_ids = history["encounters"].groupBy(F.col("id").alias("missing_id"))
    encounter_ids = encounter_ids.agg(
        F.bool_or(all_not_null(REQUIRED_FIELDS)).alias("in_silver")
    )
    unmatched_encounter_refs = encounter_refs.join(
        encounter_ids, "missing_id", "left"
    ).where(~F.col("in_silver").eqNullSafe(True))
    patient_ids = history["patients"].select(F.col("id").alias("missing_id")).distinct()
    patient_refs = _count_key_references(
        silver.encounters("patient", "ingestion_date"), "encounters", "patient"
    )
    unmatched_patient_refs = patient_refs.join(patient_ids, "missing_id", "left_anti")
    cause = (
        F.when(F.isnull("missing_id"), "no_reference")
        .when(F.isnotnull("in_silver"), "rejected")
        .otherwise("unknown")
    )
    return union_all([unmatched_encounter_refs, unmatched_patient_refs]).select(
        "table_name", "missing_id", cause.alias("cause"), "row_count", "first_date"
    )


def age_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the causes of null or implausible patient ages.

    Encounters are pre-aggregated per patient and day, so a placeholder patient with many birth
    dates fans out to (days x birth dates) rows instead of (encounters x birth dates).
    """
    status = (
        F.when(F.isnull("has_birthdate"), "no_patient")
        .when(~F.col("has_birthdate"), "no_birthdate")
        .when(F.isnull("birth_date"), "bad_birthdate")
        .when(F.isnull("visit_date"), "bad_start")
        .when(F.col("visit_date") < F.col("birth_date"), "before_birth")
        .when(F.col("patient_age") > 120, "over_120")
        .otherwise("ok")
    )
    silver = open_silver(spark, data_dir)
    daily_counts = (
        build_gold_records(silver).groupBy("patient_id", "visit_date").count()
    )
    return (
        with_patient_age(daily_counts, silver)
        .groupBy(status.alias("status"), *daily_counts.columns)
        .agg(
            F.sum("copies").alias("copies"),
            F.min("patient_age").alias("min_age"),
            F.max("patient_age").alias("max_age"),
        )
        .groupBy("status")
        .agg(
            F.sum(F.col("count") * F.col("copies")).alias("row_count"),
            F.sum("count").alias("encounter_count"),
            F.count_distinct("patient_id").alias("patient_count"),
            F.min("min_age").alias("min_age"),
            F.max("max_age").alias("max_age"),
        )
    )


def _aggregate_by_encounter(df: DataFrame, key_col: str, agg_expr: Column) -> DataFrame:
    return df.groupBy(F.col(key_col).alias("encounter_id")).agg(agg_expr)


def gold_attrition_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the encounters that Gold drops, keeps without labels, or fans out, per organization.

    Gold rows are never materialized: an encounter's row count is its number of patient records
    times its number of usable notes.
    """
    silver = open_silver(spark, data_dir)
    records = build_gold_records(silver, details=["organization"])
    usable_count = F.count_if(survives_cleaning("note_text"))
    for totals in (
        _aggregate_by_encounter(
            silver.tables["notes"], "encounter_id", usable_count.alias("notes")
        ),
        _aggregate_by_encounter(
            silver.diagnoses, "encounter", F.count("*").alias("diagnoses")
        ),
        _aggregate_by_encounter(
            silver.procedures, "encounter", F.count("code").alias("procedures")
        ),
    ):
        records = records.join(totals, "encounter_id", "left")
    records = with_chart_count(records, silver)
    in_gold = F.col("notes") > 0
    gold_rows = F.zeroifnull("notes") * F.col("copies")
    return records.groupBy("organization").agg(
        F.count("*").alias("encounters"),
        F.count_if(F.isnull("notes")).alias("without_note"),
        F.count_if(F.col("notes") == 0).alias("only_empty_notes"),
        F.count_if(in_gold).alias("in_gold"),
        F.count_if(in_gold & F.isnull("charts")).alias("without_patient"),
        F.count_if(in_gold & F.isnull("diagnoses")).alias("without_diagnoses"),
        F.count_if(in_gold & (F.zeroifnull("procedures") == 0)).alias(
            "without_procedures"
        ),
        F.count_if(gold_rows > 1).alias("multiplied"),
        F.sum(gold_rows).alias("gold_rows"),
    )
