"""Longitudinal patient analyses: problem lists, visit history and identity resolution.

A placeholder ID for unidentified patients can heavily skew the data, so no window here runs over
a patient's raw rows. Rows are first aggregated per day or per code, which bounds partition size by
the number of dates or valid codes, and the result is joined back with hot keys salted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartmill.functions.parsing import DAYS_PER_YEAR, parse_date
from chartmill.functions.text import normalize_label
from chartmill.operators.graphs import connected_components
from chartmill.operators.skew import HotKeys, KeySet, find_hot_keys, salted_join
from chartmill.operators.tables import union_all
from chartmill.plans.gold import build_gold_records, with_canonical_diagnoses
from chartmill.plans.silver import Silver, filter_complete_encounters, open_silver
from chartmill.session import materialize
from chartmill.sources.tables import open_tables

PATIENT_DAY_KEY = ["patient_id", "day"]


def _to_epoch_days(date_column: str) -> Column:
    return F.unix_date(parse_date(date_column))


def _find_hot_patient_days(silver: Silver, time_column: str) -> HotKeys:
    days = silver.tables["encounters"].select(
        "patient", _to_epoch_days(time_column).alias("day")
    )
    return find_hot_keys(days.dropna(), "patient", "day")


def patient_problem_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's valid diagnoses across all encounters, numbered by first onset."""
    onset_window = Window.partitionBy("patient").orderBy(
        F.asc_nulls_last("first_onset"), "canonical_code"
    )
    return (
        open_silver(spark, data_dir)
        .diagnoses.dropna(subset="patient")
        .withColumn("onset", parse_date("onset_date"))
        .groupBy("patient", "canonical_code")
        .agg(
            F.min("onset").alias("first_onset"),
            F.max("onset").alias("last_onset"),
            F.count_distinct("encounter").alias("encounter_count"),
        )
        .withColumn("problem_no", F.row_number().over(onset_window))
    )


def patient_visit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each encounter's prior visit and diagnosis counts and days since the last visit.

    Same-day visits do not count as prior visits. Each diagnosis is counted only on the first day
    it was recorded, which turns a running distinct count into a running sum.
    """
    silver = open_silver(spark, data_dir)
    visits = materialize(
        build_gold_records(silver)
        .select(
            "encounter_id",
            "patient_id",
            "visit_date",
            F.unix_date("visit_date").alias("day"),
        )
        .dropna(subset="day")
    )
    first_diagnosed = (
        with_canonical_diagnoses(visits, silver)
        .select(*PATIENT_DAY_KEY, F.explode("icd10_labels").alias("code"))
        .groupBy("patient_id", "code")
        .agg(F.min("day").alias("day"))
    )
    daily_counts = (
        union_all([visits, first_diagnosed])
        .groupBy(*PATIENT_DAY_KEY)
        .agg(
            F.count("encounter_id").alias("visits"), F.count("code").alias("new_codes")
        )
    )
    patient_window = Window.partitionBy("patient_id").orderBy("day")
    prior_window = patient_window.rangeBetween(Window.unboundedPreceding, -1)
    last_year_window = patient_window.rangeBetween(-DAYS_PER_YEAR, -1)
    metrics = {
        "prior_visits": F.zeroifnull(F.sum("visits").over(prior_window)),
        "visits_last_year": F.zeroifnull(F.sum("visits").over(last_year_window)),
        "days_since_last": F.col("day") - F.lag("day").over(patient_window),
        "prior_diagnoses": F.zeroifnull(F.sum("new_codes").over(prior_window)),
    }
    hot_keys = _find_hot_patient_days(silver, "start_time")
    history = salted_join(
        visits, daily_counts.withColumns(metrics), PATIENT_DAY_KEY, hot=hot_keys
    )
    return history.select("encounter_id", "patient_id", "visit_date", *metrics)


def inpatient_readmissions(
    spark: SparkSession, data_dir: str, within_days: int = 30
) -> DataFrame:
    """Count readmissions in the `within_days` days after each completed inpatient stay."""
    silver = open_silver(spark, data_dir)
    stays = (
        silver.encounters("id", "start_time", "stop_time", "patient", "encounter_class")
        .where(normalize_label("encounter_class") == "inpatient")
        .select(
            F.col("id").alias("encounter_id"),
            F.col("patient").alias("patient_id"),
            _to_epoch_days("start_time").alias("admitted"),
            _to_epoch_days("stop_time").alias("discharged"),
        )
        .dropna(subset="admitted")
    )
    admission = F.struct(
        F.col("admitted").alias("day"), F.col("encounter_id").alias("admission")
    )
    discharge = F.struct(
        F.col("discharged").alias("day"), F.lit(None).alias("admission")
    )
    daily_admissions = (
        stays.select("patient_id", F.inline(F.array(admission, discharge)))
        .dropna(subset="day")
        .groupBy(*PATIENT_DAY_KEY)
        .agg(
            F.count("admission").alias("admissions"),
            F.min("admission").alias("first_id"),
        )
    )
    followup_window = (
        Window.partitionBy("patient_id").orderBy("day").rangeBetween(1, within_days)
    )
    admission_day = F.when(F.col("admissions") > 0, F.struct("day", "first_id"))
    readmissions = daily_admissions.select(
        *PATIENT_DAY_KEY,
        F.zeroifnull(F.sum("admissions").over(followup_window)).alias(
            "readmission_count"
        ),
        F.min(admission_day).over(followup_window).alias("next"),
    )
    discharges = stays.where(F.col("discharged") >= F.col("admitted"))
    discharges = discharges.select(
        "encounter_id", "patient_id", F.col("discharged").alias("day")
    )
    return salted_join(
        discharges,
        readmissions,
        PATIENT_DAY_KEY,
        hot=_find_hot_patient_days(silver, "stop_time"),
    ).select(
        "encounter_id",
        "patient_id",
        F.date_from_unix_date("day").alias("discharge_date"),
        "readmission_count",
        F.col("next.first_id").alias("next_encounter_id"),
        (F.col("next.day") - F.col("day")).alias("days_to_readmission"),
    )


def patient_identity_groups(
    spark: SparkSession, data_dir: str, max_links: int = 10
) -> DataFrame:
    """Resolve patient identities by grouping IDs transitively linked by re-exported encounters.

    Two IDs are linked if the same encounter was exported under both. An ID with more than
    `max_links` links is treated as a placeholder and excluded from grouping. If an encounter has
    more than `max_links` + 1 IDs, all of them are placeholders and are never collected or paired.
    """
    encounters = filter_complete_encounters(open_tables(spark, data_dir)["encounters"])
    encounter_patients = encounters.select("id", "patient").distinct()
    encounter_link_counts = encounter_patients.groupBy("id").agg(
        (F.count("*") - 1).alias("links")
    )
    hot_keys = find_hot_keys(encounters, "id")
    shared_encounters = materialize(
        salted_join(
            encounter_patients,
            encounter_link_counts.where("links > 0"),
            ["id"],
            hot=hot_keys,
        )
    )
    links = (
        shared_encounters.where(F.col("links") <= max_links)
        .withColumn("group", F.collect_list("patient").over(Window.partitionBy("id")))
        .select(
            "patient",
            F.explode(F.array_remove("group", F.col("patient"))).alias("other"),
        )
        .distinct()
    )
    link_counts = links.groupBy("patient").agg(F.count("*").alias("links"))
    over_link_limit = union_all([link_counts, shared_encounters]).where(
        F.col("links") > max_links
    )
    placeholders = KeySet(materialize(over_link_limit.select("patient").distinct()))
    valid_links = placeholders.outside(placeholders.outside(links, "patient"), "other")
    groups = connected_components(valid_links).withColumnRenamed("node", "patient")
    return (
        placeholders.mark(
            encounters.select("patient").distinct(), "patient", "is_placeholder"
        )
        .join(groups, "patient", "left")
        .select(
            "patient",
            "is_placeholder",
            F.coalesce("component", "patient").alias("group_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
        )
    )
