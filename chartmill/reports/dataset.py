"""Gold dataset reports: splits, label distribution and cohorts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.functions.splits import SPLITS
from chartmill.operators.ranking import number_rows
from chartmill.plans.gold import (
    build_gold_records,
    compute_split_totals,
    with_diagnoses,
    with_note_totals,
    with_patient_age,
    with_procedures,
)
from chartmill.plans.silver import open_silver

# Age bands keyed by minimum age, in descending order.
AGE_BANDS = {65: "65+", 40: "40-64", 18: "18-39", 0: "0-17"}


def _count_per_split(suffix: str) -> list[Column]:
    return [
        F.count_if(F.col("split") == split).alias(f"{split}_{suffix}")
        for split in SPLITS
    ]


def split_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of Gold rows, encounters and patients across splits."""
    split_totals = compute_split_totals(open_silver(spark, data_dir))
    sorted_splits = F.sort_array(
        F.collect_list(F.struct(*split_totals.columns))
    )  # At most three.
    return (
        split_totals.agg(
            sorted_splits.alias("splits"), F.sum("row_count").alias("all_rows")
        )
        .select("all_rows", F.posexplode("splits").alias("at", "totals"))
        .select(
            (F.col("at") + 1).alias("report_order"),
            "totals.*",
            (F.col("totals.row_count") / F.col("all_rows")).alias("row_share"),
        )
    )


def split_patient_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patients with encounters in more than one split, a source of data leakage."""
    patients = (
        build_gold_records(open_silver(spark, data_dir), with_note_totals)
        .groupBy("patient_id")
        .agg(*_count_per_split("encounters"))
    )
    in_split = {split: F.col(f"{split}_encounters") > 0 for split in SPLITS}
    return patients.where(
        sum(flag.cast("int") for flag in in_split.values()) > 1
    ).withColumn("in_train_and_test", in_split["train"] & in_split["test"])


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count encounters per label and split, flagging labels absent from the train split."""
    records = build_gold_records(
        open_silver(spark, data_dir), with_note_totals, with_diagnoses, with_procedures
    )
    # Give every encounter a sentinel label of kind "any" to get the total count in the same pass.
    label_sets = {
        "icd10": F.col("icd10_labels"),
        "cpt": F.col("cpt_labels"),
        "any": F.lit([""]),
    }
    labels_by_kind = F.map_from_arrays(
        F.lit(list(label_sets)), F.array(*label_sets.values())
    )
    label_counts = (
        records.select("split", F.explode(labels_by_kind).alias("label_kind", "labels"))
        .select("split", "label_kind", F.explode("labels").alias("label"))
        .groupBy("label_kind", "label")
        .agg(*_count_per_split("count"))
    )
    total = sum(F.col(f"{split}_count") for split in SPLITS)
    ranked = number_rows(
        label_counts, "label_kind", [total.desc(), F.col("label")], "frequency_rank"
    )
    is_label = F.col("label_kind") != "any"
    return ranked.where(is_label).select(
        *label_counts.columns,
        (total / ranked.where(~is_label).agg(F.sum(total)).scalar()).alias(
            "prevalence"
        ),
        (F.col("train_count") == 0).alias("unseen_in_train"),
        F.col("frequency_rank").cast("int"),
    )


def gold_cohort_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate Gold by split, visit type and age band, with all subtotals.

    `rollup_level` is a bitmask of the rolled-up dimensions (4, 2 and 1 respectively). Encounters
    are pre-aggregated per patient and day before the birth date join and the cube fan them out.
    """
    silver = open_silver(spark, data_dir)
    daily_totals = (
        build_gold_records(
            silver, with_note_totals, with_diagnoses, details=["visit_type"]
        )
        .withColumn(
            "diagnoses", F.zeroifnull(F.array_size("icd10_labels")) * F.col("notes")
        )
        .groupBy("patient_id", "visit_date", "split", "visit_type")
        .agg(
            *(F.sum(name).alias(name) for name in ("notes", "note_chars", "diagnoses"))
        )
    )
    bands = (
        F.when(F.col("patient_age") >= min_age, band)
        for min_age, band in AGE_BANDS.items()
    )
    age_band = F.coalesce(*bands, F.lit("unknown"))
    banded_totals = with_patient_age(daily_totals, silver).withColumn(
        "age_band", age_band
    )

    def weighted_sum(col_name: str) -> Column:
        return F.sum(F.col(col_name) * F.col("copies"))

    cohorts = banded_totals.cube("split", "visit_type", "age_band").agg(
        weighted_sum("notes").alias("row_count"),
        F.count_distinct("patient_id").alias("patient_count"),
        (weighted_sum("note_chars") / weighted_sum("notes")).alias("mean_note_chars"),
        (weighted_sum("diagnoses") / weighted_sum("notes")).alias("mean_diagnoses"),
        F.grouping_id().cast("int").alias("rollup_level"),
    )
    return cohorts.select("rollup_level", *cohorts.columns[:-1])
