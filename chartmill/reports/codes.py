"""Diagnosis code reports: validation failures, recoverable codes and spelling variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartmill.functions.text import canonical_code
from chartmill.operators.code_list import CodeList
from chartmill.operators.graphs import shortest_paths_to_goals
from chartmill.operators.tables import collect_sorted_set
from chartmill.plans.silver import open_silver


def rejected_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rejected codes as missing, unknown, or spelled non-canonically in the code list."""
    silver = open_silver(spark, data_dir)
    rejected = (
        silver.code_list.rejected(silver.tables["conditions"])
        .fillna({"canonical_code": ""})
        .groupBy("canonical_code")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("encounter").alias("encounter_count"),
            F.min("ingestion_date").alias("first_date"),
            F.max("ingestion_date").alias("last_date"),
        )
    )
    normalized_codes = silver.tables["diagnosis_codes"].select(
        canonical_code("code").alias("canonical_code"), F.lit(True).alias("is_listed")
    )
    reason = (
        F.when(F.col("canonical_code") == "", "missing")
        .when(F.col("is_listed"), "list_spelling")
        .otherwise("unknown")
    )
    return rejected.join(normalized_codes.distinct(), "canonical_code", "left").select(
        "canonical_code", reason.alias("reason"), *rejected.columns[1:]
    )


def vocabulary_upgrade_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report codes added or removed in the next code list release, and the encounters affected.

    Codes valid in both releases are collapsed to one row per encounter before the window, so the
    window partition size is bounded by the number of changed codes.
    """
    silver = open_silver(spark, data_dir)
    next_codes = CodeList(silver.tables["diagnosis_codes_next"]).codes
    conditions = silver.code_list.checked(silver.tables["conditions"], "in_current")
    conditions = next_codes.mark(conditions, "canonical_code", "in_next")
    in_current = F.col("in_current")
    in_next = F.col("in_next")
    changed_code = F.when(in_current != in_next, F.col("canonical_code")).alias(
        "canonical_code"
    )
    encounter_window = Window.partitionBy("encounter")
    has_other_label = F.when(
        in_next, F.bool_or(in_current).over(encounter_window)
    ).otherwise(F.bool_or(in_next).over(encounter_window))
    return (
        conditions.where(in_current | in_next)
        .groupBy("encounter", changed_code, in_current, in_next)
        .count()
        .withColumn("is_unlabelled", F.isnotnull("encounter") & ~has_other_label)
        .dropna(subset="canonical_code")
        .groupBy(
            "canonical_code",
            F.when(in_next, "gained").otherwise("lost").alias("change_type"),
        )
        .agg(
            F.sum("count").alias("row_count"),
            F.count("encounter").alias("encounter_count"),
            F.count_if("is_unlabelled").alias("unlabelled_encounters"),
        )
    )


def code_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report valid diagnosis codes with multiple spellings, which become separate labels."""
    diagnoses = open_silver(spark, data_dir).diagnoses
    variants = (
        diagnoses.groupBy("canonical_code", "code")
        .count()
        .groupBy("canonical_code")
        .agg(
            collect_sorted_set("code").alias("spellings"),
            F.sum("count").alias("row_count"),
            F.min_by("code", F.struct(-F.col("count"), "code")).alias("top_spelling"),
        )
        .where(F.size("spellings") > 1)
    )
    mixed_spelling_counts = (
        diagnoses.dropna(subset="encounter")
        .groupBy("canonical_code", "encounter")
        .agg((F.min("code") != F.max("code")).alias("is_doubled"))
        .groupBy("canonical_code")
        .agg(F.count_if("is_doubled").alias("doubled_encounters"))
    )
    return variants.join(mixed_spelling_counts, "canonical_code", "left").fillna(
        {"doubled_encounters": 0}
    )


def retired_code_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map rejected codes to current codes by following replacement chains."""
    silver = open_silver(spark, data_dir)
    changes = silver.tables["code_changes"].select(
        canonical_code("old_code").alias("source"),
        canonical_code("new_code").alias("target"),
    )
    edges = silver.code_list.codes.mark(changes.dropna(), "target", "is_goal")
    successors = shortest_paths_to_goals(edges).select(
        F.col("source").alias("retired_code"),
        F.col("target").alias("current_code"),
        "hops",
        F.count("*").over(Window.partitionBy("source")).cast("int").alias("candidates"),
    )
    rejected = (
        silver.code_list.rejected(silver.tables["conditions"])
        .groupBy(F.col("canonical_code").alias("retired_code"))
        .agg(F.count("*").alias("row_count"))
    )
    return successors.join(rejected, "retired_code")
