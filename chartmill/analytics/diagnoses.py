"""Diagnosis frequency and co-occurrence analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartmill.operators.baskets import (
    count_co_occurrences,
    collect_baskets,
    find_frequent_itemsets,
)
from chartmill.plans.gold import build_gold_records, with_canonical_diagnoses
from chartmill.plans.silver import Silver, open_silver
from chartmill.session import materialize

MIN_ENCOUNTER_COUNT = 5


def _get_encounter_ids(silver: Silver) -> DataFrame:
    return silver.encounters("id").toDF("basket")


def _build_diagnosis_baskets(silver: Silver, min_count: int) -> DataFrame:
    """Build a basket per Silver encounter with a valid diagnosis; the code list bounds its size."""
    baskets = collect_baskets(
        silver.diagnoses, "encounter", "canonical_code", min_count
    )
    return baskets.join(_get_encounter_ids(silver), "basket")


def top_diagnoses_by_organization(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the top valid diagnoses for each organization, ranked by encounter count."""
    silver = open_silver(spark, data_dir)
    rank_window = Window.partitionBy("organization").orderBy(
        F.desc("encounter_count"), "canonical_code"
    )
    ranked = (
        build_gold_records(silver, with_canonical_diagnoses, details=["organization"])
        .select(
            "organization",
            "patient_id",
            F.explode("icd10_labels").alias("canonical_code"),
        )
        .groupBy("organization", "canonical_code")
        .agg(
            F.count("*").alias("encounter_count"),
            F.count_distinct("patient_id").alias("patient_count"),
        )
        .withColumn("code_rank", F.row_number().over(rank_window))
        .where(F.col("code_rank") <= top)
    )
    descriptions = (
        silver.tables["diagnosis_codes"]
        .groupBy(F.col("code").alias("canonical_code"))
        .agg(F.min("description").alias("description"))
    )
    return ranked.join(descriptions, "canonical_code", "left").select(
        "organization",
        "code_rank",
        "canonical_code",
        "description",
        "encounter_count",
        "patient_count",
    )


def diagnosis_pairs(
    spark: SparkSession, data_dir: str, min_count: int = MIN_ENCOUNTER_COUNT
) -> DataFrame:
    """Count diagnosis pairs that co-occur in an encounter; lift > 1 means above chance."""
    baskets = materialize(
        _build_diagnosis_baskets(open_silver(spark, data_dir), min_count)
    )
    pairs = count_co_occurrences(baskets, "items", "items", min_count)
    pairs = pairs.toDF("code_a", "code_b", "pair_count", "count_a", "count_b")
    observed = F.col("pair_count").cast("double") * baskets.count()
    return pairs.withColumn(
        "lift", observed / (F.col("count_a").cast("double") * F.col("count_b"))
    )


def diagnosis_procedure_links(
    spark: SparkSession, data_dir: str, min_count: int = MIN_ENCOUNTER_COUNT
) -> DataFrame:
    """Count diagnosis-procedure co-occurrences; confidence is P(procedure | diagnosis)."""
    silver = open_silver(spark, data_dir)
    baskets = _get_encounter_ids(silver)
    for name, df, code_column in (
        ("diagnoses", silver.diagnoses, "canonical_code"),
        ("procedures", silver.procedures, "code"),
    ):
        items = collect_baskets(df, "encounter", code_column, min_count)
        baskets = baskets.join(items.withColumnRenamed("items", name), "basket", "left")
    links = count_co_occurrences(
        materialize(baskets), "diagnoses", "procedures", min_count
    ).toDF(
        "diagnosis_code",
        "procedure_code",
        "pair_count",
        "diagnosis_count",
        "procedure_count",
    )
    return links.withColumn(
        "confidence", F.col("pair_count") / F.col("diagnosis_count")
    )


def frequent_diagnosis_sets(
    spark: SparkSession,
    data_dir: str,
    min_count: int = MIN_ENCOUNTER_COUNT,
    one_in: int = 1000,
) -> DataFrame:
    """Find frequent itemsets of two or more diagnoses across encounters.

    An itemset must occur at least `min_count` times and have a support of at least 1 / `one_in`
    among encounters with a diagnosis.
    """
    baskets = materialize(
        _build_diagnosis_baskets(open_silver(spark, data_dir), min_count)
    )
    basket_count = baskets.count()
    min_support_count = max(min_count, (basket_count + one_in - 1) // one_in)
    if min_support_count > min_count:
        basket_items = baskets.select("basket", F.explode("items").alias("item"))
        baskets = materialize(
            collect_baskets(basket_items, "basket", "item", min_support_count)
        )
    return (
        find_frequent_itemsets(baskets, min_support_count)
        .where(F.size("items") > 1)
        .select(
            F.col("items").alias("codes"),
            F.size("items").alias("set_size"),
            F.col("count").alias("encounter_count"),
            (F.col("count") / basket_count).alias("support"),
        )
    )
