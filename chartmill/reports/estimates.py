"""Statistics from small, mergeable sketches and histograms that avoid a full shuffle or sort."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.functions.rows import column
from chartmill.operators.ranking import cumulative_histogram, histogram_percentile
from chartmill.operators.tables import union_all
from chartmill.plans.gold import build_gold_records, with_chart_count, with_note_lengths
from chartmill.plans.silver import filter_complete_encounters, open_silver
from chartmill.session import create_scratch_folder
from chartmill.sources.schemas import EXPORTS, without_lineage
from chartmill.sources.tables import open_tables

# 2**14 HyperLogLog registers take at most 16 KB and have a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# The frequent-items sketch undercounts any code by at most 3.5 / MAX_TRACKED_CODES of all rows.
MAX_TRACKED_CODES = 10_000

# Per-partition sketches are first merged in this many groups, to avoid a single-task bottleneck.
NUM_MERGE_GROUPS = 64

PATIENT_SUMMARY_SCHEMA = (
    "organization string, row_count long, patients binary, ingestion_date date"
)


def _build_hll_sketch(col_name: str) -> Column:
    """Build an HLL sketch, hashing values first because it would otherwise skip empty strings."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(col_name), F.xxhash64(col_name)), HLL_LG_CONFIG_K
    )


def _estimate_distinct_count(sketch_col: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))


def _get_merge_group_id() -> Column:
    return F.pmod(F.spark_partition_id(), NUM_MERGE_GROUPS)


def _unpivot_source_columns(df: DataFrame, table: str) -> DataFrame:
    """Unpivot the source columns, adding an uncounted null row so empty tables still appear."""
    columns = [column(name) for name in without_lineage(df.columns)]
    null_row = df.sparkSession.range(1, numPartitions=1).select(
        F.lit(False).alias("_counted")
    )
    padded = union_all([df.withColumn("_counted", F.lit(True)), null_row])
    unpivoted = padded.unpivot("_counted", columns, "column_name", "value")
    return unpivoted.withColumns(
        {"table_name": F.lit(table), "merge_group": _get_merge_group_id()}
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each Bronze column: nulls, blanks, maximum length and approximate distinct count."""
    history = open_tables(spark, data_dir)
    count_aggs = {
        "row_count": F.count_if("_counted"),
        "null_count": F.count_if(F.col("_counted") & F.isnull("value")),
        "blank_count": F.count_if(F.trim("value") == ""),
    }
    return (
        union_all(_unpivot_source_columns(history[table], table) for table in EXPORTS)
        .groupBy("table_name", "column_name", "merge_group")
        .agg(
            *(agg.alias(name) for name, agg in count_aggs.items()),
            F.max(F.length("value")).alias("max_chars"),
            _build_hll_sketch("value").alias("values"),
        )
        .groupBy("table_name", "column_name")
        .agg(
            *(F.sum(name).alias(name) for name in count_aggs),
            F.max("max_chars").alias("max_chars"),
            _estimate_distinct_count("values").alias("approx_distinct"),
        )
    )


def write_patient_sketches(encounters: DataFrame, sketch_dir: str) -> None:
    """Write a patient sketch per organization and batch, preserving other date partitions."""
    sketches = (
        filter_complete_encounters(encounters)
        .groupBy("ingestion_date", "organization")
        .agg(
            F.count("*").alias("row_count"),
            _build_hll_sketch("patient").alias("patients"),
        )
    )
    sketches.write.option("partitionOverwriteMode", "dynamic").parquet(
        sketch_dir, mode="overwrite", partitionBy="ingestion_date"
    )


def estimate_patients_per_period(spark: SparkSession, sketch_dir: str) -> DataFrame:
    """Merge stored sketches into row counts and distinct patient estimates per organization.

    Results are reported by quarter and overall.
    """
    quarter = F.concat(
        F.year("ingestion_date"), F.lit("-Q"), F.quarter("ingestion_date")
    )
    return (
        spark.read.schema(PATIENT_SUMMARY_SCHEMA)
        .parquet(sketch_dir)
        .withColumn("period_name", F.explode(F.array(quarter, F.lit("all"))))
        .groupBy("organization", "period_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            _estimate_distinct_count("patients").alias("approx_patients"),
        )
    )


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patients per organization and quarter from per-batch sketches."""
    sketch_dir = f"{create_scratch_folder(spark, 'summaries')}/patients"
    write_patient_sketches(open_tables(spark, data_dir)["encounters"], sketch_dir)
    return estimate_patients_per_period(spark, sketch_dir)


def approx_note_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Gold note length quantiles per split and visit type.

    The results are exact and come from a histogram, which stays small because the number of
    distinct lengths grows only with the square root of the total text size. Unlike a quantile
    sketch, it supports weights, so Gold's duplicate rows are never materialized.
    """
    steps = (with_chart_count, with_note_lengths)
    records = build_gold_records(
        open_silver(spark, data_dir), *steps, details=["visit_type"]
    )
    group_cols = ["split", "visit_type"]
    return (
        cumulative_histogram(records, group_cols, "note_chars", weight="copies")
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("row_count"),
            *(
                histogram_percentile("note_chars", p).alias(f"p{p}_chars")
                for p in (50, 90, 99)
            ),
            F.max("note_chars").alias("max_chars"),
        )
    )


def approx_frequent_codes(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Return diagnosis codes making up at least `min_share` of valid rows, with estimated counts.

    The threshold is 10% below `min_share` so that sketch error cannot cause false negatives.
    """
    threshold = 0.9 * min_share
    max_tracked = F.lit(max(MAX_TRACKED_CODES, math.ceil(50 / min_share)))
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("canonical_code"), max_tracked
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_tracked
    )
    top_k = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(math.ceil(1 / threshold))
    )
    return (
        open_silver(spark, data_dir)
        .diagnoses.withColumn("merge_group", _get_merge_group_id())
        .groupBy("merge_group")
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        # Merging zero sketches fails, so group by a constant: unlike a global aggregate, this
        # produces no row for empty input.
        .groupBy(F.lit(True).alias("all_rows"))
        .agg(top_k.alias("largest"), F.sum("rows").alias("total_rows"))
        .select(
            F.inline("largest").alias("canonical_code", "approx_rows"), "total_rows"
        )
        .where(F.col("approx_rows") >= threshold * F.col("total_rows"))
    )
