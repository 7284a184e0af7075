"""Bronze batch reports: invalid rows, duplicates, boilerplate and late-arriving encounters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartmill.functions.parsing import parse_date
from chartmill.functions.rows import all_not_null, hash_columns
from chartmill.functions.text import (
    BOILERPLATE_MARKERS,
    extract_boilerplate,
    survives_cleaning,
)
from chartmill.operators.ranking import cumulative_histogram, histogram_percentile
from chartmill.operators.tables import union_all
from chartmill.plans.silver import REQUIRED_FIELDS, get_latest_encounters, open_silver
from chartmill.sources.schemas import EXPORTS, without_lineage
from chartmill.sources.tables import open_tables


def _aggregate_by_batch(rows: DataFrame, **aggs: Column) -> DataFrame:
    return rows.groupBy("ingestion_date").agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )


def batch_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report Silver audit counts per Bronze batch, to trace bad data to its source export."""
    silver = open_silver(spark, data_dir)
    history = silver.tables
    metric_dfs = [
        _aggregate_by_batch(
            history["encounters"],
            encounter_rows=F.count("*"),
            missing_fields=F.count_if(~all_not_null(REQUIRED_FIELDS)),
        ),
        _aggregate_by_batch(
            silver.encounters("ingestion_date"), kept_encounters=F.count("*")
        ),
        _aggregate_by_batch(
            silver.code_list.checked(history["conditions"], "is_valid"),
            condition_rows=F.count("*"),
            invalid_codes=F.count_if(~F.col("is_valid")),
        ),
        _aggregate_by_batch(
            history["notes"],
            note_rows=F.count("*"),
            null_notes=F.count_if(~survives_cleaning("note_text")),
        ),
    ]
    counts = union_all(metric_dfs)
    batch_totals = _aggregate_by_batch(
        counts, **{name: F.zeroifnull(F.sum(name)) for name in counts.columns[1:]}
    )
    duplicate_count = (
        F.col("encounter_rows") - F.col("missing_fields") - F.col("kept_encounters")
    )
    return batch_totals.select(
        "ingestion_date",
        "encounter_rows",
        "missing_fields",
        "kept_encounters",
        duplicate_count.alias("duplicate_encounters"),
        "condition_rows",
        "invalid_codes",
        F.try_divide("invalid_codes", "condition_rows").alias("invalid_rate"),
        "note_rows",
        "null_notes",
    )


def bronze_reexport_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch's new rows, rows resent from earlier batches, and in-batch duplicates.

    Rows are compared by hash, so no note text is shuffled, and each window partition holds at most
    one row per batch.
    """
    history = open_tables(spark, data_dir)
    row_hashes = union_all(
        history[table].select(
            F.lit(table).alias("table_name"),
            "ingestion_date",
            hash_columns(without_lineage(history[table].columns)).alias("content"),
        )
        for table in EXPORTS
    )
    first_date = F.min("ingestion_date").over(
        Window.partitionBy("table_name", "content")
    )
    return (
        row_hashes.groupBy("table_name", "content", "ingestion_date")
        .count()
        .withColumn("is_new", F.col("ingestion_date") == first_date)
        .groupBy("table_name", "ingestion_date")
        .agg(
            F.sum("count").alias("row_count"),
            F.count_if("is_new").alias("new_rows"),
            F.count_if(~F.col("is_new")).alias("resent_rows"),
            F.sum(F.col("count") - 1).alias("repeated_rows"),
        )
    )


def _measure_marker_matches(name: str, pattern: str) -> Column:
    matches = F.filter("cuts", lambda text: text.rlike(rf"\A{pattern}"))
    lengths = F.transform(matches, lambda text: F.length(text))
    return F.struct(F.lit(name).alias("marker"), lengths.alias("lengths"))


def boilerplate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the text removed per marker and batch, to detect cleaning that drops real content."""
    notes = open_tables(spark, data_dir)["notes"].select(
        "ingestion_date",
        extract_boilerplate("note_text").alias("cuts"),
        (~survives_cleaning("note_text")).alias("is_emptied"),
    )
    marker_matches = F.array(
        *(_measure_marker_matches(*marker) for marker in BOILERPLATE_MARKERS.items())
    )
    is_first_match = F.col("at") == 0
    return (
        notes.select("ingestion_date", "is_emptied", F.inline(marker_matches))
        .select("*", F.posexplode("lengths").alias("at", "length"))
        .groupBy("ingestion_date", "marker")
        .agg(
            F.count_if(is_first_match).alias("note_count"),
            F.count("*").alias("line_count"),
            F.sum("length").alias("removed_chars"),
            F.max("length").alias("longest_cut"),
            F.count_if(is_first_match & F.col("is_emptied")).alias("emptied_notes"),
        )
    )


def late_arrival_report(
    spark: SparkSession, data_dir: str, threshold_days: int = 14
) -> DataFrame:
    """Report the delay in days from encounter start to first complete export, per organization."""
    encounters = get_latest_encounters(
        open_tables(spark, data_dir)["encounters"],
        F.min("ingestion_date").alias("first_batch"),
    )
    delay = F.datediff("first_batch", parse_date("start_time")).alias("delay")
    delays = encounters.select("organization", delay).dropna(subset="delay")
    late_count = F.when(F.col("delay") > threshold_days, F.col("count")).otherwise(0)
    return (
        cumulative_histogram(delays, ["organization"], "delay")
        .groupBy("organization")
        .agg(
            F.sum("count").alias("encounter_count"),
            F.sum(late_count).alias("late_count"),
            histogram_percentile("delay", 50).alias("median_delay"),
            histogram_percentile("delay", 95).alias("p95_delay"),
            F.max("delay").alias("max_delay"),
        )
    )
