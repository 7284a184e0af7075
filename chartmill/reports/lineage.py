"""Lineage from each training record back to its source Bronze batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartmill.operators.skew import salted_join
from chartmill.operators.tables import assign_split, union_all
from chartmill.plans.silver import Silver, open_silver
from chartmill.sources.schemas import ENCOUNTER_KEY

SOURCE_BATCH_FIELDS = (
    "table_name",
    "ingestion_date",
    "source_rows",
    "last_ingested_at",
)


def _collect_source_batches(
    tables: dict[str, DataFrame], table_keys: dict[str, str], key: str, output_col: str
) -> DataFrame:
    """Collect an array per `key`, with one entry for each table and batch containing that key."""
    source_rows = union_all(
        df.select(F.col(table_keys[table]).alias(key), "ingestion_date", "ingested_at")
        .dropna(subset=key)
        .withColumn("table_name", F.lit(table))
        for table, df in tables.items()
    )
    batches = source_rows.groupBy(key, "table_name", "ingestion_date").agg(
        F.count("*").alias("source_rows"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    return batches.groupBy(key).agg(
        F.collect_list(F.struct(*SOURCE_BATCH_FIELDS)).alias(output_col)
    )


def trace_gold_lineage(silver: Silver) -> DataFrame:
    """Count source rows per Gold encounter, table and batch.

    `only_batch` is true when no other batch contributed rows for that encounter and table. Rows are
    aggregated before any join, so each key has at most one entry per table and batch.
    """
    child_tables = {
        "conditions": silver.diagnoses,
        "procedures": silver.procedures,
        "notes": silver.notes,
    }
    child_batches = _collect_source_batches(
        child_tables, ENCOUNTER_KEY, "id", "details"
    )
    encounters_with_notes = child_batches.where(
        F.array_contains("details.table_name", "notes")
    )
    patient_batches = _collect_source_batches(
        {"patients": silver.patients}, {"patients": "id"}, "patient", "charts"
    )
    encounters = silver.encounters("id", "patient", "ingestion_date", "ingested_at")
    encounters = salted_join(
        encounters, patient_batches, ["patient"], "left", silver.busy_patients
    )

    encounter_values = (
        F.lit("encounters"),
        F.col("ingestion_date"),
        F.lit(1),
        F.col("ingested_at"),
    )
    encounter_entry = F.array(
        F.struct(
            *(
                value.alias(name)
                for value, name in zip(encounter_values, SOURCE_BATCH_FIELDS)
            )
        )
    )
    entries = F.inline(
        F.concat(encounter_entry, "details", F.coalesce("charts", F.array()))
    )
    lineage = assign_split(encounters.join(encounters_with_notes, "id"), "id").select(
        "id", "split", entries
    )
    is_only_batch = F.count("*").over(Window.partitionBy("id", "table_name")) == 1
    return lineage.withColumn("only_batch", is_only_batch).withColumnRenamed(
        "id", "encounter_id"
    )


def gold_lineage_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Gold encounter's source batches, to find records affected by a bad export."""
    return trace_gold_lineage(open_silver(spark, data_dir))
