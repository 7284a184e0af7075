"""Reports on the data stored in a lake, used to reconcile a run with its source."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.functions.rows import column
from chartmill.functions.splits import SPLITS
from chartmill.operators.tables import counts_to_dataframe, union_all
from chartmill.plans.silver import get_latest_encounters
from chartmill.session import run_in_parallel
from chartmill.sources.lake import Lake
from chartmill.sources.schemas import EXPORTS, LINEAGE_COLUMNS, without_lineage

CELL_SCHEMA = "struct<name: string, value: string>"


def profile_batch_columns(lake: Lake, ingestion_date: dt.date) -> DataFrame:
    """Count rows, nulls and characters per source column in one date's five batches."""

    def profile_table(table: str) -> DataFrame:
        batch_df = lake.spark.read.parquet(lake.batch_folder(table, ingestion_date))
        column_stats = (
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(name).alias("column_name"),
                F.count("*").alias("row_count"),
                F.count_if(column(name).isNull()).alias("null_count"),
                F.zeroifnull(F.sum(F.length(column(name)))).alias("char_count"),
            )
            for name in without_lineage(batch_df.columns)
        )
        return batch_df.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )

    return union_all(run_in_parallel(lake.spark, profile_table, EXPORTS).values())


def read_ingested_records(lake: Lake, table: str) -> DataFrame:
    """Return each Bronze row's non-null source columns as sorted lowercase names and their values."""
    bronze_df = lake.read_batches(table)
    names = [name for name in bronze_df.columns if name not in LINEAGE_COLUMNS]
    cells = F.array(
        *(
            F.struct(F.lower(F.lit(name)), column(name)).cast(CELL_SCHEMA)
            for name in names
        )
    )
    non_null_cells = F.filter(
        cells.cast(f"array<{CELL_SCHEMA}>"), lambda cell: cell["value"].isNotNull()
    )
    return bronze_df.select(
        "ingestion_date", F.sort_array(non_null_cells).alias("cells")
    ).select(
        F.lit(table).alias("table_name"),
        "ingestion_date",
        F.col("cells.name").alias("column_names"),
        F.col("cells.value").alias("column_values"),
    )


def count_latest_rows_per_batch(lake: Lake) -> DataFrame:
    """Count each encounter batch's rows, and how many are the latest version of their encounter."""
    history_df = lake.read_history("encounters")
    latest_df = get_latest_encounters(history_df).select(
        "ingestion_date", F.lit(True).alias("wins")
    )
    return (
        union_all([history_df.select("ingestion_date"), latest_df])
        .groupBy("ingestion_date")
        .agg(
            F.count_if(F.isnull("wins")).alias("row_count"),
            F.count("wins").alias("winning_rows"),
        )
    )


def count_output_rows(lake: Lake, run_date: dt.date) -> DataFrame:
    """Count the current rows in each Bronze table and in one date's Silver tables and Gold splits.

    An incomplete snapshot is not read and gets a null count. An unpublished version counts as zero.
    """

    def count_rows(output: str) -> int | None:
        layer, name = output.split("/")
        if layer == "bronze":
            return lake.read_batches(name).count() if lake.batch_dates(name) else 0
        if layer == "silver":
            is_complete = lake.has_silver_table(name, run_date)
            return (
                lake.read_silver_table(name, run_date).count() if is_complete else None
            )
        if run_date not in lake.versions():
            return 0
        return lake.read_version(run_date).where(F.col("split") == name).count()

    names_by_layer = {"bronze": EXPORTS, "silver": EXPORTS, "gold": SPLITS}
    outputs = [
        f"{layer}/{name}" for layer, names in names_by_layer.items() for name in names
    ]
    row_counts = run_in_parallel(lake.spark, count_rows, outputs)
    counts_df = counts_to_dataframe(lake.spark, row_counts, "output", "row_count")
    parts = F.split("output", "/")
    return counts_df.select(
        parts[0].alias("layer"), parts[1].alias("output_name"), "row_count"
    )
