"""Update Silver tables from export streams with duplicates, corrections and out-of-order data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartmill.operators.code_list import CodeList, with_canonical_code
from chartmill.operators.tables import union_all
from chartmill.plans.silver import get_latest_encounters, get_usable_notes
from chartmill.streaming.dedup import deduplicate_stream
from chartmill.streaming.runner import StreamRunConfig


def upsert_latest_encounters(
    encounters: DataFrame, output_path: str, run_config: StreamRunConfig
) -> StreamingQuery:
    """Upsert the latest row and `rows_seen` for each ID into the `UpsertTable` at `output_path`.

    The batch job's aggregation runs statefully, so the latest row is chosen by write time, never
    by arrival order, and each micro-batch writes only the IDs it contains.
    """
    latest_df = get_latest_encounters(encounters, F.count("*").alias("rows_seen"))
    return run_config.upsert(latest_df, output_path, ["id"])


def route_conditions(
    conditions: DataFrame,
    code_list: CodeList,
    silver_path: str,
    quarantine_path: str,
    run_config: StreamRunConfig,
) -> list[StreamingQuery]:
    """Append each row, unchanged, to the Silver table if its code is valid, else to quarantine."""
    routes = {
        "accepted": (code_list.accepted(conditions), silver_path),
        "rejected": (code_list.rejected(conditions), quarantine_path),
    }
    return [
        run_config.part(name).append(df.drop("canonical_code"), output_path)
        for name, (df, output_path) in routes.items()
    ]


def summarize_routing(accepted_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Count rows and distinct rejected codes per batch in the two `route_conditions` outputs."""
    routed_df = union_all(
        [
            accepted_df.select("ingestion_date", F.lit(True).alias("is_valid")),
            with_canonical_code(rejected_df).withColumn("is_valid", F.lit(False)),
        ]
    )
    is_rejected = ~F.col("is_valid")
    return routed_df.groupBy("ingestion_date").agg(
        F.count_if("is_valid").alias("accepted_rows"),
        F.count_if(is_rejected).alias("rejected_rows"),
        F.count_if(is_rejected & F.isnull("code")).alias("null_code_rows"),
        F.count_distinct("canonical_code").alias("rejected_codes"),
    )


def write_distinct_notes(
    notes: DataFrame, output_path: str, run_config: StreamRunConfig
) -> StreamingQuery:
    """Clean and append notes, deduplicated by encounter and text. Amendments count as new notes."""
    cleaned_df = get_usable_notes(notes).select("encounter_id", "note_text")
    return run_config.append(
        deduplicate_stream(cleaned_df, cleaned_df.columns), output_path
    )
