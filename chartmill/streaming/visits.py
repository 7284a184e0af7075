"""Streaming views of visits: weekly counts and encounters joined to their notes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartmill.functions.parsing import parse_date
from chartmill.operators.skew import find_hot_keys, many_to_many_join
from chartmill.operators.tables import union_all
from chartmill.plans.silver import filter_complete_encounters, get_usable_notes
from chartmill.sources.tables import LazyTables
from chartmill.streaming.dedup import deduplicate_stream
from chartmill.streaming.history import BucketedHistoryTable
from chartmill.streaming.portions import MICRO_BATCH_COLUMN
from chartmill.streaming.runner import StreamRunConfig

WEEKLY_KEY = ("week_start", "encounter_class")
SECONDS_PER_HOUR = 3_600


def count_weekly_visits(
    encounters: DataFrame, output_path: str, run_config: StreamRunConfig
) -> StreamingQuery:
    """Upsert row and distinct encounter counts by visit week and class, including all late data.

    Streaming does not support distinct counts, so count each encounter's first arrival per group.
    """
    week_start = F.trunc(parse_date("start_time"), "week").alias("week_start")
    visits = filter_complete_encounters(encounters).select(
        week_start, "encounter_class", "id"
    )
    visits = visits.dropna(subset="week_start")
    distinct_visits = deduplicate_stream(visits, visits.columns).withColumn(
        "is_first", F.lit(True)
    )
    weekly_counts = (
        distinct_visits.unionByName(visits.withColumn("is_first", F.lit(False)))
        .groupBy(*WEEKLY_KEY)
        .agg(
            F.count_if(~F.col("is_first")).alias("row_count"),
            F.count_if("is_first").alias("encounter_count"),
        )
    )
    return run_config.upsert(weekly_counts, output_path, WEEKLY_KEY)


def match_notes(
    streams: LazyTables,
    history_path: str,
    output_path: str,
    run_config: StreamRunConfig,
    within_hours: int = 720,
) -> StreamingQuery:
    """Join encounter rows to their notes ingested at most `within_hours` apart (default 30 days).

    Late and out-of-order rows are always accepted. Rows are stored at `history_path` in time
    buckets spanning the join window. Each micro-batch is joined to its own and adjacent buckets,
    salting the current hot keys, and written to `portion=<batch_id>` under `output_path`.
    """
    join_inputs = {
        "encounters": filter_complete_encounters(streams["encounters"]).select(
            F.col("id").alias("key"),
            F.col("patient").alias("patient_id"),
            "ingested_at",
        ),
        "notes": get_usable_notes(streams["notes"]).select(
            F.col("encounter_id").alias("key"),
            F.col("note_text").alias("clinical_note"),
            "ingested_at",
        ),
    }
    combined_df = union_all(
        df.withColumn("export", F.lit(name)) for name, df in join_inputs.items()
    )
    time_bucket = F.floor(
        F.unix_seconds("ingested_at") / (SECONDS_PER_HOUR * (within_hours + 1))
    )
    time_columns = ("encounter_ingested_at", "note_ingested_at")
    seconds_apart = (
        F.abs(F.unix_micros(time_columns[0]) - F.unix_micros(time_columns[1]))
        / 1_000_000
    )

    def join_micro_batch(batch_df: DataFrame, batch_id: int) -> None:
        history = BucketedHistoryTable(
            batch_df.sparkSession, history_path, batch_df.schema
        )
        history.append(batch_df.withColumn("bucket", time_bucket), batch_id)
        buckets = {
            bucket + offset
            for bucket in history.buckets_of(batch_id)
            for offset in (-1, 0, 1)
        }
        visits, notes = (
            history.read(name, buckets)
            .select(
                *join_inputs[name].columns,
                (F.col(MICRO_BATCH_COLUMN) == batch_id).alias("is_new"),
            )
            .withColumnRenamed("ingested_at", time_column)
            for name, time_column in zip(join_inputs, time_columns)
        )
        hot_keys = find_hot_keys(visits, "key"), find_hot_keys(notes, "key")
        joined_df = union_all(
            many_to_many_join(
                left.drop("is_new"), right.drop("is_new"), "key", hot_keys
            )
            for left, right in (
                (visits.where("is_new"), notes),
                (visits.where("NOT is_new"), notes.where("is_new")),
            )
        )
        joined_df.where(seconds_apart <= within_hours * SECONDS_PER_HOUR).select(
            F.col("key").alias("encounter_id"),
            "patient_id",
            "clinical_note",
            *time_columns,
        ).write.parquet(f"{output_path}/portion={batch_id}", mode="overwrite")

    return run_config.start(
        combined_df.sparkSession, combined_df.writeStream.foreachBatch(join_micro_batch)
    )
