"""Incremental Gold upserts from all five export streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartmill.functions.splits import DEFAULT_RATIOS, SplitRatios
from chartmill.operators.code_list import CodeList
from chartmill.operators.screens import KeyBloomFilter
from chartmill.operators.tables import union_all
from chartmill.plans.gold import build_gold
from chartmill.plans.incremental import (
    filter_affected_history,
    find_affected_encounters,
)
from chartmill.plans.silver import (
    Silver,
    filter_complete_encounters,
    get_latest_encounter_values,
    get_usable_notes,
)
from chartmill.sources.schemas import ENCOUNTER_KEY, SOURCE_COLUMNS
from chartmill.sources.tables import LazyTables
from chartmill.streaming.history import BucketedHistoryTable
from chartmill.streaming.runner import StreamRunConfig
from chartmill.streaming.upserts import UpsertTable

# Lookup key of each history table. `visits` maps patients to their encounters.
HISTORY_KEYS = {**ENCOUNTER_KEY, "patients": "id", "visits": "patient"}


class _StreamingSilver(Silver):
    """Silver over already validated and cleaned rows. Encounters still need deduplication."""

    def encounters(self, *columns: str) -> DataFrame:
        return get_latest_encounter_values(self.tables["encounters"], *columns)


def start_gold_upsert_stream(
    streams: LazyTables,
    codes: CodeList,
    silver_folder: str,
    gold_folder: str,
    run_config: StreamRunConfig,
    ratios: SplitRatios = DEFAULT_RATIOS,
) -> StreamingQuery:
    """Start a query that keeps the Gold `UpsertTable` in `gold_folder` in sync with all input.

    Rows are validated and cleaned once, on arrival, and appended to `silver_folder`. Each
    micro-batch then rebuilds only the affected encounters from that history, so a note can arrive
    before its encounter and late data is never dropped. History is stored in Parquet rather than
    the state store, because any row may be needed again. It is bucketed by `HISTORY_KEYS`, and a
    micro-batch reads only the buckets for its keys. Within those, a Bloom filter drops unaffected
    encounters before any shuffle. False positives are rebuilt in full and yield unchanged rows.
    """
    encounters = filter_complete_encounters(streams["encounters"])
    standard_cols = (
        name for name in SOURCE_COLUMNS["encounters"] if name in encounters.columns
    )
    cleaned = {
        "encounters": encounters.select(*standard_cols, "ingested_at"),
        "visits": encounters.select("id", "patient"),
        "conditions": codes.accepted(streams["conditions"]).select("encounter", "code"),
        "procedures": streams["procedures"].select("encounter", "code"),
        "patients": streams["patients"].select("id", "birthdate"),
        "notes": get_usable_notes(streams["notes"]).select("encounter_id", "note_text"),
    }
    combined_stream = union_all(
        df.withColumnRenamed(HISTORY_KEYS[name], "key").withColumn(
            "export", F.lit(name)
        )
        for name, df in cleaned.items()
    ).dropna(subset="key")

    def restore_schema(name: str, stored_df: DataFrame) -> DataFrame:
        return stored_df.withColumn(HISTORY_KEYS[name], F.col("key")).select(
            cleaned[name].columns
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        history = BucketedHistoryTable(spark, silver_folder, batch_df.schema)
        bucket = F.pmod(F.xxhash64("key"), F.lit(history.bucket_count()))
        history.append(batch_df.withColumn("bucket", bucket), batch_id)

        def read_buckets(keys_df: DataFrame) -> LazyTables:
            buckets = keys_df.toDF("key").agg(F.collect_set(bucket)).first()[0]
            return LazyTables(
                lambda name: restore_schema(name, history.read(name, buckets))
            )

        changes = LazyTables(
            lambda name: restore_schema(name, history.read_portion(name, batch_id))
        )
        # Include superseded versions: a few extra rebuilds cost less than shuffling all versions.
        visits = read_buckets(changes["patients"].select("id"))["visits"]
        affected = find_affected_encounters(visits, changes, exact=False)
        affected_history = filter_affected_history(
            read_buckets(affected.keys), affected
        )
        patient_filter = KeyBloomFilter(
            affected_history["encounters"].select("patient")
        )
        patients = patient_filter.thin_out(
            read_buckets(patient_filter.keys)["patients"], "id"
        )
        tables = LazyTables(
            lambda name: patients if name == "patients" else affected_history[name]
        )
        gold_df = build_gold(_StreamingSilver(tables), ratios)
        UpsertTable(spark, gold_folder, ["encounter_id"]).upsert(gold_df, batch_id)

    return run_config.start(
        combined_stream.sparkSession,
        combined_stream.writeStream.foreachBatch(upsert_batch),
    )
