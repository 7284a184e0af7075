"""Update Silver and Gold incrementally instead of rebuilding them from the full history."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField

from chartmill.functions.rows import column
from chartmill.functions.splits import DEFAULT_RATIOS, SplitRatios
from chartmill.operators.screens import KeyBloomFilter
from chartmill.operators.skew import KeySet
from chartmill.operators.tables import assign_split, union_all
from chartmill.plans.dates import EARLIER_RUN_DATE, MERGE_FROM_DATE, RUN_DATE
from chartmill.plans.gold import build_gold
from chartmill.plans.silver import (
    DerivedSilver,
    get_latest_encounters,
    get_latest_encounter_values,
)
from chartmill.session import materialize
from chartmill.sources.inputs import describe_inputs, find_appended_batches
from chartmill.sources.lake import Lake, conform_schema, restore_column_names
from chartmill.sources.schemas import ENCOUNTER_KEY, GOLD_COLUMNS
from chartmill.sources.tables import LazyTables, open_lake_tables, open_tables

log = logging.getLogger(__name__)

REFRESHED = StructField("refreshed", BooleanType())


def merge_encounters(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Upsert encounters, setting `merge_action` to inserted, updated or kept.

    An incoming row replaces an existing one only if `get_latest_encounters` ranks it higher. The
    final tie-breaker prefers the existing row, so merging the same rows again keeps every row.
    """
    flagged_df = existing_df.drop("merge_action").withColumn("_stored", F.lit(True))
    combined_df = conform_schema("encounters", union_all([flagged_df, incoming_df]))
    combined_df = combined_df.select(
        *map(column, combined_df.drop("_stored").columns), "_stored"
    )
    merged_df = get_latest_encounters(combined_df, F.max("_stored").alias("_known"))
    action = (
        F.when(F.col("_stored"), "kept")
        .when(F.col("_known"), "updated")
        .otherwise("inserted")
    )
    return merged_df.withColumn("merge_action", action).drop("_stored", "_known")


def run_encounter_merge(
    lake: Lake, incoming_df: DataFrame, base_date: dt.date, processing_date: dt.date
) -> int:
    """Upsert new rows into a snapshot's encounters and write the result under a new date.

    The base snapshot is not modified, so an interrupted merge is safe to rerun. Only encounters
    are written; use `refresh_from_bronze` to update Gold incrementally.
    """
    if processing_date == base_date:
        raise ValueError("a merge cannot replace the snapshot that it reads")
    existing_df = lake.read_silver_files("encounters", base_date)
    merged_df = merge_encounters(conform_schema("encounters", existing_df), incoming_df)
    merged_df = restore_column_names("encounters", merged_df, existing_df)
    return lake.write_snapshot({"encounters": merged_df}, processing_date)["encounters"]


def find_affected_encounters(
    encounters: DataFrame, changes: LazyTables, *, exact: bool = True
) -> KeySet | KeyBloomFilter:
    """Find encounter IDs referenced in `changes`, plus `encounters` whose patient has a new row.

    With `exact=False`, a Bloom filter avoids shuffling IDs at the cost of some false positives.
    """
    referenced_ids = [
        changes[table].select(F.col(key).alias("id"))
        for table, key in ENCOUNTER_KEY.items()
    ]
    changed_patients = (KeySet if exact else KeyBloomFilter)(
        changes["patients"].select("id")
    )
    ids = union_all(
        [*referenced_ids, changed_patients.inside(encounters, "patient").select("id")]
    )
    return KeySet(materialize(ids.distinct())) if exact else KeyBloomFilter(ids)


def filter_affected_history(
    history: LazyTables, affected_ids: KeySet | KeyBloomFilter
) -> LazyTables:
    """Filter the history so that exactly the affected encounters are rebuilt.

    If their IDs can be broadcast, other rows are dropped at the scan, before cleaning or shuffling.
    """

    def filter_table(name: str) -> DataFrame:
        if name == "encounters":
            return affected_ids.inside(history[name], "id")
        if name in ENCOUNTER_KEY:
            return affected_ids.thin_out(history[name], ENCOUNTER_KEY[name])
        return history[name]

    return LazyTables(filter_table)


def run_gold_refresh(
    lake: Lake,
    history: LazyTables,
    changes: LazyTables,
    base_version: dt.date,
    version: dt.date,
    ratios: SplitRatios = DEFAULT_RATIOS,
    recipe: Mapping[str, Any] | None = None,
) -> dict[str, int]:
    """Publish `version` from `base_version`, rebuilding only the encounters affected by `changes`.

    `changes` is the subset of `history` not yet included in the base version. The code list must
    match the one used to build that version. Rebuilt rows are flagged as `refreshed`. Returns row
    counts per split.
    """
    if version == base_version:
        raise ValueError("a refresh cannot replace the version that it reads")
    affected_ids = find_affected_encounters(
        get_latest_encounter_values(history["encounters"], "id", "patient"), changes
    )
    unaffected_df = affected_ids.outside(
        lake.read_version(base_version), "encounter_id"
    )
    reused_df = assign_split(unaffected_df, "encounter_id", ratios).select(
        *GOLD_COLUMNS
    )
    rebuilt_df = build_gold(
        DerivedSilver(filter_affected_history(history, affected_ids)), ratios
    )
    gold_df = reused_df.withColumn(REFRESHED.name, F.lit(False)).unionByName(
        rebuilt_df.withColumn(REFRESHED.name, F.lit(True))
    )
    counts = lake.write_version(gold_df, version, recipe=recipe)
    log.info("Gold version %s refreshed from %s: %s", version, base_version, counts)
    return counts


def refresh_from_bronze(
    lake: Lake,
    base_version: dt.date,
    version: dt.date,
    ratios: SplitRatios = DEFAULT_RATIOS,
) -> dict[str, int]:
    """Publish the equivalent of a full rebuild from Bronze, reusing `base_version` if possible.

    Changes are detected from the Bronze writes and code list recorded with each version, not its
    date. If Bronze has only had appends, the batches with new writes determine what is rebuilt. A
    replaced batch, a changed code list or missing input metadata triggers a full rebuild.
    """
    history = open_lake_tables(lake)
    base_recipe = lake.version_recipe(base_version)
    recipe = {"inputs": describe_inputs(history)}
    appended_batches = find_appended_batches(
        base_recipe.get("inputs"), recipe["inputs"]
    )
    if appended_batches is None or base_recipe.get("one_per_encounter"):
        log.warning(
            "Gold version %s cannot be carried over; rebuilding all of it", base_version
        )
        return lake.write_version(
            build_gold(DerivedSilver(history), ratios), version, recipe=recipe
        )
    changes = LazyTables(
        lambda name: history[name].where(
            F.col("ingestion_date").isin(appended_batches[name])
        )
    )
    return run_gold_refresh(
        lake, history, changes, base_version, version, ratios, recipe
    )


def silver_encounter_upsert(
    spark: SparkSession,
    data_dir: str,
    merge_from: dt.date = MERGE_FROM_DATE,
    processing_date: dt.date = RUN_DATE,
) -> DataFrame:
    """Return the stored Silver encounters after upserting batches dated `merge_from` or later."""
    lake = Lake.temporary(spark)
    history = open_tables(spark, data_dir)["encounters"]
    is_new = F.col("ingestion_date") >= merge_from
    lake.write_snapshot(
        {"encounters": get_latest_encounters(history.where(~is_new))}, merge_from
    )
    run_encounter_merge(lake, history.where(is_new), merge_from, processing_date)
    merged_df = lake.read_silver_table("encounters", processing_date)
    return merged_df.select(*map(column, history.columns), "merge_action")


def gold_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    base_version: dt.date = EARLIER_RUN_DATE,
    version: dt.date = RUN_DATE,
) -> DataFrame:
    """Build the next Gold version from a base version and the rows written since."""
    lake = Lake.temporary(spark)
    history = open_tables(spark, data_dir)
    lake.write_version(
        build_gold(DerivedSilver(history.written_before(base_version))), base_version
    )
    run_gold_refresh(
        lake, history, history.written_since(base_version), base_version, version
    )
    return lake.read_version(version, REFRESHED)
