"""Change tracking for encounter versions, Silver snapshots and Gold versions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartmill.functions.rows import column, hash_columns, get_matching_names
from chartmill.functions.splits import DEFAULT_RATIOS, SplitRatios
from chartmill.operators.skew import find_hot_keys
from chartmill.operators.tables import assign_split, collect_sorted_set, union_all
from chartmill.plans.dates import EARLIER_RUN_DATE, RUN_DATE
from chartmill.plans.gold import (
    VISIT_DETAIL_COLUMNS,
    build_gold,
    build_gold_records,
    with_diagnoses,
    with_patient_age,
    with_procedures,
)
from chartmill.plans.silver import (
    DerivedSilver,
    Silver,
    filter_complete_encounters,
    get_latest_encounters,
    open_silver,
)
from chartmill.session import run_in_parallel, materialize
from chartmill.sources.lake import Lake
from chartmill.sources.schemas import GOLD_COLUMNS, without_lineage
from chartmill.sources.tables import LazyTables, open_tables

TRAIN_VAL_ONLY_RATIOS = SplitRatios(train=0.80, val=0.20)


def _get_value_columns(encounters: DataFrame) -> list[str]:
    return without_lineage(encounters.drop("id").columns)


def _group_consecutive_exports(exports: DataFrame, *key_cols: str) -> DataFrame:
    """Group each key's consecutive exports with equal `values`, numbered by `version_no`."""
    window = Window.partitionBy(*key_cols).orderBy("ingested_at")
    is_change = ~F.col("values").eqNullSafe(F.lag("values").over(window))
    return (
        exports.withColumn("version_no", F.count_if(is_change).over(window).cast("int"))
        .groupBy(*key_cols, "version_no", "values")
        .agg(
            F.min("ingested_at").alias("valid_from"), F.count("*").alias("export_count")
        )
    )


def _build_versions(exports: DataFrame) -> DataFrame:
    valid_to = F.lead("valid_from").over(Window.partitionBy("id").orderBy("version_no"))
    return _group_consecutive_exports(exports, "id").withColumn("valid_to", valid_to)


def _build_versions_by_hour(exports: DataFrame) -> DataFrame:
    """Build versions per hour, then merge them across hour boundaries.

    Equivalent to `_build_versions`, for hot keys that are too large for a single task.
    """
    hour = F.floor(F.unix_seconds("ingested_at") / 3600)
    runs = materialize(
        _group_consecutive_exports(exports.withColumn("hour", hour), "id", "hour")
    )
    hourly = runs.groupBy("id", "hour").agg(
        F.min_by("values", "version_no").alias("first"),
        F.max_by("values", "version_no").alias("last"),
        F.count("*").alias("runs"),
    )
    window = Window.partitionBy("id").orderBy("hour")
    is_continuation = F.col("first").eqNullSafe(F.lag("last").over(window)).cast("int")
    offset = F.sum(F.col("runs") - is_continuation).over(window) - F.col("runs")
    versions = (
        runs.join(
            hourly.select("id", "hour", offset.cast("int").alias("offset")),
            ["id", "hour"],
        )
        .groupBy(
            "id", (F.col("version_no") + F.col("offset")).alias("version_no"), "values"
        )
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.sum("export_count").alias("export_count"),
        )
    )
    end_times = versions.select("id", F.col("version_no") - 1, "valid_from")
    return versions.join(
        end_times.toDF("id", "version_no", "valid_to"), ["id", "version_no"], "left"
    )


def build_version_history(encounters: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per encounter version and its validity period.

    Consecutive identical exports form one version. Rows with the same id and ingestion timestamp
    are deduplicated to the one that Silver would keep.
    """
    complete = filter_complete_encounters(encounters)
    values = F.struct(*map(column, _get_value_columns(encounters)))
    exports = complete.groupBy("id", "ingested_at").agg(F.max(values).alias("values"))
    hot_keys = find_hot_keys(complete, "id")
    versions = _build_versions(exports.where(~hot_keys.include("id")))
    if hot_keys:
        versions = versions.unionByName(
            _build_versions_by_hour(exports.where(hot_keys.include("id")))
        )
    return versions.select(
        "id", "values.*", "version_no", "valid_from", "valid_to", "export_count"
    )


def diff_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the encounters in `after` that were added, changed or re-exported since `before`."""
    before = union_all([after.limit(0), before])
    joined = after.select("id", F.struct("*").alias("new")).join(
        before.select("id", F.struct(*map(column, after.columns)).alias("old")),
        "id",
        "left",
    )
    new, old = F.col("new"), F.col("old")
    changed_columns = get_matching_names(
        {
            c: old.isNotNull() & ~new[c].eqNullSafe(old[c])
            for c in _get_value_columns(after)
        }
    )
    change_type = (
        F.when(old.isNull(), "added")
        .when(F.size("changed_columns") > 0, "changed")
        .otherwise("reexported")
    )
    return (
        joined.where(~new.eqNullSafe(old))
        .withColumn("changed_columns", changed_columns)
        .select("id", change_type.alias("change_type"), "changed_columns")
    )


def _aggregate_note_digests(notes: DataFrame, text_col: str) -> DataFrame:
    """Return each encounter's note count and a 128-bit digest of its distinct note texts."""
    note_counts = notes.groupBy(
        "encounter_id", hash_columns([text_col]).alias("note")
    ).count()
    digest = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(h), "note")).alias(h) for h in ("high", "low"))
    )
    return note_counts.groupBy("encounter_id").agg(
        F.sum("count").alias("notes"), digest.alias("note_set")
    )


def _aggregate_encounters(records: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each encounter's set of ages and the Gold columns shared by all of its records."""
    excluded_cols = ("encounter_id", "patient_age", "clinical_note")
    shared_cols = (
        name
        for name in GOLD_COLUMNS
        if name in records.columns and name not in excluded_cols
    )
    return records.groupBy("encounter_id").agg(
        *(F.first(name).alias(name) for name in shared_cols),
        # Wrap the age in a struct so that nulls are preserved in the set.
        collect_sorted_set(F.struct("patient_age")).alias("age_set"),
        *extra_aggs,
    )


def summarize_stored_gold(gold: DataFrame) -> DataFrame:
    """Summarize Gold for `diff_versions` as one row per encounter, without note text.

    An encounter's rows are the cross product of its ages and notes, so they match across two
    versions if and only if both sets and the shared columns match.
    """
    note_digests = _aggregate_note_digests(gold, "clinical_note").withColumnRenamed(
        "notes", "rows"
    )
    return _aggregate_encounters(gold).join(note_digests, "encounter_id")


def outline_gold(silver: Silver) -> DataFrame:
    """Compute the `summarize_stored_gold` result from `silver` without building the Gold rows."""
    age_records = build_gold_records(
        silver, with_patient_age, details=VISIT_DETAIL_COLUMNS
    )
    encounters = (
        _aggregate_encounters(age_records, F.sum("copies").alias("copies"))
        .join(_aggregate_note_digests(silver.notes, "note_text"), "encounter_id")
        .withColumn("rows", F.col("copies") * F.col("notes"))
        .drop("copies", "notes")
    )
    return with_procedures(with_diagnoses(encounters, silver), silver)


def _count_added_labels(labels_col: str) -> Column:
    old, new = (
        F.coalesce(F.col(side)[labels_col], F.array()) for side in ("old", "new")
    )
    return F.size(F.array_except(new, old))


def diff_versions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two Gold summaries, reporting splits, row counts and added labels per encounter."""
    content = F.struct(*after.drop("encounter_id", "rows").columns)
    old = before.select(
        "encounter_id", F.col("rows").alias("rows_before"), content.alias("old")
    )
    new = after.select(
        "encounter_id", F.col("rows").alias("rows_after"), content.alias("new")
    )
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.col("old") == F.col("new"), "same")
        .otherwise("changed")
    )
    return old.join(new, "encounter_id", "full").select(
        "encounter_id",
        F.col("old.split").alias("split_before"),
        F.col("new.split").alias("split_after"),
        *(F.zeroifnull(name).alias(name) for name in ("rows_before", "rows_after")),
        change_type.alias("change_type"),
        _count_added_labels("icd10_labels").alias("new_icd10"),
        _count_added_labels("cpt_labels").alias("new_cpt"),
    )


def republish_version(
    lake: Lake,
    source_version: dt.date,
    target_version: dt.date,
    ratios: SplitRatios = DEFAULT_RATIOS,
) -> dict[str, int]:
    """Copy a stored version to another version, re-split by `ratios`, without rerunning joins."""
    if target_version == source_version:
        raise ValueError("a version cannot be replaced while it is being read")
    records = assign_split(lake.read_version(source_version), "encounter_id", ratios)
    return lake.write_version(records.select(*GOLD_COLUMNS), target_version)


def compute_version_sizes(lake: Lake) -> DataFrame:
    """Count rows and encounters per stored version and split."""
    return (
        lake.read_versions()
        .groupBy("version", "split")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("encounter_id").alias("encounter_count"),
        )
    )


def encounter_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each encounter with its validity period."""
    return build_version_history(open_tables(spark, data_dir)["encounters"])


def write_snapshot_pair(
    history: LazyTables, lake: Lake, earlier_date: dt.date, later_date: dt.date
) -> None:
    """Snapshot the encounters as of `earlier_date`, and their current state under `later_date`."""
    inputs = {earlier_date: history.written_before(earlier_date), later_date: history}
    snapshots = {
        day: get_latest_encounters(tables["encounters"])
        for day, tables in inputs.items()
    }
    run_in_parallel(
        lake.spark,
        lambda d: lake.write_snapshot({"encounters": snapshots[d]}, d),
        inputs,
    )


def silver_snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    earlier_date: dt.date = EARLIER_RUN_DATE,
    later_date: dt.date = RUN_DATE,
) -> DataFrame:
    """Return the encounters added, changed or re-exported unchanged since an earlier snapshot."""
    lake = Lake.temporary(spark)
    write_snapshot_pair(open_tables(spark, data_dir), lake, earlier_date, later_date)
    return diff_snapshots(
        *(
            lake.read_silver_table("encounters", day)
            for day in (earlier_date, later_date)
        )
    )


def gold_version_diff(
    spark: SparkSession, data_dir: str, earlier_date: dt.date = EARLIER_RUN_DATE
) -> DataFrame:
    """Report per-encounter changes since an earlier Gold version. Splits must remain stable."""
    history = open_tables(spark, data_dir)
    inputs = (
        DerivedSilver(history.written_before(earlier_date)),
        DerivedSilver(history),
    )
    return diff_versions(*run_in_parallel(spark, outline_gold, inputs).values())


def gold_version_rewrite(
    spark: SparkSession,
    data_dir: str,
    version: dt.date = RUN_DATE,
    ratios: SplitRatios = TRAIN_VAL_ONLY_RATIOS,
) -> DataFrame:
    """Publish two Gold versions, overwrite the second using `ratios`, and return their sizes."""
    lake = Lake.temporary(spark)
    next_version = version + dt.timedelta(days=1)
    lake.write_version(build_gold(open_silver(spark, data_dir)), version)
    republish_version(lake, version, next_version)
    republish_version(lake, version, next_version, ratios)
    return compute_version_sizes(lake)
