"""Streaming job tests: restarts, replayed micro-batches and late data. All data is synthetic."""

import datetime as dt
import os
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from chartmill.operators.code_list import CodeList
from chartmill.plans.bronze import run_bronze
from chartmill.settings import BROADCAST_BYTES
from chartmill.sources.files import HadoopFileSystem
from chartmill.sources.schemas import EXPORTS
from chartmill.sources.tables import LazyTables
from chartmill.streaming import portions
from chartmill.streaming.bronze import ingest_new_files
from chartmill.streaming.gold import start_gold_upsert_stream
from chartmill.streaming.history import BucketedHistoryTable
from chartmill.streaming.runner import (
    STREAM_DEFAULTS,
    StreamRunConfig,
    read_history_stream,
)
from chartmill.streaming.silver import (
    upsert_latest_encounters,
    route_conditions,
    summarize_routing,
    write_distinct_notes,
)
from chartmill.streaming.upserts import UpsertTable
from chartmill.streaming.visits import WEEKLY_KEY, count_weekly_visits, match_notes
from tests.comparison import assert_same_rows, count_shuffled_rows
from tests.exports import DAY_1, FIRST_EXPORT, SECOND_EXPORT, write_export_to_lake
from tests.records import SECOND_BATCH, to_arrow_table, batch, write_file
from tests.sessions import session_settings


class StreamingTestDirs:
    """Input directories for test micro-batches, plus output, checkpoint and history paths."""

    def __init__(self, spark, root):
        self.root = root
        self.output = str(root / "output")
        self.run = StreamRunConfig(str(root / "checkpoint"))
        for export in EXPORTS:
            (root / export).mkdir()
        self.streams = LazyTables(
            lambda name: read_history_stream(spark, str(root / name), name, 1)
        )
        self.history = str(root / "history")

    def match_notes(self):
        match_notes(
            self.streams, self.history, self.output, self.run
        ).awaitTermination()

    def add(self, **exports):
        for export, rows in exports.items():
            pq.write_table(
                to_arrow_table(export, rows),
                self.root / export / f"{uuid.uuid4()}.parquet",
            )


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamingTestDirs(spark, tmp_path)


@pytest.fixture
def codes(spark):
    return CodeList(spark.createDataFrame([("I10",)], "code string"))


def make_visit(key, **values):
    return {"id": key, "patient": "P1", "start_time": "2024-03-05"} | values


def note(key, text, **values):
    return {"encounter_id": key, "note_text": text} | values


def run_with_crash_before_commit(monkeypatch, start_query):
    """Run a query that crashes after writing a micro-batch but before the checkpoint commit."""
    original_upsert = UpsertTable.upsert

    def upsert_and_crash(table, df, batch_id):
        original_upsert(table, df, batch_id)
        raise OSError("a crash made up for the test")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "upsert", upsert_and_crash)
        start_query().awaitTermination()


def test_files_are_ingested_once_regardless_of_modification_time(lake):
    write_export_to_lake(lake, FIRST_EXPORT, "first.csv")
    ingest_new_files(lake, lake, "encounters")
    write_export_to_lake(lake, SECOND_EXPORT, "second.csv")
    os.utime(Path(lake.drop_folder("encounters"), "second.csv"), (1e9, 1e9))
    assert [ingest_new_files(lake, lake, "encounters") for _ in range(2)] == [2, 0]
    assert_same_rows(
        lake.read_history("encounters").groupBy("run_no").count(), [(1, 8), (2, 2)]
    )


def test_ingestion_handles_added_and_reordered_columns(lake):
    csv_texts = [
        "Id,START,PATIENT\nE1,1,P1",
        "Id,START,PATIENT,WARD\nE2,2,P2,w",
        "id,PATIENT,START\nE3,P3,3",
    ]
    for i, text in enumerate(csv_texts):
        write_file(lake.drop_folder("encounters"), f"{i}.csv", text)
        assert ingest_new_files(lake, lake, "encounters", DAY_1) == 1
    ingested_df = lake.read_history("encounters").select(
        "id", "start_time", "patient", "ward"
    )
    assert_same_rows(
        ingested_df,
        [("E1", "1", "P1", None), ("E2", "2", "P2", "w"), ("E3", "3", "P3", None)],
    )


@pytest.mark.parametrize("step", ["claim", "move", "remove_if_own"])
def test_ingestion_is_exactly_once_after_crash_at_any_step(lake, monkeypatch, step):
    original_method = getattr(HadoopFileSystem, step)

    def call_and_crash(*args):
        original_method(*args)
        raise OSError("a crash made up for the test")

    for i in range(6):
        write_file(lake.drop_folder("patients"), f"{i}.csv", f"Id\nP{i}")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(HadoopFileSystem, step, call_and_crash)
        ingest_new_files(lake, lake, "patients", DAY_1)
    write_file(lake.drop_folder("patients"), "6.csv", "Id\nP6")
    ingest_new_files(lake, lake, "patients")
    assert_same_rows(
        lake.read_history("patients").select("id"), [(f"P{n}",) for n in range(7)]
    )


def test_mixing_batch_and_incremental_ingestion_is_rejected(lake):
    write_export_to_lake(lake, FIRST_EXPORT)
    ingest_new_files(lake, lake, "notes")
    run_bronze(lake, lake, DAY_1, tables=["patients"])
    with pytest.raises(ValueError):
        run_bronze(lake, lake, DAY_1, tables=["notes"])
    with pytest.raises(ValueError):
        ingest_new_files(lake, lake, "patients")


def test_encounter_upsert_handles_out_of_order_rows_and_crash(
    spark, inbox, monkeypatch
):
    def start_query():
        return upsert_latest_encounters(
            inbox.streams["encounters"], inbox.output, inbox.run
        )

    inbox.add(
        encounters=[
            make_visit("E1", provider="new", **SECOND_BATCH),
            make_visit("E2", provider="a"),
        ]
    )
    start_query().awaitTermination()
    inbox.add(
        encounters=[
            make_visit("E1", provider="old"),
            make_visit("E2", provider="b"),
            make_visit(None),
        ]
    )
    run_with_crash_before_commit(monkeypatch, start_query)
    start_query().awaitTermination()
    encounters_df = UpsertTable(spark, inbox.output, ["id"]).read()
    expected = [("E1", "new", 2), ("E2", "b", 2)]
    assert_same_rows(encounters_df.select("id", "provider", "rows_seen"), expected)
    assert all(spark.conf.get(key, None) is None for key in STREAM_DEFAULTS)


@pytest.mark.parametrize("session", ["spark", "as_if_huge"])
def test_each_condition_is_routed_to_exactly_one_table(spark, inbox, request, session):
    _, codes = map(request.getfixturevalue, (session, "codes"))
    output_dirs = (f"{inbox.output}/valid", f"{inbox.output}/rejected")
    for batch_codes in (["i1.0", "i1.0", None], ["I10", "z.1", "Z1", "."]):
        inbox.add(conditions=[{"code": code} for code in batch_codes])
        for query in route_conditions(
            inbox.streams["conditions"], codes, *output_dirs, inbox.run
        ):
            query.awaitTermination()
    assert_same_rows(
        summarize_routing(*map(spark.read.parquet, output_dirs)), [(DAY_1, 3, 4, 1, 2)]
    )


def test_notes_are_deduplicated_regardless_of_arrival_delay(spark, inbox):
    invalid_notes = [note(None, "x"), note("E1", "[auto-generated]")]
    for micro_batch in (
        [note("E1", "Cough"), note("E1", "cough "), *invalid_notes],
        [
            note("E1", "COUGH", **batch("2034-01-01")),
            note("E1", "Amended"),
            note("E2", "Cough"),
        ],
    ):
        inbox.add(notes=micro_batch)
        write_distinct_notes(
            inbox.streams["notes"], inbox.output, inbox.run
        ).awaitTermination()
    expected = [("E1", "cough"), ("E1", "amended"), ("E2", "cough")]
    assert_same_rows(spark.read.parquet(inbox.output), expected)


def test_weekly_counts_include_late_exports_and_null_classes(spark, inbox):
    inbox.add(
        encounters=[
            make_visit("E1"),
            make_visit("E1"),
            make_visit("E3", start_time="2024-03-11"),
        ]
    )
    late_visits = [
        make_visit("E1"),
        make_visit("E2", start_time="2024-03-10"),
        make_visit("E4", start_time="?"),
    ]
    inbox.add(encounters=late_visits)
    count_weekly_visits(
        inbox.streams["encounters"], inbox.output, inbox.run
    ).awaitTermination()
    expected = [(dt.date(2024, 3, 4), None, 4, 2), (dt.date(2024, 3, 11), None, 1, 1)]
    assert_same_rows(UpsertTable(spark, inbox.output, WEEKLY_KEY).read(), expected)


def test_notes_match_within_exactly_720_hours_across_daylight_saving(
    spark, inbox, as_if_huge
):
    window_start = batch("2024-09-01")
    window_end = batch("2024-10-01")
    after_window = batch("2024-10-01", "2024-10-01T00:00:00.000001")
    for micro_batch in (
        {
            "encounters": [make_visit("E1", **window_start)] * 13,
            "notes": [note("E2", "early", **window_start)] * 14,
        },
        {
            "encounters": [
                make_visit("E2", **window_end),
                make_visit("E2", **after_window),
            ],
            "notes": [
                note("E1", "late", **window_end),
                note("E1", "too late", **after_window),
            ],
        },
    ):
        inbox.add(**micro_batch)
        inbox.match_notes()
    matched_df = spark.read.parquet(inbox.output).select(
        "encounter_id", "clinical_note"
    )
    assert_same_rows(matched_df, [("E1", "late")] * 13 + [("E2", "early")] * 14)


@pytest.fixture
def folders_read(monkeypatch):
    """Record the `export=.../bucket=...` history partitions read by lookups."""
    original_read = BucketedHistoryTable.read
    partitions_read = set()

    def read_and_record(history, export, buckets):
        df = original_read(history, export, buckets)
        partitions_read.update(
            "/".join(Path(file).parts[-3:-1]) for file in df.inputFiles()
        )
        return df

    monkeypatch.setattr(BucketedHistoryTable, "read", read_and_record)
    return partitions_read


def test_match_notes_keeps_early_and_late_rows_and_prunes_partitions(
    spark, inbox, folders_read
):
    epoch_batch = batch("1970-01-01")
    july_batch = batch("2024-07-01")
    for micro_batch in (
        {
            "encounters": [make_visit("E1", **epoch_batch)],
            "notes": [note("E1", "first", **epoch_batch)],
        },
        {
            "encounters": [
                make_visit("E1", **july_batch),
                make_visit("E1", **batch("2030-01-01")),
            ]
        },
        {"notes": [note("E1", "late", **batch("2024-06-28"))]},
    ):
        folders_read.clear()
        inbox.add(**micro_batch)
        inbox.match_notes()
    assert_same_rows(
        spark.read.parquet(inbox.output).select("clinical_note"),
        [("first",), ("late",)],
    )
    assert len(folders_read) == 2


def test_key_that_becomes_hot_is_distributed_across_tasks(
    spark, inbox, as_if_huge, small_partitions
):
    inbox.add(encounters=[make_visit("E1")])
    inbox.match_notes()
    inbox.add(notes=[note("E1", str(i)) for i in range(400)])
    inbox.match_notes()
    counts_per_task = (
        spark.read.parquet(inbox.output)
        .groupBy("_metadata.file_path")
        .count()
        .collect()
    )
    assert sum(count for _, count in counts_per_task) == 400
    assert max(count for _, count in counts_per_task) < 150


def test_single_encounter_micro_batch_reads_only_its_buckets(
    spark, inbox, codes, folders_read
):
    keys = [f"E{i}" for i in range(60)]
    initial_exports = {
        "encounters": [make_visit(key, patient=key) for key in keys],
        "patients": [{"id": key, "birthdate": "2000"} for key in keys],
        "notes": [note(key, "x") for key in keys],
    }
    for micro_batch in (initial_exports, {"notes": [note("E7", "y")]}):
        folders_read.clear()
        inbox.add(**micro_batch)
        query = start_gold_upsert_stream(
            inbox.streams, codes, inbox.history, inbox.output, inbox.run
        )
        query.awaitTermination()
    assert len(folders_read) == len(initial_exports)
    gold_df = UpsertTable(spark, inbox.output, ["encounter_id"]).read()
    assert_same_rows(
        gold_df.select("encounter_id", "patient_age"), [(k, 24) for k in [*keys, "E7"]]
    )


def test_gold_stream_upserts_late_rows_and_recovers_from_crash(
    spark, inbox, codes, monkeypatch
):
    def start_query():
        silver_dir = f"{inbox.root}/silver"
        return start_gold_upsert_stream(
            inbox.streams, codes, silver_dir, inbox.output, inbox.run
        )

    def run_and_read_gold():
        start_query().awaitTermination()
        gold_df = UpsertTable(spark, inbox.output, ["encounter_id"]).read()
        return gold_df.select(
            "encounter_id", "patient_id", "patient_age", "icd10_labels"
        )

    inbox.add(notes=[note(key, "x") for key in ("E1", "E2", "E3")])
    inbox.add(encounters=[make_visit("E1"), make_visit("E2")])
    assert_same_rows(
        run_and_read_gold(), [("E1", "P1", None, None), ("E2", "P1", None, None)]
    )
    inbox.add(
        encounters=[
            make_visit("E2", patient="P2", **SECOND_BATCH),
            make_visit("E3", patient="P3"),
        ],
        conditions=[
            {"encounter": "E3", "code": "i10"},
            {"encounter": "E3", "code": "bad"},
        ],
        patients=[{"id": "P1", "birthdate": "2000"}] * 2,
    )
    run_with_crash_before_commit(monkeypatch, start_query)
    expected = [("E1", "P1", 24, None)] * 2
    expected += [("E2", "P2", None, None), ("E3", "P3", None, ["i10"])]
    assert_same_rows(run_and_read_gold(), expected)


def test_micro_batch_over_broadcast_limit_does_not_shuffle_full_history(
    spark, as_if_huge, inbox, codes, monkeypatch
):
    def run_query():
        query = start_gold_upsert_stream(
            inbox.streams, codes, inbox.history, inbox.output, inbox.run
        )
        query.awaitTermination()

    original_upsert = UpsertTable.upsert
    shuffled_row_counts = []

    def measure_and_upsert(table, df, batch_id):
        shuffled_row_counts.append(count_shuffled_rows(df))
        original_upsert(table, df, batch_id)

    keys = [f"E{n}" for n in range(4000)]
    updated_keys = set(keys[:200])
    with session_settings(spark, {BROADCAST_BYTES.key: "4000"}):
        inbox.add(
            encounters=[make_visit(key, patient=f"P{key}") for key in keys],
            patients=[{"id": f"P{key}", "birthdate": "2000"} for key in keys],
            notes=[note(key, "x") for key in keys],
        )
        run_query()
        inbox.add(
            conditions=[{"encounter": key, "code": "I10"} for key in updated_keys]
        )
        monkeypatch.setattr(UpsertTable, "upsert", measure_and_upsert)
        run_query()
    gold_df = UpsertTable(spark, inbox.output, ["encounter_id"]).read()
    assert_same_rows(
        gold_df.select("encounter_id", "patient_age", "icd10_labels"),
        [(key, 24, ["I10"] if key in updated_keys else None) for key in keys],
    )
    assert 0 < sum(shuffled_row_counts) < len(keys)


def test_upsert_table_read_does_not_shuffle_latest_micro_batch(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"])
    for batch_id, keys in enumerate([["a", "b", None], ["b", None], [None] * 500]):
        df = spark.createDataFrame(
            [(key, batch_id) for key in keys], "key string, value int"
        )
        table.upsert(df, batch_id)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        current_df = table.read()
        assert_same_rows(current_df, [("a", 0), ("b", 1)] + [(None, 2)] * 500)
        assert count_shuffled_rows(current_df) < 500


def test_compaction_preserves_rows_and_later_upserts_take_precedence(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"])
    changes = {
        8: [("a", 1), ("a", 2), (None, 3), ("b", 4)],
        9: [("a", 5)],
        10: [(None, 6)] * 2,
    }
    for batch_id, rows in changes.items():
        table.upsert(spark.createDataFrame(rows, "key string, value int"), batch_id)
        if batch_id == 9:
            table.compact()
    current_df = table.read()
    assert_same_rows(current_df, [("a", 5), ("b", 4), (None, 6), (None, 6)])
    input_dirs = {Path(file).parent.name for file in current_df.inputFiles()}
    assert (
        input_dirs
        == {"portions=8-9", "portions=10-10"}
        == {path.name for path in tmp_path.iterdir()}
    )


def test_auto_compaction_limits_directory_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(portions, "FAN_IN", 2)
    table = UpsertTable(spark, str(tmp_path), ["key"])
    for batch_id in range(14):
        table.upsert(
            spark.range(1).selectExpr(f"{batch_id % 5} AS key", f"{batch_id} AS value"),
            batch_id,
        )
        assert len(list(tmp_path.iterdir())) <= 4
    assert_same_rows(
        table.read(), [(batch_id % 5, batch_id) for batch_id in range(9, 14)]
    )


def test_compaction_keeps_unowned_directories_and_incomplete_output_is_ignored(
    spark, tmp_path
):
    table = UpsertTable(spark, str(tmp_path), ["id"])
    spark.range(2).selectExpr("id", "0L AS _portion").write.parquet(
        str(tmp_path / "portions=0-0")
    )
    table.upsert(spark.range(1, 3), 1)
    (tmp_path / "portions=0-1").mkdir()
    for _ in range(3):
        assert_same_rows(table.read(), [(0,), (1,), (2,)])
        table.compact()
    assert {path.name for path in tmp_path.iterdir()} == {
        "portions=0-0",
        "portions=0-1",
    }


def test_history_compaction_preserves_rows_and_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(portions, "FAN_IN", 2)
    df = spark.range(4).selectExpr("string(id) AS key", "'notes' AS export")
    history = BucketedHistoryTable(spark, str(tmp_path), df.schema)
    for batch_id, size in enumerate([4, 0, 4]):
        history.append(
            df.limit(size).selectExpr("*", "bigint(key) % 2 AS bucket"), batch_id
        )
    expected = [(key, batch_id) for key in "13" for batch_id in (0, 2)]
    assert_same_rows(history.read("notes", [1, 5]).select("key", "_portion"), expected)
