"""Tests comparing each exact query with its reference SQL and checking its physical plan."""

import datetime as dt
import random

import pytest

from chartmill.analytics import sql as analytics_sql
from chartmill.cli import find_queries
from chartmill.plans import sql as plans_sql
from chartmill.plans.gold import build_gold
from chartmill.plans.silver import open_silver
from chartmill.reports import sql as reports_sql
from tests.comparison import assert_matches_sql, get_physical_plan
from tests.records import write_tables
from tests.sessions import LARGE_TABLE_CONF, run_checks_concurrently, session_settings

QUERIES = find_queries()
SQL_STATEMENTS = {
    name.removesuffix("_SQL").lower(): statement
    for module in (plans_sql, reports_sql, analytics_sql)
    for name, statement in vars(module).items()
    if name.endswith("_SQL")
}


@pytest.fixture(scope="module")
def sample_outcomes(request, spark, sample_dir):
    def check_query(name):
        result = QUERIES[name](spark, sample_dir)
        plan = get_physical_plan(result)
        assert not any(
            node in plan for node in ("Python", "CartesianProduct", "NestedLoop")
        )
        assert_matches_sql(result, sample_dir, SQL_STATEMENTS[name])

    return run_checks_concurrently(request, check_query)


@pytest.fixture(scope="module")
def awkward_outcomes(request, spark, awkward_dir):
    def check_query(name):
        assert_matches_sql(
            QUERIES[name](spark, awkward_dir), awkward_dir, SQL_STATEMENTS[name]
        )

    with session_settings(spark, LARGE_TABLE_CONF):
        return run_checks_concurrently(request, check_query)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_sql_on_sample_tables(sample_outcomes, name):
    sample_outcomes[name].result()


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_sql_on_edge_cases_with_skewed_keys(awkward_outcomes, name):
    awkward_outcomes[name].result()


def test_version_history_for_skewed_id_with_many_distinct_timestamps(spark, tmp_path):
    rng = random.Random(11)
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [
        {
            "id": rng.choice(["hot"] * 20 + ["cold"]),
            "patient": "P",
            "start_time": "2024",
        }
        | {"provider": rng.choice([None] * 9 + ["a", "b"])}
        | {"ingested_at": start + dt.timedelta(minutes=rng.randrange(40_000))}
        for _ in range(6000)
    ]
    data_dir = write_tables(tmp_path, encounters=rows)
    name = "encounter_version_history"
    history = QUERIES[name](spark, data_dir)
    assert "hour" in get_physical_plan(history)
    assert_matches_sql(history, data_dir, SQL_STATEMENTS[name])


def test_gold_cleans_each_note_once_and_reuses_partitioning_across_joins(
    spark, sample_dir
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(build_gold(open_silver(spark, sample_dir)))
    assert plan.count("lower(note_text") == 1
    # Encounters are shuffled by id, by patient and by id again; patients are shuffled for the
    # merge and for the join; the three large tables are shuffled once each.
    assert plan.count("Exchange hashpartitioning") == 3 + 2 + 3


def test_note_count_reports_skip_text_cleaning(spark, sample_dir):
    for name in ("split_report", "split_patient_overlap", "gold_attrition_funnel"):
        assert "lower(note_text" not in get_physical_plan(
            QUERIES[name](spark, sample_dir)
        )


def test_reports_count_gold_rows_without_materializing_join_fan_out(spark, tmp_path):
    # Synthetic data: one encounter with 30,000 notes, whose patient has 30,000 birth dates.
    indices = range(30_000)
    data_dir = write_tables(
        tmp_path,
        encounters=[{"id": "E1", "patient": "P1", "start_time": "2024"}],
        notes=[{"encounter_id": "E1", "note_text": str(n)} for n in indices],
        patients=[
            {"id": "P1", "birthdate": str(dt.date.fromordinal(700_000 + n))}
            for n in indices
        ],
    )
    count_columns = {
        "split_report": "row_count",
        "gold_cohort_cube": "row_count",
        "approx_note_length_quantiles": "row_count",
        "gold_attrition_funnel": "gold_rows",
        "gold_version_diff": "rows_after",
    }
    for name, column in count_columns.items():
        assert (
            max(row[column] for row in QUERIES[name](spark, data_dir).collect())
            == len(indices) ** 2
        )
