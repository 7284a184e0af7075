"""Tests comparing the sketch-based approximate reports with exact results."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from chartmill.plans.sql import LAYER_CTES
from chartmill.reports import estimates
from chartmill.sources.schemas import SOURCE_COLUMNS
from chartmill.sources.tables import open_tables
from tests.comparison import assert_same_rows, run_sql


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


@pytest.mark.parametrize(
    "data_dir", ["sample_dir", "awkward_dir", "empty_dir"], indirect=True
)
def test_column_profile(spark, data_dir):
    rows = estimates.approx_column_profile(spark, data_dir).collect()
    assert len(rows) == sum(map(len, SOURCE_COLUMNS.values()))
    for table, name, *counts, approx_distinct in rows:
        ((*exact_counts, exact_distinct),) = run_sql(
            data_dir,
            f"""SELECT count(*), count(*) - count({name}), count(*) FILTER (trim({name}, ' ') = ''),
                       max(len({name})), count(DISTINCT {name}) FROM raw_{table}""",
        )
        assert counts == exact_counts
        assert is_close(approx_distinct, exact_distinct)
        assert approx_distinct == exact_distinct or exact_distinct >= 50


def test_distinct_patients(spark, data_dir):
    exact = run_sql(
        data_dir,
        f"""{LAYER_CTES} SELECT organization, period, count(*), count(DISTINCT patient) FROM (
            SELECT *, unnest([year(ingestion_date) || '-Q' || quarter(ingestion_date), 'all'])
                AS period
            FROM complete) GROUP BY ALL""",
    )
    rows = estimates.approx_distinct_patients(spark, data_dir).collect()
    approx_counts = {row[:3]: row[3] for row in rows}
    assert len(approx_counts) == len(exact)
    assert all(is_close(approx_counts[row[:3]], row[3]) for row in exact)


def test_patient_sketches_can_be_written_incrementally(spark, awkward_dir, tmp_path):
    encounters = open_tables(spark, awkward_dir)["encounters"]
    before_cutoff = F.col("ingestion_date") < "2024-07-01"
    for batch_filter in (before_cutoff, ~before_cutoff, ~before_cutoff):
        estimates.write_patient_sketches(encounters.where(batch_filter), str(tmp_path))
    expected_df = estimates.approx_distinct_patients(spark, awkward_dir)
    assert_same_rows(
        estimates.estimate_patients_per_period(spark, str(tmp_path)), expected_df
    )


def test_note_length_quantiles(spark, data_dir):
    statement = (
        "SELECT split, visit_type, list(len(clinical_note)) FROM gold GROUP BY ALL"
    )
    exact = run_sql(data_dir, LAYER_CTES + statement)
    groups = {
        (split, visit_type): sorted(lengths) for split, visit_type, lengths in exact
    }
    rows = estimates.approx_note_length_quantiles(spark, data_dir).collect()
    assert len(rows) == len(groups)
    for split, visit_type, count, *quantiles, max_length in rows:
        lengths = groups[split, visit_type]
        assert (count, max_length) == (len(lengths), lengths[-1])
        for probability, length in zip((0.5, 0.9, 0.99), quantiles):
            first = bisect_left(lengths, length) + 1
            last = bisect_right(lengths, length)
            tolerance = count / 200 + 1
            assert (
                first <= last
                and first - tolerance <= probability * count <= last + tolerance
            )


def test_frequent_codes(spark, data_dir):
    statement = "SELECT canonical_code, count(*) FROM diagnoses GROUP BY 1"
    exact = dict(run_sql(data_dir, LAYER_CTES + statement))
    total = sum(exact.values())
    rows = estimates.approx_frequent_codes(spark, data_dir).collect()
    assert {code for code, count in exact.items() if count >= 0.005 * total} <= {
        r[0] for r in rows
    }
    for code, estimate, total_rows in rows:
        assert total_rows == total
        assert exact[code] >= 0.004 * total
        assert abs(estimate - exact[code]) <= math.ceil(0.001 * total)
