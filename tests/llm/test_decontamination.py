"""Tests for detecting benchmark contamination in documents. All questions are synthetic."""

import random
import re

import pytest

from chartmill.llm.decontamination import (
    benchmark_contamination,
    drop_contaminated,
    find_leaks,
    flag_contamination,
)
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.texts import (
    BLANK_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_stored_rows,
    make_text_df,
    with_conflicting_columns,
)

QUESTION_TEMPLATE = (
    "{} walks {} {} to the market and meets {}, who has already walked {} {} that morning."
    " How much farther than {} did {} walk, if {} then goes home with {}?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    *"Ann 3 miles Bob 5 miles Ann Bob Ann Bob".split()
)
RENAMED_ITEM = QUESTION_TEMPLATE.format(
    *"Émile twelve km Zoe 1,250.5 km Émile Zoe Émile Zoe".split()
)
INCONSISTENTLY_RENAMED_ITEM = QUESTION_TEMPLATE.format(
    *"Kim 3 km Lee 5 hours Max Noor Omar Pat".split()
)
SHORT_ITEM = "Which planet has the most moons?"
FIGURES = "12 15 18 21 24 27 30 33 36 39"
BENCHMARK_ITEMS = [
    (7, BENCHMARK_ITEM),
    (9, BENCHMARK_ITEM),
    (None, SHORT_ITEM),
    (3, FIGURES),
    (4, "Yes"),
    *enumerate(BLANK_TEXTS),
]


@pytest.fixture
def benchmark(spark):
    return with_conflicting_columns(
        make_text_df(spark, BENCHMARK_ITEMS, "item_id", "text"), "item key start doc_id"
    )


def test_matches_substring_search_on_sample_documents(spark, sample_dir):
    items = [
        text.upper() for (text,) in read_stored_rows(sample_dir, "benchmark", "text")
    ]
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, any(map(text.upper().__contains__, items))) for doc_id, text in rows
    ]
    actual = benchmark_contamination(spark, sample_dir).select("doc_id", "contaminated")
    assert_same_rows(actual, expected)


def test_flags_benchmark_variants_but_not_clean_texts(spark, benchmark):
    contaminated_texts = [
        BENCHMARK_ITEM,
        RENAMED_ITEM,
        BENCHMARK_ITEM.upper(),
        BENCHMARK_ITEM.lower(),
        BENCHMARK_ITEM.title(),
        BENCHMARK_ITEM.replace(" ", " |\n"),
    ]
    contaminated_texts += [
        BENCHMARK_ITEM.replace("that", "early that"),
        BENCHMARK_ITEM[:85],
        f"{RENAMED_ITEM} {BENCHMARK_ITEM}",
        SHORT_ITEM,
        FIGURES,
    ]
    clean_texts = [
        INCONSISTENTLY_RENAMED_ITEM,
        BENCHMARK_ITEM[:45],
        "1 2 3 4 5 6 7 8 9 10 11 12",
        "Yes",
        "Which planet has the most",
    ]
    rng = random.Random(2)
    texts = [
        f"{generate_text(rng, 30)} {text} {generate_text(rng, 30)}"
        for text in contaminated_texts + clean_texts
    ]
    docs = documents(spark, enumerate(texts))
    assert not re.search(
        "Python|Arrow|Pandas", get_physical_plan(find_leaks(docs, benchmark))
    )
    flags = collect_by_id(flag_contamination(docs, benchmark))
    assert sorted(doc_id for doc_id, row in flags.items() if row.contaminated) == list(
        range(len(contaminated_texts))
    )
    assert flags[0][2:] == (1, 7, len(BENCHMARK_ITEM.split()), 1.0, 0)
    assert flags[1][2:] == (1, 7, len(BENCHMARK_ITEM.split()), 1.0, 5)


def test_handles_edge_case_rows_with_hot_keys(spark, as_if_huge, benchmark):
    long_text = generate_text(random.Random(5), 100_000)
    clean_rows = [
        *enumerate(BLANK_TEXTS),
        (None, "fine"),
        (5, "fine"),
        (5, "fine"),
        (6, long_text),
    ]
    contaminated_rows = [
        (None, BENCHMARK_ITEM),
        (5, BENCHMARK_ITEM),
        (7, f"{long_text} {RENAMED_ITEM}"),
        *[(8, SHORT_ITEM)] * 40,
    ]
    docs = with_conflicting_columns(
        documents(spark, clean_rows + contaminated_rows),
        "digest row key values n_items _salt",
    )
    flags = flag_contamination(docs, benchmark).select("doc_id", "contaminated")
    assert_same_rows(
        flags,
        [(row[0], row in contaminated_rows) for row in clean_rows + contaminated_rows],
    )
    decontaminated_df = drop_contaminated(docs, benchmark)
    assert decontaminated_df.dtypes == docs.dtypes
    assert_same_rows(decontaminated_df.select("doc_id", "text"), clean_rows)


def test_empty_tables(spark, benchmark):
    assert flag_contamination(documents(spark, []), benchmark).collect() == []
    flags = flag_contamination(
        documents(spark, [(1, BENCHMARK_ITEM)]), benchmark.limit(0)
    )
    assert flags.collect() == [(1, False, 0, None, None, None, None)]
