"""Tests for model inputs against SQL and model quality on held-out rows. Notes are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from chartmill.models.decision_list import DEFAULT_RULE_TERM, RULES_SCHEMA, DecisionList
from chartmill.plans.sql import GOLD_ONE_PER_ENCOUNTER_SQL
from chartmill.settings import BROADCAST_BYTES
from tests.comparison import assert_same_rows, run_sql, count_shuffled_rows
from tests.sessions import LARGE_TABLE_CONF, session_settings


def gold_rows(data_dir, columns):
    statement = (
        f"SELECT encounter_id, split, {columns} FROM ({GOLD_ONE_PER_ENCOUNTER_SQL})"
    )
    return run_sql(data_dir, statement)


def get_test_labels(data_dir, labels_expr):
    """Return the target codes (found in at least 1% of train rows) and each test row's targets."""
    rows = gold_rows(data_dir, f"coalesce({labels_expr}, [])")
    train = [codes for _, split, codes in rows if split == "train"]
    counts = Counter(code for codes in train for code in codes)
    targets = {code for code, count in counts.items() if 100 * count >= len(train)}
    test = {
        key: sorted(targets & set(codes))
        for key, split, codes in rows
        if split == "test"
    }
    return targets, test


def micro_f1(actual, predicted):
    return 2 * len(actual & predicted) / (len(actual) + len(predicted))


def test_decision_list_keeps_a_rule_for_every_predictive_term(spark):
    examples = spark.range(1, 9001).selectExpr(
        "array(id) AS terms", "array(string(id % 9)) AS labels"
    )
    predictions = DecisionList.fit(examples).predict_best(
        examples.withColumn("id", F.col("terms")[0])
    )
    assert predictions.where("predicted = labels[0]").count() == 9000


@pytest.fixture
def large_model(spark, as_if_huge):
    """Yield a model too large to broadcast, 300 rows of 21 terms and their scores for 70 labels."""
    rng = random.Random(5)
    labels = [f"L{n}" for n in range(70)]
    common_terms = range(1, 31)
    terms_by_id = {key: [*rng.sample(common_terms, 20), key] for key in range(100, 400)}
    rules = [(DEFAULT_RULE_TERM, label, 0.01) for label in labels]
    for term in (*common_terms, *terms_by_id):
        rules += [(term, label, rng.random()) for label in rng.sample(labels, 6)]
    scores = {}
    for key, terms in terms_by_id.items():
        for _, label, score in (
            rule for rule in rules if rule[0] in (DEFAULT_RULE_TERM, *terms)
        ):
            scores[key, label] = max(score, scores.get((key, label), 0))
    df = spark.createDataFrame(list(terms_by_id.items()), "id long, terms array<long>")
    with session_settings(spark, {BROADCAST_BYTES.key: "60000"}):
        yield DecisionList(spark.createDataFrame(rules, RULES_SCHEMA)), df, scores


def test_large_model_scores_exactly_and_shuffles_only_rare_terms(large_model):
    model, df, expected = large_model
    scores = model.scores(df)
    assert_same_rows(scores, [(*pair, score) for pair, score in expected.items()])
    assert count_shuffled_rows(scores) <= model.rules.count() + 5 * df.count()


def test_large_model_predicts_exactly_and_shuffles_only_rare_terms(large_model):
    model, df, scores = large_model
    expected = {key: [] for key, _ in scores}
    for key, label in sorted(
        pair for pair in scores if scores[pair] >= model.threshold
    ):
        expected[key].append(label)
    predictions = model.predict_labels(df)
    assert_same_rows(predictions, expected.items())
    assert count_shuffled_rows(predictions) <= model.rules.count() + 3 * df.count()


def test_tuning_is_exact_and_shuffles_no_terms_for_rules_near_base_rate(
    spark, monkeypatch
):
    rng = random.Random(7)
    labels = [f"L{n}" for n in range(30)]
    common_terms = range(1, 41)
    predictive_rules = [
        (100 + n, label, rng.uniform(0.1, 1)) for n, label in enumerate(labels)
    ]
    predictive_rules.append((99, "no base rate", 0.405))
    rules = [(DEFAULT_RULE_TERM, label, 0.011) for label in labels] + predictive_rules
    rules += [
        (term, label, rng.uniform(0.012, 0.019))
        for term in common_terms
        for label in labels
    ]
    rows = [
        (key, [*common_terms, term], [label] if score > 0.4 else [])
        for key, (term, label, score) in enumerate(predictive_rules * 3)
    ]
    examples = spark.createDataFrame(
        rows, "id long, terms array<long>, labels array<string>"
    )
    original_scores = DecisionList.scores
    shuffled_row_counts = []

    def scores_spy(model, df):
        shuffled_row_counts.append(
            count_shuffled_rows(result := original_scores(model, df))
        )
        return result

    monkeypatch.setattr(DecisionList, "scores", scores_spy)
    with session_settings(spark, LARGE_TABLE_CONF | {BROADCAST_BYTES.key: "15000"}):
        model = DecisionList(spark.createDataFrame(rules, RULES_SCHEMA)).tuned(examples)
    assert model.threshold == 0.4
    assert_same_rows(model.rules, rules)
    assert shuffled_row_counts == [len(rows)]


def test_scoring_shuffles_no_terms_despite_many_codes_per_term_and_unknown_terms(spark):
    rng = random.Random(3)
    codes = [f"C{n}" for n in range(14)]
    vocabulary = range(1, 31)
    rules = {
        (term, code): rng.random()
        for term in (DEFAULT_RULE_TERM, *vocabulary)
        for code in codes
    }
    terms_by_id = {
        key: [*rng.sample(vocabulary, 10), key, -key] for key in range(100, 400)
    }
    expected = [
        (
            key,
            code,
            max(rules.get((term, code), 0) for term in (DEFAULT_RULE_TERM, *terms)),
        )
        for key, terms in terms_by_id.items()
        for code in codes
    ]
    df = spark.createDataFrame(list(terms_by_id.items()), "id long, terms array<long>")
    rules_df = spark.createDataFrame(
        [(*rule, score) for rule, score in rules.items()], RULES_SCHEMA
    )
    with session_settings(spark, LARGE_TABLE_CONF | {BROADCAST_BYTES.key: "30000"}):
        scores = DecisionList(rules_df).scores(df)
        assert_same_rows(scores, expected)
        assert count_shuffled_rows(scores) == len(terms_by_id)
