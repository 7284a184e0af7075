"""Tests for URL rules, and for trust and distrust propagation against a matrix reference.

All hosts are fictitious.
"""

import random

import numpy as np
import pytest

from chartmill.llm.url_filter import (
    ALLOW,
    BLOCK,
    PropagationConfig,
    UrlRule,
    apply_rules,
    extract_host_links,
    classify_urls,
    rank_hosts,
)
from tests.comparison import assert_same_rows
from tests.llm.texts import collect_by_id, make_text_df, with_conflicting_columns

RULES = [
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(ALLOW, "example.org", "/es/"),
]
THREE_STEP_PROPAGATION = PropagationConfig(steps=3)


def make_pages_df(spark, rows):
    return make_text_df(spark, rows, "page_id", "url", "html")


def make_links_html(*hosts):
    return "".join(
        f'<a class="x" href="https://{host}/page">link</a>' for host in hosts
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "http://WWW.Example.org/es/1?q=/x#y": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", ALLOW),
        "http://example.org?to=http://b.org/": ("example.org", "", None, None),
        "http://É.org:80/a\nb": ("É.org:80", "/a\nb", None, None),
        "example.org/es/": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages_df = make_pages_df(spark, [(i, url, None) for i, url in enumerate(cases)])
    assert_same_rows(
        apply_rules(pages_df, RULES),
        [(i, *row) for i, row in enumerate(cases.values())],
    )


def test_extracts_only_cross_host_links(spark):
    html = "<A HREF='//B.test'><a href=http://c.test?x><a href=\"/local\">"
    html += "<img src='http://d.test/'>"
    rows = [
        (1, "http://a.test/", html + make_links_html("a.test", "c.test")),
        (2, None, html),
    ]
    assert_same_rows(
        extract_host_links(make_pages_df(spark, rows)),
        [("a.test", "b.test"), ("a.test", "c.test")],
    )


def test_scores_match_power_iteration_on_skewed_graph(spark, as_if_huge):
    rng = random.Random(1)
    config = PropagationConfig(steps=7)
    links = [(rng.randrange(40), rng.randrange(40)) for _ in range(60)]
    links += [(i, 0) for i in range(20)] + [(0, i) for i in range(15, 40)]
    adjacency = np.zeros((40, 40))
    adjacency[tuple(zip(*links))] = 1

    def run_power_iteration(matrix, seed_hosts):
        scores = restart = np.isin(np.arange(40), seed_hosts) * (1 - config.damping)
        for _ in range(config.steps):
            scores = (
                restart + config.damping * (scores / matrix.sum(1).clip(1)) @ matrix
            )
        return scores

    seeds_df = spark.createDataFrame(
        [(1, ALLOW), (2, ALLOW), (2, BLOCK), (30, BLOCK)], ["host", "seed"]
    )
    scores_by_host = collect_by_id(
        rank_hosts(spark.createDataFrame(links, ["source", "target"]), seeds_df, config)
    )
    for host, expected in enumerate(
        zip(
            run_power_iteration(adjacency, [1]),
            run_power_iteration(adjacency.T, [2, 30]),
        )
    ):
        assert tuple(scores_by_host.get(host, (host, 0, 0))[1:3]) == pytest.approx(
            expected, abs=1e-8
        )


def test_classifies_edge_case_rows(spark):
    cases = [
        (1, "http://news.org/", make_links_html("shop.test", "big-casino.test"), ALLOW),
        (
            2,
            "http://shop.test/",
            "x" * 1_000_000 + make_links_html("big-casino.test"),
            ALLOW,
        ),
        (3, "http://big-casino.test/", None, BLOCK),
        (4, "http://farm.test/", make_links_html("big-casino.test"), BLOCK),
        (4, "http://farm.test/", make_links_html("big-casino.test"), BLOCK),
        (None, "http://feeder.test/", make_links_html("farm.test"), BLOCK),
        (6, "http://roads.test/", "", ALLOW),
        (7, "http://casino.org/", "", ALLOW),
        (8, None, make_links_html("farm.test"), ALLOW),
    ]
    pages_df = with_conflicting_columns(
        make_pages_df(spark, cases), "host path rule verdict source target"
    )
    verdicts_df = classify_urls(pages_df, RULES, flow=THREE_STEP_PROPAGATION).select(
        "page_id", "verdict"
    )
    assert_same_rows(verdicts_df, [(case[0], case[-1]) for case in cases])


def test_handles_empty_input(spark):
    assert (
        classify_urls(make_pages_df(spark, []), flow=THREE_STEP_PROPAGATION).collect()
        == []
    )
