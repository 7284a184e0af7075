"""Allow or block URLs by rule, falling back to host reputation when no rule matches.

Trust propagates from trusted hosts along links, as personalised PageRank (Gyöngyi et al. 2004,
"Combating Web Spam with TrustRank"). Distrust propagates backwards from blocked hosts to the hosts
that link to them (Krishnan and Raj 2006, "Web Spam Detection with Anti-Trust Rank").
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.operators.skew import find_hot_keys, lookup_join, salted_join
from chartmill.session import materialize

ALLOW, BLOCK = "allow", "block"

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
LINKED_HOST_PATTERN = (
    r"""(?i)<a\s[^<>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#\s"'<>]+)"""
)

# Words that mark a host name as gambling, adult, drug or advertising spam.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

STEPS_PER_CHECKPOINT = 5
# Round scores before comparing them, because their last digits depend on summation order.
SCORE_DIGITS = 9


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix `path`."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class PropagationConfig:
    """Damping factor, iteration count and minimum distrust score required to block a host.

    Each seed contributes a mass of 1, so scores do not shrink as the graph grows.
    """

    damping: float = 0.85
    steps: int = 20
    min_distrust: float = 0.01


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_url_part(group: int) -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), HOST_AND_PATH_PATTERN, group)


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return each `page_id` with its `host`, `path`, longest matching `rule` and `ruling`."""
    host, path = F.col("host"), F.col("path")
    rule_matches = (
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.lit([rule.name, rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: (len(rule.name), rule), reverse=True)
    )
    match = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
    urls = pages.select(
        "page_id", _ascii_lower(_extract_url_part(1)), _extract_url_part(2)
    )
    return urls.toDF("page_id", "host", "path").withColumns(
        {"rule": match[0], "ruling": match[1]}
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct (`source`, `target`) links between hosts, excluding self-links."""
    targets = F.array_distinct(
        F.regexp_extract_all("html", F.lit(LINKED_HOST_PATTERN), 1)
    )
    links = pages.select(
        _extract_url_part(1).alias("source"), F.explode(targets).alias("target")
    )
    links = links.select(
        *(_ascii_lower(F.col(name)).alias(name) for name in links.columns)
    )
    return links.where("source != '' AND source != target").distinct()


def find_seed_hosts(
    rule_results: DataFrame, spam_words: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Return each seed `host` with its `seed` verdict.

    Hosts whose name contains a spam word are blocked. Any other host is a seed only if the rules
    give more than half of its pages the same verdict.
    """
    by_host = rule_results.where("host != ''").groupBy("host")
    ratios = (
        F.avg(F.col("ruling").eqNullSafe(v).cast("int")).alias(v)
        for v in (ALLOW, BLOCK)
    )
    words = F.lit(list(spam_words)).cast("array<string>")
    is_spam = F.arrays_overlap(F.split("host", "[^a-z]+"), words)
    seed = F.when(is_spam | (F.col(BLOCK) > 0.5), BLOCK).when(F.col(ALLOW) > 0.5, ALLOW)
    return by_host.agg(*ratios).select("host", seed.alias("seed")).dropna()


def rank_hosts(
    links: DataFrame, seeds: DataFrame, flow: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Compute `trust`, `distrust` and `standing` for every `host` reached from the seeds.

    Seeds keep their own verdict, with block taking precedence on conflict. Any other host is
    blocked if its distrust is at least `min_distrust` and exceeds its trust. Both scores propagate
    through a single join per iteration, with high-degree hosts salted to reduce skew. Mass at
    dangling nodes is not redistributed.
    """
    links = links.select("source", "target").dropna().distinct()
    forward = F.struct(
        F.lit(ALLOW).alias("seed"), F.col("source").alias("host"), "target"
    )
    backward = F.struct(
        F.lit(BLOCK).alias("seed"),
        F.col("target").alias("host"),
        F.col("source").alias("target"),
    )
    edges = materialize(links.select(F.inline(F.array(forward, backward))))
    join_keys = ["seed", "host"]
    hot_keys = find_hot_keys(edges, *join_keys)
    edges = materialize(
        salted_join(edges, edges.groupBy(join_keys).count(), join_keys, hot=hot_keys)
    )
    seeds = materialize(seeds.groupBy("host").agg(F.max("seed").alias("seed")).dropna())

    scores = restart = seeds.select(*join_keys, F.lit(1 - flow.damping).alias("score"))
    for step in range(1, flow.steps + 1):
        contributions = salted_join(edges, scores, join_keys, hot=hot_keys).select(
            "seed", "target", flow.damping * F.col("score") / F.col("count")
        )
        scores = (
            restart.union(contributions)
            .groupBy(join_keys)
            .agg(F.sum("score").alias("score"))
        )
        if step % STEPS_PER_CHECKPOINT == 0:
            scores = materialize(scores)

    def sum_scores(verdict: str) -> Column:
        return F.round(
            F.sum(F.col("score") * (F.col("seed") == verdict).cast("int")), SCORE_DIGITS
        )

    hosts = scores.groupBy("host").agg(
        sum_scores(ALLOW).alias("trust"), sum_scores(BLOCK).alias("distrust")
    )
    is_distrusted = (F.col("distrust") >= flow.min_distrust) & (
        F.col("distrust") > F.col("trust")
    )
    standing = F.coalesce("seed", F.when(is_distrusted, BLOCK).otherwise(ALLOW))
    return (
        hosts.join(seeds, "host", "left").withColumn("standing", standing).drop("seed")
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    seeds: DataFrame | None = None,
    flow: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Return host, path, rule, `verdict` and host scores for each page (`page_id`, `url`, `html`).

    The verdict comes from the longest matching rule (block on a tie), falling back to the host's
    `standing` and then to allow. `seeds` defaults to the result of `find_seed_hosts`. A URL that is
    null or lacks `://` has an empty host and path, and null HTML has no links. Each input row
    produces one output row, even with null or duplicate IDs, and links are deduplicated. Extra
    columns are ignored, and empty input returns an empty DataFrame.
    """
    rule_results = apply_rules(pages, rules)
    hosts = rank_hosts(
        extract_host_links(pages),
        find_seed_hosts(rule_results) if seeds is None else seeds,
        flow,
    )
    scored_pages = lookup_join(rule_results, materialize(hosts), ["host"], "left")
    score_cols = (F.zeroifnull(name).alias(name) for name in ("trust", "distrust"))
    verdict = F.coalesce("ruling", "standing", F.lit(ALLOW)).alias("verdict")
    return scored_pages.select("page_id", "host", "path", "rule", verdict, *score_cols)
