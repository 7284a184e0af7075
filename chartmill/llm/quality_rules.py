"""Quality rules based on count heuristics and a likelihood ratio of trusted text to raw text.

Two multinomials over hashed unigrams and bigrams are fitted, one on a trusted target and one on
the raw corpus (Xie et al. 2023, "Data Selection for Language Models via Importance Resampling").
A text's score is its log-likelihood ratio per n-gram. Executors run only built-in expressions.
Fitting shuffles one row per bucket per task, and scoring needs no shuffle.

A heavily duplicated high-quality text would make its own n-grams look low quality. Texts are
therefore split into three groups by MinHash, which keeps exact and near duplicates together. In
each bucket, a group's contribution is capped at the median group's document frequency plus one.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.functions.rows import column
from chartmill.llm.corpus import evaluate_once, read_documents, read_table
from chartmill.operators.skew import KeySet

# Java regexes only recognise ASCII whitespace.
WORD_PATTERN = r"\S+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
# Punctuation runs are separate tokens and case is preserved, since both signal low-quality text.
TOKEN_PATTERN = r"[^\s\p{Punct}]+|\p{Punct}+"

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20

CORPUS_COLUMNS = ("in_target", "in_raw")
NUM_TEXT_GROUPS = 3
NUM_BUCKETS = 1 << 16
# Odd, and small enough that its product with a bucket index fits in 32 bits.
BIGRAM_STRIDE = 25_033
# Additive smoothing for each target bucket, applied proportionally to the raw corpus, so that an
# n-gram only penalises a text once it has been seen often.
PSEUDO_COUNT = 4.0
# Weights are integer thousandths of a nat, so scores do not depend on summation order.
WEIGHT_SCALE = 1000
MIN_LOG_RATIO = -0.4

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
VERDICT_COLUMNS = (*COUNT_COLUMNS, "base_failed", "kept", "log_ratio")


def _matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def _hash_unigrams(text: Column) -> Column:
    """Return the hash bucket of each token in the text."""
    return F.transform(
        _matches(text, TOKEN_PATTERN),
        lambda token: F.hash(token).bitwiseAND(NUM_BUCKETS - 1),
    )


def _hash_bigram(first: Column, second: Column) -> Column:
    """Combine two unigram buckets into a bigram bucket."""
    return (first * BIGRAM_STRIDE + second).bitwiseAND(NUM_BUCKETS - 1)


def _explode_ngrams(texts: DataFrame) -> DataFrame:
    """Return one row per n-gram with its `bucket` and, for each corpus, its text's group or null.

    `is_use` rows count towards the bucket's term frequency. `is_witness` rows count towards its
    document frequency: a text's distinct unigrams, and all its bigrams, since these rarely repeat.
    """
    unigrams, pos = F.col("unigrams"), F.col("at")
    group_ids = (
        F.when(F.col(side), F.array_min(unigrams) % NUM_TEXT_GROUPS).alias(side)
        for side in CORPUS_COLUMNS
    )
    unigrams_with_distinct = F.when(
        F.coalesce(*CORPUS_COLUMNS) >= 0, F.concat(unigrams, F.array_distinct(unigrams))
    )
    is_occurrence = pos < F.size(unigrams)
    bigram = F.when(
        is_occurrence, _hash_bigram(F.get(unigrams, pos - 1), F.col("unigram"))
    )
    return (
        texts.select(*CORPUS_COLUMNS, _hash_unigrams(F.col("text")).alias("unigrams"))
        .select(*group_ids, unigrams)
        .select("*", F.posexplode(unigrams_with_distinct).alias("at", "unigram"))
        .select(
            *CORPUS_COLUMNS,
            is_occurrence.alias("is_use"),
            F.array("unigram", bigram).alias("ngrams"),
        )
        .select("*", F.posexplode_outer("ngrams").alias("order", "bucket"))
        .where("bucket IS NOT NULL")
        .selectExpr(
            *CORPUS_COLUMNS, "bucket", "is_use", "order = 1 OR NOT is_use AS is_witness"
        )
    )


def _robust_count(side: str) -> Column:
    """Aggregate a bucket's term frequency, scaling down groups above the document frequency cap."""
    group_filters = [F.col(side) == group_id for group_id in range(NUM_TEXT_GROUPS)]
    term_freqs, doc_freqs = (
        [F.count_if(in_group & F.col(flag)) for in_group in group_filters]
        for flag in ("is_use", "is_witness")
    )
    cap = F.sort_array(F.array(*doc_freqs))[NUM_TEXT_GROUPS // 2] + 1
    return sum(
        n * (cap / F.greatest(cap, n_docs)) for n, n_docs in zip(term_freqs, doc_freqs)
    ).alias(side)


@dataclass(frozen=True)
class LikelihoodRatio:
    """The scaled log ratio of target probability to raw probability for each hash bucket."""

    weights: tuple[int, ...] = field(default=(0,) * NUM_BUCKETS, repr=False)

    @classmethod
    def fit(cls, target: DataFrame, raw: DataFrame) -> LikelihoodRatio:
        """Fit on all n-grams in both `text` columns. If either has none, all weights are 0."""
        trusted = target.selectExpr("text", "true AS in_target", "false AS in_raw")
        return cls.fit_marked(trusted.union(raw.selectExpr("text", "false", "true")))

    @classmethod
    def fit_marked(cls, texts: DataFrame) -> LikelihoodRatio:
        """Like `fit`, but in one pass over rows flagged `in_target`, `in_raw` or both."""
        counts = (
            _explode_ngrams(texts)
            .groupBy("bucket")
            .agg(*map(_robust_count, CORPUS_COLUMNS))
        )
        size_ratio = F.expr("try_divide(sum(in_target) OVER (), sum(in_raw) OVER ())")
        ratio = (F.col("in_target") + PSEUDO_COUNT) / (
            F.col("in_raw") * size_ratio + PSEUDO_COUNT
        )
        weight = F.round(WEIGHT_SCALE * F.log(ratio)).cast("int")
        weights = dict(counts.select("bucket", weight).collect())
        return cls(tuple(weights.get(bucket) or 0 for bucket in range(NUM_BUCKETS)))

    def score(self, text: Column) -> Column:
        """Return the mean log ratio of a text's n-grams in nats, or 0 if it has none."""
        # Spark constant-folds this into one array, which is much faster than a literal per weight.
        weights = F.split(F.lit(",".join(map(str, self.weights))), ",").cast(
            "array<bigint>"
        )

        def mean_log_ratio(unigrams: Column) -> Column:
            def score_token(token: Column, i: Column) -> Column:
                return weights[token] + weights[_hash_bigram(unigrams[i], token)]

            first_weight = F.coalesce(
                weights[F.get(unigrams, 0)], F.lit(0).cast("long")
            )
            remaining_weights = F.transform(
                F.slice(unigrams, 2, F.size(unigrams)), score_token
            )
            total = F.aggregate(
                remaining_weights, first_weight, lambda acc, weight: acc + weight
            )
            return total / F.greatest(2 * F.size(unigrams) - 1, F.lit(1)) / WEIGHT_SCALE

        return evaluate_once(_hash_unigrams(text), mean_log_ratio)


def _surplus(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _hash_windows(words: Column) -> Column:
    """Return a 64-bit hash of every window of `REPEAT_WINDOW` words, hashing each word once."""

    def hash_all_windows(hashes: Column) -> Column:
        def hash_window(last: Column, start: Column) -> Column:
            return F.xxhash64(
                *(hashes[start + offset] for offset in range(REPEAT_WINDOW - 1)), last
            )

        return F.transform(F.slice(hashes, REPEAT_WINDOW, F.size(hashes)), hash_window)

    return evaluate_once(
        F.transform(words, lambda word: F.xxhash64(word)), hash_all_windows
    )


def _find_duplicate_window_starts(ranked: Column) -> Column:
    """Return the ascending start offsets of duplicate windows. `ranked` must be sorted by hash."""

    def is_duplicate(window: Column, i: Column) -> Column:
        return window["hash"].isin(
            F.get(ranked, i - 1)["hash"], F.get(ranked, i + 1)["hash"]
        )

    return F.sort_array(F.filter(ranked, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    def count_new_words(start: Column, i: Column) -> Column:
        return F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW))

    return F.aggregate(
        F.transform(starts, count_new_words), F.lit(0), lambda acc, n: acc + n
    )


def _count_repeated_words(hashes: Column) -> Column:
    windows = F.transform(
        hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))
    )
    n_covered = evaluate_once(
        evaluate_once(F.sort_array(windows), _find_duplicate_window_starts),
        _count_covered_words,
    )
    return F.when(_surplus(hashes) > 0, n_covered).otherwise(0)


def _with_quality_verdict(
    docs: DataFrame, model: LikelihoodRatio, min_log_ratio: float
) -> DataFrame:
    """Wrap each input row in a `row` struct and add the `VERDICT_COLUMNS`."""
    text = F.coalesce("text", F.lit(""))
    n_words = F.col("n_words")
    n_repeated = F.col("n_repeat_words")
    tokenized = docs.select(
        F.struct(*map(column, docs.columns)).alias("row"),
        _matches(text, WORD_PATTERN).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        F.regexp_count(text, F.lit(SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
        model.score(text).alias("log_ratio"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_dup_lines": _surplus(F.col("lines")),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
    }
    return (
        tokenized.withColumn("windows", _hash_windows(F.col("words")))
        .withColumns({name: count.cast("long") for name, count in counts.items()})
        .withColumn(
            "base_failed",
            (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEAT_PERCENT * n_words),
        )
        .withColumn(
            "kept", ~F.col("base_failed") & (F.col("log_ratio") >= min_log_ratio)
        )
    )


def evaluate_quality(
    docs: DataFrame, model: LikelihoodRatio, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Add quality metrics and pass/fail flags for each row's `text`.

    Words are separated by ASCII whitespace. `word_chars` counts their code points, `n_symbols` the
    characters matching `SYMBOL_PATTERN`, `n_dup_lines` the non-blank lines that duplicate an
    earlier line, and `n_repeat_words` the words in any repeated five-word window. `base_failed`
    flags texts with fewer than ten words or more than 20% repeated words. Any other text is `kept`
    if its `log_ratio` is at least `min_log_ratio`.

    A null text is treated as empty and therefore fails. Results depend only on each row's full
    text, so null and duplicate ids have no effect. Input columns with the same names as the added
    columns are replaced. Empty input gives empty output.
    """
    passthrough_cols = (
        F.col("row")[name].alias(name) for name in docs.drop(*VERDICT_COLUMNS).columns
    )
    return _with_quality_verdict(docs, model, min_log_ratio).select(
        *passthrough_cols, *VERDICT_COLUMNS
    )


def drop_low_quality(
    docs: DataFrame, model: LikelihoodRatio, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as `kept`, unchanged."""
    # Use inline rather than a filter: predicate pushdown would move a filter below the projections
    # it depends on and tokenize each text several times.
    row_if_kept = F.when(F.col("kept"), F.array("row"))
    return _with_quality_verdict(docs, model, min_log_ratio).select(
        F.inline(row_if_kept)
    )


def fit_likelihood_ratio(docs: DataFrame, labels: DataFrame) -> LikelihoodRatio:
    """Fit the likelihood ratio of documents labelled high quality and not toxic to all `docs`."""
    trusted = labels.where((F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1))
    raw = docs.selectExpr("doc_id", "text", "true AS in_raw")
    return LikelihoodRatio.fit_marked(
        KeySet(trusted.select("doc_id")).mark(raw, "doc_id", "in_target")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, likelihood ratio and pass/fail flags."""
    docs = read_documents(spark, data_dir)
    evaluated = evaluate_quality(
        docs, fit_likelihood_ratio(docs, read_table(spark, data_dir, "labels"))
    )
    return evaluated.select("doc_id", *VERDICT_COLUMNS)
