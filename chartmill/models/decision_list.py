"""A multi-label decision list text classifier trained in a single counting pass (Yarowsky 1994).

Each rule estimates the probability of a label given one term, and a row's score for a label is the
maximum over its matching rules. One aggregation trains all labels, whereas one regression per label
would need labels * iterations passes over the notes. Terms are 64-bit hashes, which reduces shuffle
size and keeps patient text out of the saved model.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from chartmill.operators.skew import lookup_join, tiered_join
from chartmill.operators.tables import collect_sorted_set
from chartmill.session import materialize
from chartmill.sources.files import HadoopFileSystem

RULES_SCHEMA = "term long, label string, score double"

# This term is added to every row, so its rules give each label's base rate.
DEFAULT_RULE_TERM = 0

# The z-score for a 95% confidence interval.
CONFIDENCE_Z = 1.96

# Tuning searches thresholds in increments of 1/100.
THRESHOLD_STEPS = 100

# Number of labels per row that are scored together and shuffled as a single record.
LABELS_PER_BLOCK = 64


def extract_note_terms(note: Column | str) -> Column:
    """Hash the unigrams and bigrams of a cleaned note, prefixed with their sentence's first word.

    The prefix separates "assessment: asthma" from "no sign of asthma" and "a relative had asthma".
    """

    def tokenize(sentence: Column) -> Column:
        return F.regexp_extract_all(sentence, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)

    def hash_ngrams(words: Column) -> Column:
        unigrams = F.transform(words, lambda w: F.xxhash64(words[0], w))
        bigrams = F.transform(
            words, lambda w, i: F.xxhash64(words[0], F.get(words, i - 1), w)
        )
        return F.concat(unigrams, bigrams)

    sentences = F.transform(F.split(note, r"[.!?] "), tokenize)
    return F.array_distinct(F.flatten(F.transform(sentences, hash_ngrams)))


def _explode_terms(df: DataFrame) -> DataFrame:
    terms = F.array_append("terms", F.lit(DEFAULT_RULE_TERM).cast("long"))
    return df.withColumn("term", F.explode(terms)).drop("terms")


def _match_rules(df: DataFrame, rules: DataFrame, *group_cols: str) -> GroupedData:
    """Join rows to rules on term and group by input row. Unmatched rows keep a null rule."""
    flagged_rules = rules.withColumn("_fired", F.lit(True))
    joined = tiered_join(_explode_terms(df), flagged_rules, "term")
    matched = joined.where(F.col("_fired") | (F.col("term") == DEFAULT_RULE_TERM))
    return matched.groupBy(*df.drop("terms").columns, *group_cols)


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the Wilson lower bound, which keeps rare terms from outranking well-supported ones."""
    z_squared = CONFIDENCE_Z**2
    margin = CONFIDENCE_Z * F.sqrt(
        successes / trials * (trials - successes) + z_squared / 4
    )
    return (successes + z_squared / 2 - margin) / (trials + z_squared)


def _prune_dominated_rules(rules: DataFrame) -> DataFrame:
    """Drop non-default rules that score no higher than their label's base rate."""
    is_base_rate = F.col("term") == DEFAULT_RULE_TERM
    base_rates = rules.where(is_base_rate).select(
        "label", F.col("score").alias("base_rate")
    )
    joined = lookup_join(rules, base_rates, ["label"], "left")
    exceeds_base_rate = F.isnull("base_rate") | (F.col("score") > F.col("base_rate"))
    return joined.where(is_base_rate | exceeds_base_rate).select(
        "term", "label", "score"
    )


@dataclass(frozen=True)
class DecisionList:
    """A classifier defined by (`term`, `label`, `score`) rules and a prediction threshold.

    Input rows need a `terms` array of distinct terms. The remaining columns must uniquely identify
    each row and are passed through.
    """

    rules: DataFrame
    threshold: float = 0.5

    @classmethod
    def fit(cls, train_df: DataFrame) -> DecisionList:
        """Learn a rule for each term and label that co-occur in the `terms` and `labels` columns.

        Rules that do not exceed their label's base rate cannot affect predictions and are pruned.
        """
        # Append a null label to get the total row count for each term.
        exploded_label = F.explode(F.array_append("labels", F.lit(None).cast("string")))
        counts = _explode_terms(train_df).select("term", exploded_label.alias("label"))
        counts = counts.groupBy("term", "label").count()
        score = _wilson_lower_bound(
            F.col("count"), F.max("count").over(Window.partitionBy("term"))
        )
        rules = materialize(
            counts.select("term", "label", score.alias("score")).dropna()
        )
        return cls(_prune_dominated_rules(rules))

    def tuned(self, validation_df: DataFrame) -> DecisionList:
        """Return a copy of the model with the threshold that maximizes micro-F1 on `validation_df`.

        Scores are quantized to threshold steps. As the training set grows, common words gain many
        rules just above the base rates; those in the same step can be pruned before the join.
        """
        quantized = self.rules.withColumn(
            "score", F.floor(F.col("score") * THRESHOLD_STEPS)
        )
        step_counts = (
            replace(self, rules=_prune_dominated_rules(quantized))
            .scores(validation_df)
            .groupBy(F.col("score").alias("step"))
            .agg(F.count("*"), F.count_if(F.array_contains("labels", F.col("label"))))
            .collect()
        )
        num_actual = sum(positives for _, _, positives in step_counts)
        num_predicted = true_positives = 0
        best_f1, best_threshold = 0.0, self.threshold
        for step, row_count, positives in sorted(step_counts, reverse=True):
            num_predicted = num_predicted + row_count
            true_positives = true_positives + positives
            f1 = 2 * true_positives / (num_predicted + num_actual)
            if f1 > best_f1:
                best_f1 = f1
                best_threshold = step / THRESHOLD_STEPS
        return replace(self, threshold=best_threshold)

    def scores(self, df: DataFrame) -> DataFrame:
        """Return one row per input row and `label`, with a `score` between 0 and 1."""
        classes = sorted(
            row.label for row in self.rules.select("label").distinct().collect()
        )
        labels = F.lit(classes).cast("array<string>")
        block_size = min(max(len(classes), 1), LABELS_PER_BLOCK)
        label_index = (F.array_position(labels, F.col("label")) - 1).cast("int")
        slot = label_index % block_size
        rules = self.rules.select(
            "term", (label_index - slot).alias("_block"), slot.alias("_slot"), "score"
        )
        max_scores = (
            F.max(F.when(F.col("_slot") == i, F.col("score")))
            for i in range(block_size)
        )
        blocks = _match_rules(df, rules, "_block").agg(
            F.array(*max_scores).alias("_scores")
        )
        exploded = blocks.select("*", F.posexplode("_scores").alias("_slot", "score"))
        label = F.get(labels, F.col("_block") + F.col("_slot")).alias("label")
        return exploded.dropna(subset="score").select(
            *df.drop("terms").columns, label, "score"
        )

    def predict_labels(self, df: DataFrame) -> DataFrame:
        """Add `predicted`, a sorted array of the labels scoring at or above the threshold."""
        passing_rules = self.rules.where(F.col("score") >= self.threshold)
        return _match_rules(df, passing_rules).agg(
            collect_sorted_set("label").alias("predicted")
        )

    def predict_best(self, df: DataFrame) -> DataFrame:
        """Add the top-scoring label as `predicted`; null only if the model has no labels."""
        best_rule = F.max(F.struct("score", "label")).alias("best")
        matched = _match_rules(df, self.rules.groupBy("term").agg(best_rule))
        return matched.agg(F.max("best")["label"].alias("predicted"))

    def save(self, path: str) -> None:
        """Save the model to a directory, which must not already contain a model."""
        self.rules.write.parquet(f"{path}/rules")
        metadata = {"threshold": self.threshold}
        HadoopFileSystem(self.rules.sparkSession).write_status(
            f"{path}/model.json", metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DecisionList:
        """Load a model written by `save`."""
        metadata = HadoopFileSystem(spark).read_status(f"{path}/model.json")
        if not metadata:
            raise FileNotFoundError(f"no finished model in {path}")
        rules = spark.read.schema(RULES_SCHEMA).parquet(f"{path}/rules")
        return cls(rules, metadata["threshold"])
