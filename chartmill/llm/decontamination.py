"""Detect benchmark items in documents, even if their numbers, names and units were changed.

Both sides are normalised to templates that replace those tokens with typed placeholders (slots).
Sliding windows over the templates are joined by hash. Windows that match at the same relative
offset form an alignment, which counts only if its slot values are consistent: where the item
repeats a name or number, the document must repeat the corresponding value. Executors run only
built-in expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.functions.rows import column
from chartmill.llm.corpus import digest, read_documents, read_table
from chartmill.operators.skew import lookup_join, estimate_size_bytes, salted_join
from chartmill.session import materialize
from chartmill.settings import BROADCAST_BYTES

# Matches numbers and runs of letters. Any other character is a delimiter.
TOKEN_PATTERN = r"[\p{L}\p{M}]+|[0-9]+(?:[.,][0-9]+){0,6}"

LITERAL, NUMBER, NAME, UNIT = range(4)

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion
""".split()

# Units of length, mass, volume, time and money: names that take a plural s, then all other forms.
UNIT_NAMES = """
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile
    milligram gram kilogram ton ounce pound milliliter liter millilitre litre cup pint quart gallon
    second minute hour day week month year cent dollar euro rupee degree
""".split()
UNIT_FORMS = (
    "mm cm km inch inches ft foot feet mg kg oz lb lbs ml min hr hrs mph yen".split()
)
UNITS = [*UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES), *UNIT_FORMS]

# English words that are capitalised because they start a sentence, not because they are names.
SENTENCE_OPENERS = """
    after an and at but each find for he her his how if in it on she the then there they this
    we what when where which who why you
""".split()

# Bloom filter size in 64-bit words. Gives a 1% false positive rate at 5 million benchmark windows.
BLOOM_WORDS = 1 << 20

LEAK_COLUMNS = ("n_items", "item_id", "matched_tokens", "coverage", "changed_slots")


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for deciding whether a text contains a benchmark item.

    Each window has `window` tokens. Shorter items form a single window, and items with fewer than
    `min_item_tokens` tokens are skipped as too generic. A window with fewer than `min_literals`
    literal tokens must match by value, since otherwise all numeric tables would match each other.
    An alignment must reach `min_consistency`, the fraction of its slot value pairs that map one to
    one. Together, an item's alignments must cover at least `min_tokens` tokens or a `min_coverage`
    fraction of the item.
    """

    window: int = 8
    min_item_tokens: int = 5
    min_literals: int = 4
    min_consistency: float = 0.75
    min_tokens: int = 13
    min_coverage: float = 0.7


def _classify_token(token: Column, value: Column) -> Column:
    is_capitalised = (token != value) & (token != F.upper(token))
    return (
        F.when((token < ":") | value.isin(NUMBER_WORDS), NUMBER)
        .when(value.isin(UNITS), UNIT)
        .when(is_capitalised & ~value.isin(SENTENCE_OPENERS), NAME)
        .otherwise(LITERAL)
    )


def _encode_token(kind: Column, value: Column) -> Column:
    return F.when(kind == LITERAL, F.xxhash64(value)).otherwise(kind)


def build_template_windows(
    texts: DataFrame, widths: Sequence[int], rules: LeakRules
) -> DataFrame:
    """Explode `text` into token windows with `key`, `start`, `kinds` and lowercase `values`.

    Token arrays are built once per text, then iterated over by Spark's generated code.
    """
    tokens = F.regexp_extract_all("text", F.lit(TOKEN_PATTERN), 0)
    templates = (
        texts.withColumn("tokens", tokens)
        .withColumn("values", F.transform("tokens", lambda token: F.lower(token)))
        .withColumn("kinds", F.zip_with("tokens", "values", _classify_token))
        .withColumn("template", F.zip_with("kinds", "values", _encode_token))
        .withColumn("n_tokens", F.size("kinds"))
        .drop("text", "tokens")
    )
    last_start = F.col("n_tokens") - F.col("width") + 1
    windows = templates.withColumn("width", F.explode(F.lit(list(widths)))).withColumn(
        "start", F.explode(F.when(last_start > 0, F.sequence(F.lit(1), last_start)))
    )
    kinds, values, template = (
        F.slice(c, "start", "width") for c in ("kinds", "values", "template")
    )
    n_literals = F.col("width") - F.size(F.array_remove(kinds, LITERAL))
    key = F.when(n_literals < rules.min_literals, F.xxhash64(values)).otherwise(
        F.xxhash64(template)
    )
    return windows.withColumns({"key": key, "kinds": kinds, "values": values}).drop(
        "template"
    )


def _index_items(benchmark: DataFrame, rules: LeakRules) -> DataFrame:
    """Index the windows of each distinct item in its original, lowercase and title-case forms."""
    items = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    case_variants = F.explode(
        F.array("text", F.lower("text"), F.initcap("text"))
    ).alias("text")
    texts = items.select(F.xxhash64("text").alias("item"), "item_id", case_variants)
    windows = build_template_windows(
        texts, range(rules.min_item_tokens, rules.window + 1), rules
    )
    widest = windows.where(F.col("width") == F.least("n_tokens", F.lit(rules.window)))
    return widest.withColumnsRenamed(
        {"start": "item_start", "values": "item_values"}
    ).distinct()


def _join_windows(windows: DataFrame, index: DataFrame) -> DataFrame:
    """Join on `key`, prefiltering with a Bloom filter if the index is too large to broadcast."""
    if estimate_size_bytes(index) <= BROADCAST_BYTES.get(index.sparkSession):
        return windows.join(F.broadcast(index), "key")
    word_index = F.pmod("key", F.lit(BLOOM_WORDS))
    bits = F.expr(
        " | ".join(f"shiftleft(1L, int(key >> {shift}))" for shift in (40, 46, 52))
    )
    bloom = F.broadcast(
        index.groupBy(word_index.alias("word")).agg(F.bit_or(bits).alias("mask"))
    )
    may_match = (word_index == F.col("word")) & (bits.bitwiseAND(F.col("mask")) == bits)
    return salted_join(
        materialize(windows.join(bloom, may_match, "left_semi")), index, ["key"]
    )


def _collect_array_union(array_col: Column | str) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(array_col)))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row per distinct text (keyed by `digest`) and benchmark item it contains.

    `matched_tokens` and `coverage` measure how much of the item matched, and `changed_slots` counts
    the substituted values. Items with identical text are deduplicated to the smallest `item_id`.
    As long as the benchmark index can be broadcast, only matching windows are shuffled.
    """
    index = materialize(_index_items(benchmark, rules))
    widths = index.agg(F.collect_set("width")).first()[0] or [rules.window]
    windows = build_template_windows(
        docs.select(digest().alias("digest"), "text"), widths, rules
    )
    hits = _join_windows(windows.select("digest", "key", "start", "values"), index)

    group_cols = ("digest", "item", "item_id", "n_tokens")
    covered = F.sequence("item_start", F.col("item_start") + F.col("width") - 1)
    slots = F.filter(
        F.arrays_zip("kinds", "item_values", "values"), lambda s: s.kinds != LITERAL
    )
    alignments = hits.groupBy(*group_cols, F.col("start") - F.col("item_start")).agg(
        _collect_array_union(covered).alias("covered"),
        _collect_array_union(slots).alias("slots"),
    )
    n_distinct = (
        F.size(F.array_distinct(f"slots.{field}"))
        for field in ("item_values", "values")
    )
    consistent = alignments.where(
        F.least(*n_distinct) >= rules.min_consistency * F.size("slots")
    )

    changed_slots = F.filter(
        "slots", lambda slot: slot["item_values"] != slot["values"]
    )
    matches = consistent.groupBy(*group_cols).agg(
        F.size(_collect_array_union("covered")).alias("matched_tokens"),
        F.size(_collect_array_union(changed_slots)).alias("changed_slots"),
    )
    n_matched = F.col("matched_tokens")
    coverage = F.col("matched_tokens") / F.col("n_tokens")
    return matches.where(
        (n_matched >= rules.min_tokens) | (coverage >= rules.min_coverage)
    ).select(
        "digest", "item_id", n_matched, coverage.alias("coverage"), "changed_slots"
    )


def _with_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules, how: str
) -> DataFrame:
    """Join each input row, packed into the struct `row`, to the leak summary for its text."""
    best = F.max(
        F.struct("matched_tokens", "coverage", "item_id", "changed_slots")
    ).alias("best")
    grouped = find_leaks(docs, benchmark, rules).groupBy("digest")
    leaks = grouped.agg(F.count("*").alias("n_items"), best).select(
        "digest", "n_items", "best.*"
    )
    rows = docs.select(
        digest().alias("digest"), F.struct(*map(column, docs.columns)).alias("row")
    )
    return lookup_join(rows, materialize(leaks), ["digest"], how)


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return each row's `doc_id`, a `contaminated` flag, the matched item count and the best match.

    The best match has the most matched tokens, with ties broken by highest coverage, then largest
    ID. The result depends only on each row's full text, so null IDs, duplicate IDs and extra
    columns have no effect. Null or empty texts are clean, and null or empty items never match. An
    empty benchmark leaves all rows clean, and an empty corpus returns no rows.
    """
    joined = _with_leaks(docs, benchmark, rules, "left").fillna(0, "n_items")
    return joined.select(
        "row.doc_id", (F.col("n_items") > 0).alias("contaminated"), *LEAK_COLUMNS
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the rows that `flag_contamination` would flag and return the rest unchanged."""
    return _with_leaks(docs, benchmark, rules, "left_anti").select("row.*")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, verbatim or with substituted values."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return flag_contamination(read_documents(spark, data_dir), benchmark)
