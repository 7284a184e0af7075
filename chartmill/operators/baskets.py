"""Exact co-occurrence and frequent itemset counts for baskets of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.operators.skew import KeySet
from chartmill.operators.tables import collect_sorted_set, union_all
from chartmill.session import materialize

# Items per tile side when generating pairs, so a row explodes into at most TILE_ITEMS**2 rows.
TILE_ITEMS = 64


def collect_baskets(
    df: DataFrame, basket_col: str, item_col: str, min_count: int
) -> DataFrame:
    """Collect sorted distinct `items` per `basket`, dropping items in fewer than `min_count` rows.

    Baskets with only infrequent items are kept with an empty array. Frequency is counted in rows,
    which avoids shuffling the input and can only overestimate an item's basket count.
    """
    df = df.select(F.col(basket_col).alias("basket"), F.col(item_col).alias("item"))
    frequent_items = (
        df.groupBy("item").count().where(F.col("count") >= min_count).select("item")
    )
    flagged = KeySet(materialize(frequent_items)).mark(df, "item", "is_common")
    items = collect_sorted_set(F.when(F.col("is_common"), F.col("item")))
    return flagged.groupBy("basket").agg(items.alias("items"))


def _split_into_tiles(items: str, size: int) -> Column:
    starts = F.sequence(F.lit(1), F.size(items), F.lit(size))
    return F.when(
        F.size(items) > 0,
        F.transform(starts, lambda start: F.slice(items, start, size)),
    )


def count_co_occurrences(
    baskets: DataFrame,
    left_col: str,
    right_col: str,
    min_count: int,
    tile_items: int = TILE_ITEMS,
) -> DataFrame:
    """Count (`left_col`, `right_col`) item pairs that co-occur in at least `min_count` baskets.

    `baskets` needs a unique `basket` column and both array columns, and is scanned several times.
    If the column names are equal, each pair of distinct items appears once, smaller item first.
    Returns `left_item`, `right_item`, `pair_count`, `left_count` and `right_count`.

    A qualifying pair is still found if any `min_count` - 1 baskets are excluded, so up to that many
    of the largest skip pair generation. Each item tracks its membership in them with a bitmask, and
    the shared bits are added to the pair count. The remaining baskets are split into tiles, which
    distributes large baskets across tasks and lets identical tiles be expanded only once.
    """
    num_pairs = F.size(left_col).cast("long") * F.size(right_col)
    top = (
        baskets.orderBy(num_pairs.desc(), "basket")
        .select("basket")
        .take(min(min_count - 1, 62))
    )
    basket_bit = F.lit(0).cast("long")
    for position, (basket,) in enumerate(top):
        basket_bit = F.when(F.col("basket") == basket, 1 << position).otherwise(
            basket_bit
        )
    baskets = baskets.select(
        F.col(left_col).alias("left"),
        F.col(right_col).alias("right"),
        basket_bit.alias("bit"),
    )

    def aggregate_items(side: str) -> DataFrame:
        items = baskets.select(F.explode(side).alias(f"{side}_item"), "bit")
        return items.groupBy(f"{side}_item").agg(
            F.count("*").alias(f"{side}_count"), F.bit_or("bit").alias(f"{side}_bits")
        )

    tiles = (
        baskets.where(F.col("bit") == 0)
        .withColumn("left", F.explode(_split_into_tiles("left", tile_items)))
        .withColumn("right", F.explode(_split_into_tiles("right", tile_items)))
        .groupBy("left", "right")
        .count()
    )
    pairs = tiles.withColumn("left_item", F.explode("left"))
    pairs = pairs.withColumn("right_item", F.explode("right"))
    if left_col == right_col:
        pairs = pairs.where(F.col("left_item") < F.col("right_item"))
    shared_bit_count = F.bit_count(F.col("left_bits").bitwiseAND(F.col("right_bits")))
    return (
        pairs.groupBy("left_item", "right_item")
        .agg(F.sum("count").alias("paired"))
        .join(aggregate_items("left"), "left_item")
        .join(aggregate_items("right"), "right_item")
        .withColumn("pair_count", F.col("paired") + shared_bit_count)
        .where(F.col("pair_count") >= min_count)
        .select("left_item", "right_item", "pair_count", "left_count", "right_count")
    )


def find_frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return the `items` and `count` of each non-empty itemset in at least `min_count` baskets.

    Itemsets grow by one item per pass (pattern growth, Pei et al. 2001). A projection is a frequent
    prefix plus its suffix in a basket. Only frequent itemsets are extended, so the cost per itemset
    is at most linear in the basket size. Identical projections are merged and hash-partitioned on
    their full content, so no task collects all baskets for one frequent item. The per-item trees of
    MLlib's FP-growth do, and they also overflow the stack on baskets of a few hundred items.
    """
    projections = baskets.select(
        F.slice("items", 1, 0).alias("items"),
        F.col("items").alias("rest"),
        F.lit(1).alias("count"),
    )
    levels = []
    while True:
        candidates = projections.select("*", F.posexplode("rest").alias("at", "item"))
        candidates = candidates.withColumn(
            "items", F.array_append("items", F.col("item"))
        )
        support_counts = candidates.groupBy("items").agg(F.sum("count").alias("count"))
        levels.append(materialize(support_counts.where(F.col("count") >= min_count)))
        frequent = KeySet(levels[-1].select("items"))
        if frequent.is_empty:
            return union_all(levels)
        suffix = F.slice("rest", F.col("at") + 2, F.size("rest"))
        projections = materialize(
            frequent.inside(candidates.where(F.col("at") + 1 < F.size("rest")), "items")
            .groupBy("items", suffix.alias("rest"))
            .agg(F.sum("count").alias("count"))
        )
