"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.functions.rows import all_not_null, column
from chartmill.functions.splits import (
    DEFAULT_RATIOS,
    SplitRatios,
    hash_bucket,
    bucket_to_split,
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition stored data that would leave most cores idle during expensive per-row work.

    DataFrames that already have enough partitions, such as large tables, are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() <= cores else df


def drop_null_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return df.where(all_not_null(columns))


def drop_blank_text(df: DataFrame, text_col: str) -> DataFrame:
    """Drop rows where `text_col` is null, empty or only spaces."""
    return df.where(F.trim(text_col) != "")


def get_latest_per_key(
    df: DataFrame, key: str, order_by: Sequence[str], *aggs: Column
) -> DataFrame:
    """Deduplicate by `key`, keeping the row with the greatest `order_by` values.

    Nulls sort lowest. Ties are broken by the remaining columns from left to right, so the result is
    independent of input order. `aggs` are additional aggregates over all rows for the key. Partial
    aggregation runs before the shuffle, so a key may have any number of rows.
    """
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name != key and name not in order_by),
    ]
    grouped = df.groupBy(key).agg(
        F.max(F.struct(*map(column, sort_cols))).alias("_row"), *aggs
    )
    output_cols = [
        key if name == key else F.col("_row")[name].alias(name) for name in df.columns
    ]
    return grouped.select(*output_cols, *grouped.columns[2:])


def collect_sorted_set(values: Column | str) -> Column:
    """Aggregate distinct non-null values into an array sorted in ascending order."""
    return F.sort_array(F.collect_set(values))


def assign_split(
    df: DataFrame, key: str, ratios: SplitRatios = DEFAULT_RATIOS
) -> DataFrame:
    """Add the key's `hash_bucket` and the `split` that the bucket maps to."""
    bucketed = df.withColumn("hash_bucket", hash_bucket(key))
    return bucketed.withColumn("split", bucket_to_split(F.col("hash_bucket"), ratios))


def counts_to_dataframe(
    spark: SparkSession, counts: Mapping[str, int | None], name_col: str, value_col: str
) -> DataFrame:
    """Convert a job's reported counts to a two-column DataFrame."""
    names = F.lit(list(counts))
    values = F.lit(list(counts.values())).cast("array<bigint>")
    entries = F.explode(F.map_from_arrays(names, values)).alias(name_col, value_col)
    return spark.range(1, numPartitions=1).select(entries)
