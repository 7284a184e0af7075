"""Ranks and quantiles within groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartmill.session import materialize


def number_rows(
    df: DataFrame, key: str, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Assign 1-based row numbers within each non-null group, equivalent to `row_number`.

    Rows are range-partitioned, numbered within each partition and offset by the counts of preceding
    partitions. The partitions are materialized first because range boundaries vary between runs.
    """
    ranged = df.repartitionByRange(key, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    ranged = materialize(ranged)
    preceding = (
        Window.partitionBy(key)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts = ranged.groupBy(key, "_range").count()
    offsets = counts.select(
        key, "_range", F.sum("count").over(preceding).alias("_offset")
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(key, "_range").orderBy(*order_by)
    )
    row_number = (F.zeroifnull("_offset") + local_row_number).alias(output_col)
    return ranged.join(offsets, [key, "_range"]).select(*df.columns, row_number)


def cumulative_histogram(
    df: DataFrame, group_cols: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Compute `count`, cumulative `count_up_to` and `group_count` per group and distinct value.

    Rows are weighted by the `weight` column, if given. The window runs over a group's distinct
    values rather than its rows, which suits low-cardinality values such as days and lengths.
    """
    count = F.sum(weight) if weight else F.count("*")
    group_window = Window.partitionBy(*group_cols)
    totals = {
        "count_up_to": F.sum("count").over(group_window.orderBy(value_col)),
        "group_count": F.sum("count").over(group_window),
    }
    return (
        df.groupBy(*group_cols, value_col).agg(count.alias("count")).withColumns(totals)
    )


def histogram_percentile(value_col: str, percent: int) -> Column:
    """Aggregate a `cumulative_histogram` to the smallest value covering `percent` of the rows."""
    reaches_percentile = 100 * F.col("count_up_to") >= percent * F.col("group_count")
    return F.min(F.when(reaches_percentile, F.col(value_col)))
