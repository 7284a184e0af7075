"""Job inputs by table name: the history of the five exports, code lists and drop zone files."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.functions.parsing import start_of_day
from chartmill.operators.tables import union_all, repartition_for_parallelism
from chartmill.sources.csv_files import MULTILINE_DIALECT, read_csv
from chartmill.sources.csv_lines import read_lines
from chartmill.sources.lake import Lake
from chartmill.sources.schemas import (
    CODE_LIST_SCHEMAS,
    DROP_LINES_SCHEMA,
    EXPORTS,
    SOURCE_COLUMNS,
    history_schema,
)


class LazyTables:
    """Named tables loaded on first access, so a job opens only the ones it needs."""

    def __init__(self, loader: Callable[[str], DataFrame]):
        self._open = cache(loader)

    @classmethod
    def of(cls, **dataframes: DataFrame) -> LazyTables:
        """Create an instance from existing DataFrames."""
        return cls(dataframes.__getitem__)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open(name)

    def where(self, condition: Column) -> LazyTables:
        """Filter the five exports by `condition`, leaving code lists unfiltered."""
        return LazyTables(
            lambda name: self[name].where(condition) if name in EXPORTS else self[name]
        )

    def written_before(self, day: dt.date) -> LazyTables:
        """Filter the exports to rows ingested before the start of `day` (UTC)."""
        return self.where(F.col("ingested_at") < start_of_day(day))

    def written_since(self, day: dt.date) -> LazyTables:
        """Filter the exports to rows ingested at or after the start of `day` (UTC)."""
        return self.where(F.col("ingested_at") >= start_of_day(day))


def open_tables(spark: SparkSession, data_dir: str) -> LazyTables:
    """Open the tables in `data_dir`, which is either a lake root or a folder of Parquet tables.

    A Parquet folder holds each export's full history as `raw_<export>.parquet`, and the other
    tables as `<name>.parquet`.
    """
    lake = Lake(spark, data_dir)
    if any(
        lake.files.exists(f"{lake.root}/{layer}") for layer in ("bronze", "drop-zone")
    ):
        return open_lake_tables(lake)
    return LazyTables(partial(_read_parquet_table, spark, lake.root))


def open_lake_tables(lake: Lake) -> LazyTables:
    """Open a lake's Bronze history, code lists and drop zone."""
    return LazyTables(partial(_read_lake_table, lake))


def _read_lake_table(lake: Lake, name: str) -> DataFrame:
    if name == "drop_lines":
        return union_all(
            read_lines(lake.spark, lake.drop_folder(t), t) for t in lake.drop_tables()
        )
    if name in CODE_LIST_SCHEMAS:
        df = read_csv(lake.spark, lake.code_list_path(name), MULTILINE_DIALECT)
        return add_missing_text_columns(df, CODE_LIST_SCHEMAS[name].names)
    return add_missing_text_columns(lake.read_history(name), SOURCE_COLUMNS[name])


def add_missing_text_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Add a null string column for each name missing from `df`. `names` must be lowercase."""
    existing_cols = {header.lower() for header in df.columns}
    return df.withColumns(
        {
            name: F.lit(None).cast("string")
            for name in names
            if name not in existing_cols
        }
    )


def _read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    if name not in EXPORTS:
        schema = (
            DROP_LINES_SCHEMA if name.endswith("_lines") else CODE_LIST_SCHEMAS[name]
        )
        return spark.read.schema(schema).parquet(f"{folder}/{name}.parquet")
    df = spark.read.schema(history_schema(name)).parquet(f"{folder}/raw_{name}.parquet")
    return repartition_for_parallelism(df) if name == "notes" else df
