"""Read and write folders of CSV files with headers. All columns are read as strings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.sources.csv_lines import count_occurrences, parse_by_position, read_lines
from chartmill.sources.files import HadoopFileSystem
from chartmill.sources.schemas import text_schema

Dialect = Mapping[str, str]

# One record per line. These files are splittable, so Spark reads them in parallel at any size.
SINGLE_LINE_DIALECT: Dialect = {}

# Quoted fields may contain line breaks and doubled quotes. Spark reads each such file in one task.
MULTILINE_DIALECT: Dialect = {
    "multiLine": "true",
    "escape": '"',
    # This defaults to NUL, so a NUL in the data would corrupt the quote that follows it.
    "charToEscapeQuoteEscaping": '"',
}

DIALECTS = {"lines": SINGLE_LINE_DIALECT, "multiline": MULTILINE_DIALECT}


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    dialect: Dialect = SINGLE_LINE_DIALECT,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read CSV with headers, mapping fields by position to `columns` (default: one file's header).

    Missing and empty fields become null and extra fields are dropped, so a ragged record never
    fails the read. However, records with over 20,480 fields need a dialect from
    `with_inferred_max_columns`. A dialect may include any other Spark CSV reader option, such as
    `enforceSchema=false` to reject files with a mismatched header.
    """
    reader = spark.read.options(header=True, mode="PERMISSIVE").options(**dialect)
    return reader.csv(path, schema=text_schema(*columns) if columns else None)


def with_inferred_max_columns(
    spark: SparkSession, path: str, dialect: Dialect
) -> Dialect:
    """Scan `path` and return the dialect with `maxColumns` sized for the widest possible record.

    The bound relies on a multiline record having delimiters only on lines with a double quote.
    """
    lines_df = spark.read.options(**dialect).text(path)
    commas = count_occurrences("value", ",")
    quotes = count_occurrences("value", '"')
    is_multiline = F.bool_or(quotes % 2 == 1) & ("multiLine" in dialect)
    max_commas = F.greatest(
        F.max(commas), F.when(is_multiline, F.sum(F.when(quotes > 0, commas)))
    )
    per_file_df = lines_df.groupBy("_metadata.file_path").agg(
        max_commas.alias("commas")
    )
    return {
        **dialect,
        "maxColumns": str((per_file_df.agg(F.max("commas")).first()[0] or 0) + 2),
    }


def read_export(
    spark: SparkSession, folder: str, dialect: Dialect = SINGLE_LINE_DIALECT
) -> DataFrame:
    """Read a folder like `read_csv`, but avoid reading any large file in a single task.

    If a multiline file is larger than one input split, the folder is read with the line-based
    parser instead.
    """
    df = read_csv(spark, folder, dialect)
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    if (
        dialect == MULTILINE_DIALECT
        and HadoopFileSystem(spark).largest_file(folder) > split_bytes
    ):
        return parse_by_position(read_lines(spark, folder), df.columns)
    return df


def write_csv(df: DataFrame, folder: str) -> None:
    """Append `df` to a folder as CSV with headers that round-trips through `MULTILINE_DIALECT`.

    Only the distinction between an empty string and null is lost.
    """
    df.write.csv(
        folder,
        mode="append",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
