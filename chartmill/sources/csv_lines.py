"""Parse CSV from a DataFrame of numbered lines, so one large file can be split across tasks.

Spark's CSV reader processes a multiline file in a single task and exposes neither headers nor field
counts. This module instead splits the lines into chunks at record boundaries. A line continues a
record if and only if an odd number of double quotes precedes it in its file. That parity is
computed from per-block sums, so no task has to read a whole file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from chartmill.operators.skew import lookup_join
from chartmill.session import materialize

FILE_KEY_COLUMNS = ("table_name", "drop_date", "file_name")
BLOCK_LINES = 10_000

# Required reader options for Spark's text source.
TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}

_QUOTED_TEXT = r'"[^"]*+"'

# Matched against a record with a comma appended. Excludes the carriage return of a CRLF ending.
_FIELD_AND_COMMA = rf'\G((?:[^",\r]++|{_QUOTED_TEXT}|"|\r(?!,\z))*+)\r?,'


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add each line's file and input split metadata to a batch or streaming text DataFrame."""
    return text_df.select("value", F.col("_metadata").alias("origin"))


def number_lines(text_df: DataFrame, table_name: str = "") -> DataFrame:
    """Number the lines from `with_file_metadata`; `drop_date` is the file's last-modified date.

    `line_no` increases within a file but has gaps, so it needs no shuffle: its upper bits are the
    split's offset in units of 256 bytes, and the lower 28 count the lines that the task has read.
    """
    split_start = F.shiftleft(F.shiftright("origin.file_block_start", 8), 28)
    return text_df.select(
        F.col("origin.file_path").alias("file_name"),
        F.lit(table_name).alias("table_name"),
        F.to_date("origin.file_modification_time").alias("drop_date"),
        (split_start + F.monotonically_increasing_id() % (1 << 33) + 1).alias(
            "line_no"
        ),
        F.col("value").alias("line_text"),
    )


def read_lines(spark: SparkSession, folder: str, table_name: str = "") -> DataFrame:
    """Recursively read all files in a folder as numbered lines."""
    return number_lines(
        with_file_metadata(spark.read.options(**TEXT_OPTIONS).text(folder)), table_name
    )


def count_occurrences(text: Column | str, character: str) -> Column:
    """Count the occurrences of an ASCII character in a string column."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))


def _has_text(text_column: str) -> Column:
    return ~F.col(text_column).isin("", "\r")


def _toggles_quoting(text: Column | str) -> Column:
    return count_occurrences(text, '"') % 2 == 1


def assign_chunks(lines_df: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Add a `chunk` ID grouping about `block_lines` lines of one file without splitting records.

    If a block starts inside quotes, its lines through the closing quote are assigned to the block
    where the quote opened. A quote that is never closed does not merge blocks.
    """
    with_block_df = lines_df.withColumn(
        "block", F.floor(F.col("line_no") / block_lines)
    )
    toggling_line = F.when(_toggles_quoting("line_text"), F.col("line_no"))
    block_stats_df = with_block_df.groupBy(*FILE_KEY_COLUMNS, "block").agg(
        F.count(toggling_line).alias("toggles"),
        F.min(toggling_line).alias("closing_line"),
    )
    file_window = Window.partitionBy(*FILE_KEY_COLUMNS)
    preceding_window = file_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    last_toggling_block = F.max(F.when(F.col("toggles") > 0, F.col("block")))
    starts_in_quotes = F.sum("toggles").over(preceding_window) % 2 == 1
    has_closing_quote = F.col("block") <= last_toggling_block.over(file_window)
    opening_block = F.when(
        starts_in_quotes & has_closing_quote, last_toggling_block.over(preceding_window)
    )
    continuations_df = block_stats_df.select(
        *FILE_KEY_COLUMNS, "block", "closing_line", opening_block.alias("opening_block")
    )
    continuations_df = continuations_df.dropna(subset="opening_block")
    is_continuation = F.col("line_no") <= F.coalesce("closing_line", "line_no")
    chunk = F.coalesce(F.when(is_continuation, F.col("opening_block")), "block")
    joined_df = lookup_join(
        with_block_df,
        materialize(continuations_df),
        [*FILE_KEY_COLUMNS, "block"],
        "left",
    )
    return joined_df.select(*lines_df.columns, chunk.alias("chunk"))


def _group_lines_by_record(lines_df: DataFrame, block_lines: int) -> GroupedData:
    """Group lines by file, `chunk` and their record's `first_line`, in a single shuffle."""
    chunk_window = Window.partitionBy(*FILE_KEY_COLUMNS, "chunk").orderBy("line_no")
    running_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    starts_record = (F.sum("toggle").over(running_window) - F.col("toggle")) % 2 == 0
    return (
        assign_chunks(lines_df, block_lines)
        .withColumn("toggle", _toggles_quoting("line_text").cast("int"))
        .withColumn("start", F.when(starts_record, F.col("line_no")))
        .withColumn("first_line", F.max("start").over(running_window))
        .groupBy(*FILE_KEY_COLUMNS, "chunk", "first_line")
    )


def assemble_records(lines_df: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Return one row per non-empty record, with its file, `chunk`, `first_line` and text."""
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))
    record = F.array_join(sorted_lines["line_text"], "\n").alias("record")
    return (
        _group_lines_by_record(lines_df, block_lines)
        .agg(record)
        .where(_has_text("record"))
    )


def count_fields(lines_df: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Count the `fields` of each record that `assemble_records` yields, without shuffling text.

    A continuation line starts inside quotes, so its quoted and unquoted comma counts are swapped.
    """
    unquoted = F.regexp_replace("line_text", _QUOTED_TEXT + "?", "")
    counts_df = lines_df.where(_has_text("line_text")).withColumns(
        {
            "commas": count_occurrences("line_text", ","),
            "unquoted": F.regexp_count(unquoted, F.lit(",")),
        }
    )
    is_first_line = F.col("line_no") == F.col("first_line")
    delimiter_count = F.when(is_first_line, F.col("unquoted")).otherwise(
        F.col("commas") - F.col("unquoted")
    )
    return _group_lines_by_record(counts_df, block_lines).agg(
        (F.sum(delimiter_count) + 1).alias("fields")
    )


def _get_first_per_file(
    df: DataFrame, order_column: str, text_column: str
) -> DataFrame:
    candidate = F.struct(
        F.col(order_column).alias("header_line"), F.col(text_column).alias("header")
    )
    first_non_empty = F.min(F.when(_has_text(text_column), candidate))
    spans_lines = F.bool_or(
        _toggles_quoting(text_column) | F.contains(text_column, F.lit("\n"))
    )
    files_df = df.groupBy(*FILE_KEY_COLUMNS).agg(
        first_non_empty.alias("first"), spans_lines.alias("spans_lines")
    )
    return files_df.select(*FILE_KEY_COLUMNS, "first.*", "spans_lines")


def find_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's first record as `header_line` and `header`, or nulls if it has none.

    The header is the first non-empty line, found in one scan without shuffling the lines. Records
    are assembled only for files where that line ends inside quotes. `spans_lines` indicates whether
    the file has any multiline record. The result is checkpointed.
    """
    first_lines_df = materialize(_get_first_per_file(lines_df, "line_no", "line_text"))
    has_open_quote = _toggles_quoting("header").eqNullSafe(True)
    partial_headers_df = first_lines_df.where(has_open_quote).select(*FILE_KEY_COLUMNS)
    if partial_headers_df.isEmpty():
        return first_lines_df
    records_df = assemble_records(
        lookup_join(lines_df, partial_headers_df, FILE_KEY_COLUMNS, "left_semi")
    )
    assembled_headers_df = _get_first_per_file(records_df, "first_line", "record")
    return materialize(
        first_lines_df.where(~has_open_quote).unionByName(assembled_headers_df)
    )


def split_fields(record: Column | str) -> Column:
    """Split a record into unquoted fields. Empty fields become null."""

    def unquote(field: Column) -> Column:
        inner = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.nullif(
            F.when(field.startswith('"'), inner).otherwise(field), F.lit("")
        )

    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )
    return F.transform(fields, unquote)


def header_names(header: Column | str) -> Column:
    """Parse a header into lowercase, untrimmed column names. Empty names become null."""
    return F.transform(split_fields(header), lambda name: F.lower(name))


def parse_data_records(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Parse each record after the header into `fields`, joined to its file's row in `headers_df`.

    Access the fields with `field_at`. If there are no multiline records, no text is shuffled.
    """
    if headers_df.where("spans_lines").isEmpty():
        renames = {"line_no": "first_line", "line_text": "record"}
        records_df = lines_df.where(_has_text("line_text")).withColumnsRenamed(renames)
    else:
        records_df = assemble_records(lines_df)
    data_df = lookup_join(records_df, headers_df, FILE_KEY_COLUMNS).where(
        F.col("first_line") > F.col("header_line")
    )
    record = F.col("record")
    without_cr = F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)
    fields = F.when(record.contains('"'), split_fields(record)).otherwise(
        F.split(without_cr, ",")
    )
    # Wrap in a generator so each record is split only once, however many fields are accessed.
    return data_df.withColumn("fields", F.explode(F.array(fields)))


def field_at(position: Column | int) -> Column:
    """Return a field from `parse_data_records` by zero-based index, or null if empty or missing."""
    return F.nullif(F.get("fields", position), F.lit(""))


def parse_by_position(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse all files' records, mapping fields to `columns` by position and ignoring header names."""
    values = (field_at(index).alias(name) for index, name in enumerate(columns))
    return parse_data_records(lines_df, find_headers(lines_df)).select(*values)
