"""Bronze layer: ingest raw CSV exports as strings, adding ingestion timestamp and source path."""

from __future__ import annotations

import datetime as dt
import logging
import re
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.plans.dates import today_utc
from chartmill.session import run_in_parallel
from chartmill.sources.csv_files import (
    SINGLE_LINE_DIALECT,
    Dialect,
    read_export,
    with_inferred_max_columns,
)
from chartmill.sources.lake import Lake
from chartmill.sources.schemas import EXPORTS, SOURCE_PATH, INGESTION_TIMESTAMP

log = logging.getLogger(__name__)


def with_lineage(
    df: DataFrame, source_path: str, written_at: dt.datetime | None = None
) -> DataFrame:
    """Add the ingestion timestamp, which is identical for all rows, and the source path."""
    timestamp = F.current_timestamp() if written_at is None else F.lit(written_at)
    return df.withColumns(
        {INGESTION_TIMESTAMP: timestamp, SOURCE_PATH: F.lit(source_path)}
    )


def run_bronze(
    source: Lake,
    destination: Lake,
    ingestion_date: dt.date | None = None,
    *,
    dialect: Dialect = SINGLE_LINE_DIALECT,
    tables: Sequence[str] = EXPORTS,
    written_at: dt.datetime | None = None,
) -> dict[str, int]:
    """Ingest all files in the drop zone as the batch for `ingestion_date` (default: today in UTC).

    Only that date's batch is overwritten, so passing a past date runs a backfill. Each file is read
    once unless a record exceeds the parser's column limit, and only multi-line files too large for
    one task are shuffled. Returns the number of rows written per table.
    """
    batch_date = ingestion_date or today_utc()

    def ingest_table(table: str, csv_dialect: Dialect) -> int:
        path = source.drop_folder(table)
        df = with_lineage(
            read_export(source.spark, path, csv_dialect), path, written_at
        )
        return destination.write_batch(table, df, batch_date)

    def ingest_with_retry(table: str) -> int:
        try:
            return ingest_table(table, dialect)
        except (Py4JJavaError, PySparkException) as error:
            if not re.search("MALFORMED_CSV_RECORD|TextParsingException", str(error)):
                raise
        log.warning(
            "A record of %s has very many fields; measuring them and starting again",
            table,
        )
        return ingest_table(
            table,
            with_inferred_max_columns(source.spark, source.drop_folder(table), dialect),
        )

    counts = run_in_parallel(source.spark, ingest_with_retry, tables)
    log.info("Bronze batch %s: %s", batch_date, counts)
    return counts
