"""Incremental Bronze ingestion: load only the CSV files that no previous run has processed."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.plans.bronze import with_lineage
from chartmill.plans.dates import today_utc
from chartmill.plans.drop_zone import parse_one_batch
from chartmill.session import run_in_parallel
from chartmill.sources.csv_lines import TEXT_OPTIONS, number_lines, with_file_metadata
from chartmill.sources.lake import Lake
from chartmill.streaming.runner import StreamRunConfig

log = logging.getLogger(__name__)


def ingest_new_files(
    source: Lake,
    destination: Lake,
    table: str,
    ingestion_date: dt.date | None = None,
    *,
    written_at: dt.datetime | None = None,
) -> int:
    """Append a table's new files to one date's batch exactly once, then return the row count.

    Processed files are tracked in a checkpoint, so they can stay in the drop zone. Each file is
    split across tasks by size and parsed with its own header, so later files may reorder, add or
    omit columns. Adds the lineage columns and `run_no`, the table's 1-based run number.
    """
    if destination.batch_dates(table) and not destination.is_landed_incrementally(
        table
    ):
        raise ValueError(
            f"{table} is landed in batches, whose files would be landed again"
        )
    spark = source.spark
    folder = source.drop_folder(table)
    state_folder = destination.landing_folder(table)
    run_no = (destination.files.read_status(f"{state_folder}/run.json") or {}).get(
        "run_no", 0
    ) + 1
    destination.files.write_status(f"{state_folder}/run.json", {"run_no": run_no})
    batch_date = ingestion_date or today_utc()
    row_counts = []

    def process_batch(lines_df: DataFrame, batch_id: int) -> None:
        df = with_lineage(parse_one_batch(number_lines(lines_df)), folder, written_at)
        df = df.withColumn("run_no", F.lit(run_no))
        row_counts.append(destination.extend_batch(table, df, batch_date, batch_id))

    # The default maxFileAge would skip files more than a week older than the newest file.
    lines_stream = with_file_metadata(
        spark.readStream.options(maxFileAge="36500d", **TEXT_OPTIONS).text(folder)
    )
    run_config = StreamRunConfig(f"{state_folder}/checkpoint")
    run_config.start(
        spark, lines_stream.writeStream.foreachBatch(process_batch)
    ).awaitTermination()
    log.info("Run %s has landed %s new rows of %s", run_no, sum(row_counts), table)
    return sum(row_counts)


def land_all_new_files(
    source: Lake,
    destination: Lake,
    ingestion_date: dt.date | None = None,
    *,
    written_at: dt.datetime | None = None,
) -> dict[str, int]:
    """Run `ingest_new_files` for every drop zone table with a shared ingestion timestamp."""
    batch_date = ingestion_date or today_utc()
    timestamp = written_at or dt.datetime.now(dt.timezone.utc)

    def ingest_table(table: str) -> int:
        return ingest_new_files(
            source, destination, table, batch_date, written_at=timestamp
        )

    return run_in_parallel(source.spark, ingest_table, source.drop_tables())
