"""Archive web pages as WARC records in seekable Zstandard bundles that support random access.

An archive is a folder with `bundles/*.warc.zst` and a Parquet `index` that maps each record ID to
its bundle, frame and offset within that frame. Each task attempt writes bundles under unique
names, and Spark commits the index rows of only one attempt. Readers go through the index, so
they never see orphaned files from a lost executor.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chartmill.llm.batches import SLICE_ROWS, Batches, map_batches, slices
from chartmill.llm.corpus import (
    digest,
    deduplicate_by_id,
    read_table,
    materialize,
    encode_utf8,
    with_first_copy,
)
from chartmill.llm.seekable import SeekableReader, SeekableWriter
from chartmill.llm.warc_records import (
    build_info_record,
    build_page_record,
    parse_page_record,
    record_id,
)
from chartmill.operators.skew import lookup_join
from chartmill.session import create_scratch_folder
from chartmill.settings import SHUFFLE_PARTITIONS
from chartmill.sources.files import HadoopFileSystem

INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "record_id": pa.string(),
        "url": pa.string(),
        "payload": pa.binary(),
    }
)

# Adjacent frames go to the same task, so it reads the bundle's seek table once for all of them.
FRAMES_PER_READ = 4

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           CASE WHEN strlen(html) >= 100 THEN min(page_id) OVER (PARTITION BY html) END AS original
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN original < page_id THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN original < page_id THEN original END AS refers_to
FROM payloads
"""


@dataclass(frozen=True)
class BundleFormat:
    """Frame and bundle sizes, compression level, and minimum payload size for revisit records."""

    frame_bytes: int = 1 << 18
    bundle_bytes: int = 1 << 30
    level: int = 3
    min_revisit_bytes: int = 100


def _resolve_bundle_uri(spark: SparkSession, folder: str) -> str:
    """Convert the bundle folder's Hadoop path to a URI that Arrow can open on the executors."""
    uri = quote(HadoopFileSystem(spark).qualified(f"{folder}/bundles"), safe=":/@")
    return uri.replace("s3a://", "s3://", 1)


def _write_bundles(
    pages: Iterator[dict[str, Any]],
    bundles_uri: str,
    date: str,
    bundle_format: BundleFormat,
) -> Iterator[dict[str, Any]]:
    """Stream pages into bundles, rolling over by size, and yield an index entry per page."""
    fs, bundles_dir = FileSystem.from_uri(bundles_uri)
    for first_page in pages:
        bundle = f"{uuid.uuid4().hex}.warc.zst"
        with fs.open_output_stream(
            f"{bundles_dir}/{bundle}", compression=None
        ) as stream:
            writer = SeekableWriter(
                stream, bundle_format.frame_bytes, bundle_format.level
            )
            writer.append(build_info_record(date, bundle))
            for page in chain([first_page], pages):
                record, page_id = build_page_record(date, **page), page["page_id"]
                frame, offset = writer.append(record)
                entry = (
                    record_id(date, page_id),
                    page_id,
                    bundle,
                    frame,
                    offset,
                    len(record),
                )
                yield dict(zip(INDEX_SCHEMA.names, entry))
                if stream.tell() >= bundle_format.bundle_bytes:
                    break
            writer.finish()


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: dt.datetime | None = None,
    bundle_format: BundleFormat = BundleFormat(),
) -> DataFrame:
    """Archive pages (integer `page_id`, `url`, `html`) in a new folder and return its index.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest ID gets a
    response record and the others get revisit records. Null HTML becomes an empty payload, and
    payloads are never split across frames. A missing URL becomes `about:blank`, and characters not
    allowed in a header are percent-encoded. Rows with a null ID are dropped, and duplicate IDs keep
    the row with the greatest `html`. Extra columns are ignored. Empty input produces an archive
    with no bundles.
    """
    spark = pages.sparkSession
    pages = pages.select(F.col("page_id").cast("long"), "url", "html")
    pages = deduplicate_by_id(pages, "page_id", "html")
    large_pages = pages.where(
        F.length(encode_utf8("html")) >= bundle_format.min_revisit_bytes
    )
    digests = materialize(large_pages.select("page_id", digest("html").alias("digest")))
    duplicates = with_first_copy(digests, "page_id").where("page_id > first_copy")
    revisits = materialize(
        duplicates.select("page_id", F.col("first_copy").alias("refers_to"))
    )
    records = lookup_join(pages, revisits, ["page_id"], "left")
    records = records.select(
        "page_id", "url", "refers_to", encode_utf8("html").alias("payload")
    )

    captured_utc = (captured_at or dt.datetime.now()).astimezone(dt.timezone.utc)
    bundles_uri = _resolve_bundle_uri(spark, folder)
    date = f"{captured_utc:%Y-%m-%dT%H:%M:%SZ}"

    def write(batches: Batches) -> Batches:
        rows = chain.from_iterable(batch.to_pylist() for batch in slices(batches))
        entries = _write_bundles(rows, bundles_uri, date, bundle_format)
        while chunk := list(islice(entries, SLICE_ROWS)):
            yield pa.RecordBatch.from_pylist(chunk, INDEX_SCHEMA)

    HadoopFileSystem(spark).make_folder(f"{folder}/bundles")
    map_batches(records, write, from_arrow_schema(INDEX_SCHEMA)).write.parquet(
        f"{folder}/index"
    )
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive's index of record locations."""
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(f"{folder}/index")


def fetch_records(folder: str, entries: DataFrame) -> DataFrame:
    """Read the records for the given index entries, decompressing only the frames they need.

    The result follows `RECORDS_SCHEMA`. Revisit records have a null `payload`; their content is
    stored with the page identified by `refers_to`.
    """
    bundles_uri = _resolve_bundle_uri(entries.sparkSession, folder)

    def fetch(batches: Batches) -> Batches:
        fs, bundles_dir = FileSystem.from_uri(bundles_uri)
        index_rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for bundle, bundle_entries in groupby(index_rows, itemgetter("bundle")):
            with fs.open_input_file(f"{bundles_dir}/{bundle}") as file:
                reader = SeekableReader(file)
                for frame_index, frame_entries in groupby(
                    bundle_entries, itemgetter("frame")
                ):
                    frame = reader.frame(frame_index)
                    records = (
                        frame[e["offset"] : e["offset"] + e["length"]]
                        for e in frame_entries
                    )
                    yield pa.RecordBatch.from_pylist(
                        list(map(parse_page_record, records)), RECORDS_SCHEMA
                    )

    num_partitions = SHUFFLE_PARTITIONS.get(entries.sparkSession)
    frame_group = F.col("frame") / FRAMES_PER_READ
    locations = entries.select("bundle", "frame", "offset", "length")
    partitioned = locations.repartition(
        num_partitions, "bundle", F.floor(frame_group)
    ).sortWithinPartitions(locations.columns)
    return map_batches(partitioned, fetch, from_arrow_schema(RECORDS_SCHEMA))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and return each record's metadata as read back from the bundles."""
    folder = create_scratch_folder(spark, "archive")
    records = fetch_records(
        folder, write_archive(read_table(spark, data_dir, "pages"), folder)
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
