"""Shared corpus utilities: table I/O, document IDs, deduplication and held-out folds."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.functions.rows import column
from chartmill.operators.skew import KeySet, lookup_join, estimate_size_bytes
from chartmill.session import default_settings, create_scratch_folder
from chartmill.settings import BROADCAST_BYTES, SHUFFLE_PARTITIONS, Setting

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_BUCKETS = Setting("spark.sql.sources.bucketing.maxBuckets", 100_000)
# Spark's minimum file split size.
MIN_SPLIT_BYTES = 4 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a file-backed table only if scanning it would leave half the cores idle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    is_small = (
        2 * size_bytes <= cores * MIN_SPLIT_BYTES and 2 * len(df.inputFiles()) <= cores
    )
    return df.repartition(cores) if is_small else df


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, which has at least the columns `doc_id` and `text`."""
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet in the shared scratch folder and read it back.

    Unlike a checkpoint, the result supports column pruning and its read parallelism scales with its
    size. The upstream shuffle files are no longer needed, so Spark deletes them immediately.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'table')}/rows"
    with default_settings(spark, {SHUFFLE_CLEANUP_CONF: "true"}):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def colocate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Bucket `docs` if needed, so that joining IDs to it on `doc_id` does not shuffle the text.

    If the full set of IDs can be broadcast, so can any subset, and `docs` is returned unchanged.
    Otherwise it is shuffled once into a bucketed table in the shared scratch folder. IDs must be
    unique.
    """
    spark = docs.sparkSession
    if estimate_size_bytes(docs.select("doc_id")) <= BROADCAST_BYTES.get(spark):
        return docs
    n_buckets = min(SHUFFLE_PARTITIONS.get(spark), MAX_BUCKETS.get(spark))
    table_name = f"chartmill_{uuid.uuid4().hex}"
    path = f"{create_scratch_folder(spark, 'buckets')}/rows"
    writer = docs.repartition(n_buckets, "doc_id").write.bucketBy(n_buckets, "doc_id")
    try:
        with default_settings(spark, {SHUFFLE_CLEANUP_CONF: "true"}):
            writer.saveAsTable(table_name, format="parquet", path=path)
        return spark.table(table_name)
    finally:
        # Bucketing metadata requires a catalog entry. The DataFrame stays valid after the drop.
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a row's `doc_id` hashes to `fold`. Null IDs belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def encode_utf8(text_col: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(column(text_col), F.lit("")).cast("binary")


def digest(text_col: str = "text") -> Column:
    """Return the SHA-256 digest of a text column, used to avoid shuffling the full text."""
    return F.unhex(F.sha2(encode_utf8(text_col), 256))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once per row.

    The optimizer may inline a column's expression at every reference. Inside a lambda, that would
    re-split a text once for each of its words.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Keep the row with the greatest text for each ID, dropping rows with a null ID.

    Duplicates are detected from the ID column alone, and only the duplicate rows are aggregated.
    """
    df = df.where(column(key).isNotNull())
    duplicate_keys = KeySet(df.groupBy(key).count().where("count > 1").select(key))
    if duplicate_keys.is_empty:
        return df
    row_struct = F.struct(*map(column, df.columns))
    max_row = F.max_by(
        row_struct, F.struct(column(text_col), F.to_json(row_struct))
    ).alias("_row")
    deduplicated = (
        duplicate_keys.inside(df, key).groupBy(key).agg(max_row).select("_row.*")
    )
    return duplicate_keys.outside(df, key).union(deduplicated)


def with_first_copy(digests: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add `first_copy`: the smallest key with the same `digest`, or null for a unique digest."""
    groups = digests.groupBy("digest").agg(
        F.min(key).alias("first_copy"), F.count("*").alias("n")
    )
    return lookup_join(
        digests, materialize(groups.where("n > 1").drop("n")), ["digest"], "left"
    )
