"""Turn raw documents into token ids for training: filter, deduplicate, decontaminate, encode.

Each stage consumes the previous stage's output. All but the last preserve their input columns.
Every stage accepts nulls, empty and very long texts, duplicate rows, extra columns and empty input;
see each stage's docstring for how they are handled.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from chartmill.llm.corpus import read_table, repartition_if_small
from chartmill.llm.decontamination import drop_contaminated
from chartmill.llm.near_duplicates import drop_near_duplicates
from chartmill.llm.pieces import UnigramModel, encode_documents
from chartmill.llm.quality_rules import drop_low_quality, fit_likelihood_ratio
from chartmill.llm.repeats import drop_repeats
from chartmill.session import get_session, create_scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, too short, repetitive, or unlike those marked trusted in `labels`.

    Each row is evaluated on its text alone. Without trusted documents, only count-based rules apply.
    """
    return drop_low_quality(
        docs, fit_likelihood_ratio(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster.

    Rows are deduplicated by ID. Rows with a null ID or no words are kept.
    """
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of each 200-byte passage, and drop rows left empty.

    Rows are deduplicated by ID. Rows with a null ID, or with null or empty text, are unchanged.
    """
    return drop_repeats(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a `benchmark` item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token IDs: an empty array for empty text, null for null text."""
    passthrough_columns = [name for name in docs.columns if name != "text"]
    return encode_documents(docs, UnigramModel.load(spark), keep=passthrough_columns)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", remove_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, writing each result as Parquet to shared scratch storage."""
    scratch_dir = create_scratch_folder(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, repartition_if_small(docs), sf_dir).write.parquet(
            f"{scratch_dir}/{name}"
        )
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder of documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(get_session("corpus pipeline"), arguments.data).write.parquet(arguments.output)
