"""Pipeline that turns raw documents into training-ready token ids.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

`DATA_DIR` contains `documents.parquet` and `benchmark.parquet`. Each stage reads the persisted
output of the previous one, so losing an executor only recomputes part of one stage. All stages but
the last preserve the input columns, including extra columns of any name. Every stage processes
texts of any length without truncation and handles empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamtrace.llm import decontamination, duplicates, filters, privacy, tokens
from roamtrace.storage.scratch import create_scratch_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out short texts, repetitive texts, and outliers for their language and source.

    Null and empty texts are dropped. A null language or source forms its own group, thresholds
    are inclusive, and duplicate rows are either all kept or all dropped.
    """
    return filters.drop_low_quality(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per near-duplicate cluster.

    Clusters link fingerprints within a Hamming distance of four. Null and empty texts form one
    cluster. Rows with a null id are always kept.
    """
    return duplicates.drop_near_duplicates(docs, shingle_words=4, radius=4)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item of any length.

    Null and empty texts never match. Each row is checked independently, regardless of its id.
    """
    benchmark_df = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontamination.drop_contaminated(docs, benchmark_df)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute `n_chars`, preserving all rows including duplicates.

    A null text stays null and has a null `n_chars`.
    """
    masked_df = privacy.mask_personal_data(docs)
    return masked_df.withColumn("n_chars", F.length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, their `decoded` form and the token count `n_tokens`.

    A null or empty text has no tokens. Existing columns with these three names are overwritten.
    """
    encoded_df = tokens.encode_and_decode(docs).drop("text")
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", keep_uncontaminated),
    ("pii_masking", mask_personal_data),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents and return the output of the last stage.

    Each stage writes to a new directory named after it under `output_dir`, which defaults to a
    location in the shared checkpoint directory. Existing output is never overwritten.
    """
    output_dir = output_dir or create_scratch_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Prepare a corpus for training.")
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    session = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    run(session, arguments.data_dir, arguments.output_dir)
