"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory with the labels and benchmark tables.
All stages but the last preserve the input columns, including extra ones. Every stage accepts an empty DataFrame,
processes texts without truncation, and documents how it handles nulls and duplicate rows.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlens.llm.decontamination import drop_leaks
from walletlens.llm.jobs import load_tokenizer, quality_rules
from walletlens.llm.line_dedup import remove_duplicate_chunks
from walletlens.llm.quality import drop_low_quality
from walletlens.llm.rows import unique_column_name
from walletlens.llm.simhash import drop_near_duplicates
from walletlens.llm.tables import BENCHMARK, DOCUMENTS
from walletlens.session import build_session
from walletlens.workspace import resolve_output_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter rows independently with a quality classifier trained on the labels table. Null text counts as empty."""
    return drop_low_quality(docs, quality_rules(spark, sf_dir))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate line chunks and recompute ``n_chars`` for the modified documents.

    No rows are dropped. Duplicate rows, and texts that are null or become empty, are handled by the next stage.
    """
    removed_col = unique_column_name(docs, "removed_lines")
    n_chars = F.when(F.col(removed_col) > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return (
        remove_duplicate_chunks(docs, count_col=removed_col)
        .withColumn("n_chars", n_chars)
        .drop(removed_col)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each SimHash group. Null and empty texts form a single group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows are checked independently; null texts are kept."""
    return drop_leaks(docs, BENCHMARK.read(spark, sf_dir))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``lossless`` (whether decoding reproduces the text).

    No rows are dropped, and a null text yields no tokens. Existing columns with those three names are overwritten.
    """
    decoded_col = unique_column_name(docs, "decoded")
    return (
        load_tokenizer()
        .round_trip(docs, decoded_col=decoded_col)
        .withColumn("n_tokens", F.size("token_ids").cast("bigint"))
        .withColumn("lossless", F.col(decoded_col) == F.coalesce("text", F.lit("")))
        .drop("text", decoded_col)
    )


STAGES = [
    ("quality", keep_good_text),
    ("line_dedup", cut_repeated_passages),
    ("near_dedup", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("tokenization", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents table, writing each result as Parquet to a new directory named for the stage."""
    output_root = resolve_output_dir(spark, output_dir)
    docs = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{output_root}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{output_root}/{name}")
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the pipeline and print the document count after each stage."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="a new folder for the results of the stages")
    options = parser.parse_args(arguments)
    spark = build_session()
    run(spark, options.data_dir, options.output_dir)
    for name, _ in STAGES:
        print(name, spark.read.parquet(f"{options.output_dir}/{name}").count())


if __name__ == "__main__":
    main()
