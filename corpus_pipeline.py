"""Turn raw documents into training tokens: clean, deduplicate, decontaminate, redact and encode.

Every stage takes a Spark session, the previous stage's output and the table directory.
All stages but the last preserve their input columns. Nulls, ties, duplicate rows and empty tables
are handled as documented by the stage's operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchflow.llm import byte_bpe
from matchflow.llm.columns import restore_columns, stash_columns
from matchflow.llm.decontamination import drop_contaminated
from matchflow.llm.quality_rules import filter_by_quality
from matchflow.llm.queries import token_digests
from matchflow.llm.secret_scan import redact_secrets
from matchflow.llm.simhash import drop_near_duplicates
from matchflow.llm.tables import read_benchmark, read_documents
from matchflow.scratch import materialize, release


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the lines and documents that fail the quality rules, including documents with null text."""
    return filter_by_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the lowest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs, shingle=3, radius=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with null or empty text are kept."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact every credential without dropping any documents."""
    return redact_secrets(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, the token count, and SHA-256 digests of the ids and the decoded text."""
    ranks = byte_bpe.read_ranks()
    decoded = byte_bpe.decode(
        byte_bpe.encode(stash_columns(docs, "doc_id", "text"), ranks), ranks
    )
    output_columns = ("token_ids", "n_tokens", "ids_sha256", "decoded_sha256")
    return restore_columns(
        decoded.select("*", *token_digests()), docs, *output_columns
    ).drop("text")


STAGES = [
    ("quality_rules", clean_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each output as Parquet in the shared folder."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs
