"""Five-stage pipeline that turns raw documents into a packed training sequence layout.

Each stage takes the Spark session, the previous stage's output, and the corpus directory.
All but the last return exactly ``DOCUMENT_COLUMNS``; a stage that modifies a text recomputes its
``n_chars``. Every stage handles nulls in any column, texts of any length, duplicate rows and
empty input, as documented by its underlying operator.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when, xxhash64

from starloom import scratch_scope, session_builder, write_table
from starloom.llm import (
    Tokenizer,
    assess_quality,
    dedup_lines,
    drop_near_duplicates,
    pack_documents,
    redact_secrets,
)
from starloom.llm.queries import corpus_table
from starloom.llm.runtime import materialize_steps

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_sound_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return assess_quality(docs).where("kept").select(*DOCUMENT_COLUMNS)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, dropping a document only if it had lines and all were removed."""

    def deduplicate(df: DataFrame) -> DataFrame:
        n_removed = col("n_copied_lines") + col("n_near_lines")
        return dedup_lines(df).where((n_removed == 0) | (n_removed < col("n_lines")))

    return _apply_text_transform(docs, deduplicate)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each group of near duplicates."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=3
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. No documents are dropped."""
    return _apply_text_transform(docs, redact_secrets)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Count each document's tokens and pack the documents into sequences."""
    return pack_documents(docs.withColumn("n_tokens", Tokenizer.load().count("text")))


STAGES = [
    ("quality_rules", keep_sound_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to storage."""
    docs = corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_steps(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder for the layout of the sequences")
    args = parser.parse_args(argv)
    with scratch_scope():
        layout = run(session_builder("corpus pipeline").getOrCreate(), args.corpus)
        write_table(layout, args.output)


def _apply_text_transform(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    transformed = transform(
        docs.select(*DOCUMENT_COLUMNS, xxhash64("text").alias("hash_before"))
    )
    text_changed = xxhash64("text") != col("hash_before")
    n_chars = when(text_changed, length("text")).otherwise(col("n_chars"))
    return transformed.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


if __name__ == "__main__":
    main()
