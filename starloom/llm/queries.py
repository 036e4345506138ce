"""Queries that run each operator on a corpus directory and summarize it as counts and digests.

The digests allow comparing runs across versions or tools without storing the full output.
The directory contains ``documents``, ``embeddings`` and ``conversations`` as ``<table>.parquet``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.llm.bpe import Tokenizer, ids_as_bytes
from starloom.llm.chat import INSTRUCTION_FORMAT, format_conversations
from starloom.llm.line_dedup import dedup_lines
from starloom.llm.neighbours import VectorIndex
from starloom.llm.packing import pack_documents
from starloom.llm.pii import find_pii
from starloom.llm.quality import assess_quality
from starloom.llm.secret_scan import find_secrets
from starloom.llm.simhash import simhash_groups
from starloom.llm.substring_dedup import dedup_substrings
from starloom.sources.filesystem import join_path
from starloom.sources.parquet import read_table

BASE_PII = ("email", "ip", "card", "phone")
BASE_SECRETS = ("assign", "access", "hex")
QUERY_EVERY = 100

_CONVERSATION_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, join_path(data_dir, f"{name}.parquet"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the base kinds."""
    pii_df = find_pii(corpus_table(spark, data_dir, "documents"))
    return pii_df.select("doc_id", *_span_report(col("pii"), BASE_PII))


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each conversation's turns and loss mask, parsed from its formatted text."""
    return conversation_digests(corpus_table(spark, data_dir, "conversations"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line from the documents."""
    return dedup_lines(
        corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer = Tokenizer.load()
    encoded_df = corpus_table(spark, data_dir, "documents").select(
        "doc_id", tokenizer.encode("text")["token_ids"].alias("ids")
    )
    return encoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(ids_as_bytes("ids"), 256).alias("ids_sha256"),
        sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document's tokens to training sequences of 512 to 8,192 tokens."""
    docs = corpus_table(spark, data_dir, "documents")
    return pack_documents(docs.withColumn("n_tokens", Tokenizer.load().count("text")))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest other embeddings for each embedding whose id is divisible by 100."""
    embeddings = corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.where(col("vec_id") % QUERY_EVERY == 0)
    return VectorIndex.build(embeddings).search(queries)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics and whether it passes the rules."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    base_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    return assess_quality(docs).select(
        "doc_id",
        *base_columns,
        "kept",
        "covered_fraction",
        "longest_repeat",
        "failed_rule",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return each document's removal counts and output digest."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return dedup_substrings(docs).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest for plaintext base kinds."""

    def prefix_encoded_kind(secret: Column) -> Column:
        prefix = when(size(secret["encodings"]) > 0, "encoded")
        return secret.withField("kind", concat_ws("_", prefix, secret["kind"]))

    secrets_df = find_secrets(corpus_table(spark, data_dir, "documents"))
    spans = transform("secrets", prefix_encoded_kind)
    return secrets_df.select("doc_id", *_span_report(spans, BASE_SECRETS))


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component.

    Documents are connected when their fingerprints are within Hamming distance 3.
    """
    groups = simhash_groups(corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then parse and hash the output so turns and loss masks can be verified.

    Each conversation must be hashed in order. Only multi-part conversations are shuffled for this,
    and their parts are streamed rather than collected in memory.
    """
    parts = format_conversations(turns, INSTRUCTION_FORMAT)
    single_part_df = parts.where(col("n_parts") == 1)
    multi_part_df = parts.where(col("n_parts") > 1)
    ordered_df = single_part_df.union(
        multi_part_df.repartition("conv_id").sortWithinPartitions("conv_id", "part_no")
    )
    return ordered_df.mapInArrow(
        _digest_batches, from_arrow_schema(_CONVERSATION_DIGEST_SCHEMA)
    )


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    digests = (
        _digest_conversation(*conversation)
        for conversation in groupby(parts, itemgetter("conv_id"))
    )
    for rows in batched(digests, 10_000):
        yield pa.record_batch(
            [*map(list, zip(*rows))], schema=_CONVERSATION_DIGEST_SCHEMA
        )


def _digest_conversation(conv_id: int | None, parts: Iterable[dict[str, Any]]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in INSTRUCTION_FORMAT.read_turns(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = INSTRUCTION_FORMAT.unescape(
                part["text"][span["start"] : span["end"]]
            )
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _span_report(spans: Column, kinds: Sequence[str]) -> list[Column]:
    base_spans = F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def count_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(span_array: Column) -> Column:
        labels = transform(
            span_array, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(labels, ",")

    counts = [count_spans(kind).alias(f"n_{kind}") for kind in kinds]
    return [
        *counts,
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
