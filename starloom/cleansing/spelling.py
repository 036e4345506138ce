"""Cluster the spelling variants of a name without pairwise comparison.

Two distinct strings have edit distance 1 if and only if they share a pattern: a prefix, at most one
wildcard character, and a suffix. Each spelling is exploded into its patterns, and spellings that
share one are linked to the lowest node id among them. The number of patterns is linear in the total
length of the spellings rather than quadratic in their count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    left,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    sha2,
    substr,
    trim,
    upper,
    when,
)

from starloom.functions.rows import any_null, weighted_mode
from starloom.operators.components import label_connected_components
from starloom.operators.joins import lookup_join
from starloom.session import get_shuffle_partitions
from starloom.sources.scratch import spool

# Patterns at least as long as a SHA-256 hex digest are hashed before the shuffle.
_DIGEST_LENGTH = 64


def cluster_spellings(
    df: DataFrame, column: str, blocking_keys: Sequence[str]
) -> DataFrame:
    """Cluster the spellings of ``column`` within each combination of ``blocking_keys``.

    Spellings are trimmed and uppercased. A cluster is connected by chains of single-character
    insertions, deletions or substitutions. Each spelling is returned with its ``row_count`` and its
    cluster's ``standard`` (most frequent) spelling and ``group_size``.
    """
    raw_counts_df = (
        df.where(~any_null(blocking_keys)).groupBy(*blocking_keys, column).count()
    )
    spellings_df = spool(
        raw_counts_df.where(trim(column) != "")
        .groupBy(*blocking_keys, upper(trim(column)).alias("spelling"))
        .agg(F.sum("count").alias("row_count"))
        .withColumn("node", monotonically_increasing_id())
    )
    labeled_df = spool(
        label_connected_components(
            spellings_df,
            "node",
            _single_edit_edges(spellings_df, blocking_keys),
            "group",
        )
    )
    clusters_df = labeled_df.groupBy("group").agg(
        weighted_mode("spelling", "row_count").alias("standard"),
        count("*").alias("group_size"),
    )
    return lookup_join(labeled_df, clusters_df, ["group"]).drop("node", "group")


def _single_edit_edges(
    spellings_df: DataFrame, blocking_keys: Sequence[str]
) -> DataFrame:
    """Build edges that connect spellings one edit apart.

    The number of spellings that match any one pattern is bounded by the size of the alphabet.
    """
    text = col("spelling")
    prefix_length = col("head")
    skip_length = col("skipped")
    remainder = concat(
        left(text, prefix_length), substr(text, prefix_length + skip_length + 1)
    )
    is_short = col("length") - skip_length < _DIGEST_LENGTH
    patterns_df = (
        _filter_by_similar_length(spellings_df, blocking_keys)
        .repartition(get_shuffle_partitions(spellings_df.sparkSession), "node")
        .withColumn("skipped", explode(lit([0, 1])))
        .withColumn("head", explode(sequence(lit(0), length(text) - skip_length)))
        .withColumn("rest", when(is_short, remainder).otherwise(sha2(remainder, 256)))
    )
    min_node = F.min("node").over(Window.partitionBy("rest", "head", *blocking_keys))
    return patterns_df.select("node", min_node.alias("first"))


def _filter_by_similar_length(
    spellings_df: DataFrame, blocking_keys: Sequence[str]
) -> DataFrame:
    """Drop spellings whose length isn't within 1 of another's, e.g. free text in a name field."""
    with_length_df = spellings_df.withColumn("length", length("spelling"))
    candidate_length = explode(sequence(col("length") - 1, col("length") + 1)).alias(
        "length"
    )
    length_counts_df = (
        with_length_df.select(*blocking_keys, candidate_length)
        .groupBy(*blocking_keys, "length")
        .count()
    )
    return lookup_join(
        with_length_df,
        length_counts_df.where(col("count") > 1),
        [*blocking_keys, "length"],
        "left_semi",
    )
