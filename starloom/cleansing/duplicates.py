"""Deduplication and conflict detection for rows that share a key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct

from starloom.functions.rows import any_null, weighted_mode, null_count
from starloom.operators.skew import find_hot_keys


def deduplicate_by_completeness(df: DataFrame, key: str) -> DataFrame:
    """Return the row with the fewest nulls for each non-null key, with copy and version counts.

    Ties are broken by sorting on all columns. Values from different rows are never merged.
    Regular keys are shuffled once. Hot keys use two shuffles with map-side aggregation instead.
    """
    keyed_df = df.where(isnotnull(key))
    hot_keys = find_hot_keys(keyed_df, [key])
    if hot_keys is None:
        return _select_most_complete(keyed_df.repartition(key), key)
    regular_df, hot_df = hot_keys.split(keyed_df)
    return _select_most_complete(regular_df.repartition(key), key).unionByName(
        _select_most_complete(hot_df, key)
    )


def _select_most_complete(df: DataFrame, key: str) -> DataFrame:
    versions = df.groupBy(*df.columns).agg(count("*").alias("copies"))
    sort_key = struct(null_count(df.columns), struct(*df.columns).alias("row"))
    most_complete = versions.groupBy(key).agg(
        F.min(sort_key).alias("best"),
        F.sum("copies").alias("copies"),
        count("*").alias("versions"),
    )
    return most_complete.select("best.row.*", "copies", "versions")


def find_conflicting_values(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return keys with multiple distinct tuples of ``columns``, each with its most frequent tuple.

    Rows with a null in the key or any of ``columns`` are ignored. Ties go to the smallest tuple.
    """
    value_counts = df.where(~any_null([key, *columns])).groupBy(key, *columns).count()
    key_stats = value_counts.groupBy(key).agg(
        count("*").alias("variants"),
        F.sum("count").alias("row_count"),
        weighted_mode(struct(*columns), "count").alias("majority"),
        (F.sum("count") - F.max("count")).alias("dissenting_rows"),
    )
    conflicts = key_stats.where(col("variants") > 1)
    return conflicts.select(
        key, "variants", "row_count", "majority.*", "dissenting_rows"
    )
