"""Diff two extracts, or map surrogate keys between two versions of a dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, equal_null, isnotnull, isnull, struct, when

from starloom.functions.rows import names_where
from starloom.model import Dimension
from starloom.operators.codes import DictionaryEncoding, build_dictionary_encoding
from starloom.operators.selection import first_per_key
from starloom.session import concurrently


def deduplicate_by_key(
    extract: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return ``key`` and ``columns`` from the first row per non-null key, ordered by all columns.

    Columns after the last requested one cannot affect the result, so they are pruned.
    """
    sort_columns = extract.columns[: max(map(extract.columns.index, columns)) + 1]
    pruned = extract.where(isnotnull(key)).select(*dict.fromkeys([key, *sort_columns]))
    return first_per_key(pruned, [key]).select(key, *columns)


def join_extracts(
    old_df: DataFrame, new_df: DataFrame, key: str, columns: Sequence[str], how: str
) -> DataFrame:
    """Join the deduplicated extracts on ``key``, with ``columns`` in structs ``old`` and ``new``."""
    old, new = (
        deduplicate_by_key(extract, key, columns).select(
            key, struct(*columns).alias(side)
        )
        for side, extract in (("old", old_df), ("new", new_df))
    )
    return old.join(new, key, how)


def diff_extracts(
    old_df: DataFrame,
    new_df: DataFrame,
    key: str,
    label: str,
    column_groups: Sequence[Dimension] = (),
) -> DataFrame:
    """Return added, removed and changed keys, with ``changed_columns`` and the latest ``label``.

    ``column_groups`` optionally lists low-cardinality groups of adjacent columns to
    dictionary-encode. Each group costs an extra scan of its columns, and is then shuffled as a
    single number if its dictionary is small enough to broadcast. Encoding does not affect the
    result, provided the extracts do not change between scans.
    """
    columns = new_df.drop(key).columns
    encodings = _build_codebooks(old_df, new_df, column_groups)
    for encoding in encodings:
        old_df = encoding.encode(old_df)
        new_df = encoding.encode(new_df)

    compare_columns = new_df.drop(key).columns
    old, new = col("old"), col("new")
    mismatches = join_extracts(old_df, new_df, key, compare_columns, "full").where(
        ~old.eqNullSafe(new)
    )
    status = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    diff = mismatches.select(
        key,
        status.alias("status"),
        *(old[column].alias(f"_old_{column}") for column in compare_columns),
        *(new[column].alias(f"_new_{column}") for column in compare_columns),
    )
    for encoding in encodings:
        diff = encoding.decode(encoding.decode(diff, "_old_"), "_new_")

    changed_columns = names_where(
        {column: ~equal_null(f"_old_{column}", f"_new_{column}") for column in columns}
    )
    removed_label = when(col("status") == "removed", col(f"_old_{label}"))
    return diff.select(
        key,
        "status",
        when(col("status") == "changed", changed_columns).alias("changed_columns"),
        removed_label.otherwise(col(f"_new_{label}")).alias(label),
    )


def remap_ids(old_df: DataFrame, new_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return each member's ``old_id``, ``new_id`` and status (new, retired, renumbered or same)."""
    natural_key = struct(*dimension.columns).alias("key")
    joined = old_df.select(natural_key, col(dimension.id_column).alias("old_id")).join(
        new_df.select(natural_key, col(dimension.id_column).alias("new_id")),
        "key",
        "full",
    )
    status = (
        when(isnull("old_id"), "new")
        .when(isnull("new_id"), "retired")
        .when(col("old_id") == col("new_id"), "same")
        .otherwise("renumbered")
    )
    return joined.select("key.*", "old_id", "new_id", status.alias("status"))


def _build_codebooks(
    old_df: DataFrame, new_df: DataFrame, column_groups: Sequence[Dimension]
) -> list[DictionaryEncoding]:
    """Build a dictionary encoding over both extracts for each column group that can be encoded."""

    def build_encoding(group: Dimension) -> DictionaryEncoding | None:
        return build_dictionary_encoding(
            old_df.select(*group.columns).union(new_df.select(*group.columns)), group
        )

    return [
        encoding
        for encoding in concurrently(
            new_df.sparkSession, build_encoding, column_groups
        ).values()
        if encoding
    ]
