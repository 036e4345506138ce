"""Shared operator helpers for reading document DataFrames and appending result columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

# Word delimiters: space and the control characters from tab to carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def sanitize_text(column: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def document_key(id_column: str, text_column: str) -> Column:
    """Build the composite key used to identify and sort documents.

    Documents are ordered by id, nulls last, with a hash of the text as the tiebreaker. Rows with
    the same id and hash are treated as the same document and get the same result.
    """
    return struct(
        isnull(id_column).alias("anonymous"),
        col(id_column).alias("id"),
        xxhash64(text_column).alias("text_hash"),
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that doesn't collide with any in ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(df: DataFrame, result: Column) -> DataFrame:
    """Append the fields of the struct ``result``, replacing any columns with the same names.

    The struct is expanded with a generator so that a downstream filter on one of its fields
    doesn't recompute it.
    """
    temp_column = unique_column_name(df, "result")
    struct_df = df.withColumn(temp_column, result)
    base_df = struct_df.drop(*struct_df.schema[temp_column].dataType.names)
    return base_df.select("*", inline(array(temp_column))).drop(temp_column)


def join_findings(
    docs: DataFrame, key: Column, findings: DataFrame, output_column: str
) -> DataFrame:
    """Left join ``findings`` on ``doc == key`` as struct ``output_column``, null if unmatched."""
    finding_structs = findings.select(struct("*").alias(output_column))
    return docs.join(finding_structs, key == col(output_column)["doc"], "left")
