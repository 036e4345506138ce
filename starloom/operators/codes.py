"""Dictionary encoding of repeated values to reduce shuffle size."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, count_distinct

from starloom.functions.rows import row_hash
from starloom.model import Dimension
from starloom.operators.joins import fits_in_bytes
from starloom.operators.slicing import number_stored_rows
from starloom.session import get_broadcast_bytes
from starloom.sources.scratch import spool


@dataclass(frozen=True)
class DictionaryEncoding:
    """A dictionary of materialized dimension ``members``, broadcastable and with unique hashes.

    Ids are assigned in value order, so encoding preserves row comparisons and sort order.
    """

    dimension: Dimension
    members: DataFrame

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace the dimension columns with their id. Rows must be from the dictionary's source."""
        columns = self.dimension.columns
        id_column = self.dimension.id_column
        start = df.columns.index(columns[0])
        end = start + len(columns)
        if df.dtypes[start:end] != self.members.select(*columns).dtypes:
            raise ValueError(
                f"{list(columns)} must follow each other, with the same types"
            )
        lookup_df = self.members.select(row_hash(columns).alias("_hash"), id_column)
        encoded_df = df.join(
            broadcast(lookup_df), row_hash(columns) == col("_hash"), "left"
        )
        return encoded_df.select(*df.columns[:start], id_column, *df.columns[end:])

    def decode(self, df: DataFrame, prefix: str) -> DataFrame:
        """Add the decoded columns. ``prefix`` applies to both the id and the decoded columns."""
        prefixed_df = self.members.toDF(
            *(prefix + column for column in self.members.columns)
        )
        return df.join(
            broadcast(prefixed_df), prefix + self.dimension.id_column, "left"
        )


def build_dictionary_encoding(
    df: DataFrame, dimension: Dimension
) -> DictionaryEncoding | None:
    """Build a dictionary for the dimension's columns, or return None if too large to broadcast.

    Ids are looked up by hash to avoid sending the string values to the encoding tasks, so a hash
    collision also returns None. String columns must use the default binary collation.
    """
    columns = dimension.columns
    distinct_df = spool(df.select(*columns).distinct())
    if not fits_in_bytes(distinct_df, get_broadcast_bytes(df.sparkSession)):
        return None
    value_count, hash_count = distinct_df.agg(
        count("*"), count_distinct(row_hash(columns))
    ).first()
    if hash_count < value_count:
        return None
    numbered_df = number_stored_rows(
        distinct_df, columns, dimension.id_column, count=value_count
    )
    return DictionaryEncoding(dimension, spool(numbered_df))
