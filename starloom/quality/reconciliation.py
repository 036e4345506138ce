"""Reconciliation of a star schema against its source data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from starloom.functions.rows import row_hash, total
from starloom.model import Dimension, Star, StarSpec
from starloom.operators.facts import flatten
from starloom.operators.joins import fits_in_bytes
from starloom.session import get_broadcast_bytes


def reconcile(
    source_df: DataFrame,
    star: Star,
    spec: StarSpec,
    group_columns: Sequence[str],
    measure: str,
) -> DataFrame:
    """Compare the source with the denormalized star in both directions, ignoring the row id.

    Returns one row per ``group_columns`` group with row counts (source_rows, star_rows), counts of
    rows only in the source (missing_rows) or only in the star (extra_rows), and sums of ``measure``
    (source_total, star_total). Duplicates are counted. A single aggregation counts each distinct
    row on both sides, which avoids a full-row join.

    Where possible, surrogate ids are compared instead of natural keys to keep key strings out of
    the shuffle. A source row with no dimension match gets a null id, which matches no star row.
    """
    for dimension, dim_df in star.members.items():
        if _can_compare_by_id(source_df, dimension, dim_df):
            replaced_columns = {*dimension.columns} - {*group_columns, measure}
            source_df = _with_member_id(source_df, dimension, dim_df).drop(
                *replaced_columns
            )
    compare_columns = [column for column in source_df.columns if column != spec.row_id]
    combined_df = source_df.select(
        *compare_columns, lit(True).alias("_in_source")
    ).unionByName(
        flatten(star, "inner", keep_ids=True).select(
            *compare_columns, lit(False).alias("_in_source")
        )
    )
    row_counts = combined_df.groupBy(*compare_columns).agg(
        count_if("_in_source").alias("_source"),
        count_if(~col("_in_source")).alias("_star"),
    )
    source_count = col("_source")
    star_count = col("_star")
    return row_counts.groupBy(*group_columns).agg(
        total(source_count).alias("source_rows"),
        total(star_count).alias("star_rows"),
        total(source_count - star_count, where=source_count > star_count).alias(
            "missing_rows"
        ),
        total(star_count - source_count, where=star_count > source_count).alias(
            "extra_rows"
        ),
        total(source_count * col(measure)).alias("source_total"),
        total(star_count * col(measure)).alias("star_total"),
    )


def _can_compare_by_id(
    source_df: DataFrame, dimension: Dimension, dim_df: DataFrame
) -> bool:
    """Check that ids map one-to-one to natural keys and ``_with_member_id`` needs no shuffle.

    A corrupt dimension may have duplicate ids or keys, and equal values may hash differently if
    they are collated or differ in type. In those cases, rows must be compared by natural key.
    """
    source_dtypes = source_df.select(*dimension.columns).dtypes
    has_collation = any("collate" in dtype for _, dtype in source_dtypes)
    if has_collation or source_dtypes != dim_df.select(*dimension.columns).dtypes:
        return False
    if not fits_in_bytes(dim_df, get_broadcast_bytes(dim_df.sparkSession)):
        return False
    row_count, distinct_ids, distinct_hashes = dim_df.agg(
        count("*"),
        count_distinct(dimension.id_column),
        count_distinct(row_hash(dimension.columns)),
    ).first()
    return row_count == distinct_ids == distinct_hashes


def _with_member_id(
    df: DataFrame, dimension: Dimension, dim_df: DataFrame
) -> DataFrame:
    """Add each row's dimension member id, or null if there is no match.

    Joins on the key hash, then compares natural keys to rule out collisions. A single numeric join
    key uses far less task memory than the key strings.
    """
    natural_key = struct(*dimension.columns)
    key_hash = row_hash(dimension.columns)
    lookup_df = dim_df.select(key_hash, natural_key, dimension.id_column).toDF(
        "_hash", "_key", "_id"
    )
    joined_df = df.join(broadcast(lookup_df), key_hash == col("_hash"), "left")
    verified_id = when(natural_key == col("_key"), col("_id"))
    return joined_df.select(*df.columns, verified_id.alias(dimension.id_column))
