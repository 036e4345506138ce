"""Dense, deterministic ids for tables of any size.

``row_number()`` over an unpartitioned window sorts the whole table in one task. This module instead
range-partitions the table into sorted slices and numbers each in its own task. A row's id is its
position in the slice plus the row count of all preceding slices. This materializes a sorted copy,
so it is safe for any DataFrame. For an already materialized table, ``slicing`` avoids the copy.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from starloom.functions.rows import nested_literal
from starloom.sources.scratch import spool

SLICE_COLUMN = "_slice"
POSITION_COLUMN = "_place"

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_POSITION_BITS = 33


def assign_dense_id(
    df: DataFrame,
    id_column: str,
    order_by: Sequence[str] = (),
    *,
    first_id: int = 1,
    on_conflict: Literal["replace", "fail"] = "fail",
    slices: int | None = None,
) -> DataFrame:
    """Assign consecutive row ids in a bigint column.

    Rows are sorted by ``order_by``, then by the other columns from left to right, all ascending
    with nulls first, so the ids depend only on row values. If ``id_column`` already exists,
    ``"replace"`` includes its old values in the sort and then overwrites it in place. If it does
    not exist, it is appended.

    Unless the number of ``slices`` is given, Spark coalesces partitions by compressed size.
    Duplicate rows compress very well, so set it explicitly if there may be many duplicates.
    """
    if id_column in df.columns and on_conflict != "replace":
        raise ValueError(f"there is a column {id_column} already")
    non_id_columns = [column for column in df.columns if column != id_column]
    sliced_df = split_into_sorted_slices(
        df, total_order(order_by, df.columns), slices, keep=non_id_columns
    )
    numbered_df = sliced_df.withColumn(
        id_column, _slice_start_ids(sliced_df, first_id) + col(POSITION_COLUMN)
    )
    return numbered_df.select(*total_order(df.columns, [id_column]))


def split_into_sorted_slices(
    df: DataFrame,
    order_by: Sequence[str],
    slices: int | None = None,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Range-partition and sort ``df``, adding SLICE_COLUMN and a zero-based POSITION_COLUMN.

    ``keep`` selects the input columns to retain (all by default). Slices are roughly equal in size
    because long runs of equal rows are split by source partition. The result is materialized, since
    Spark samples the range boundaries and would pick different ones on each evaluation.
    """
    partition_args = [] if slices is None else [slices]
    return spool(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*partition_args, *order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .select(
            *(df.columns if keep is None else keep),
            spark_partition_id().alias(SLICE_COLUMN),
            row_index_in_partition().alias(POSITION_COLUMN),
        )
    )


def row_index_in_partition() -> Column:
    """Return each row's zero-based index within its partition."""
    return monotonically_increasing_id().bitwiseAND(2**_POSITION_BITS - 1)


def total_order(order_by: Sequence[str], columns: Sequence[str]) -> list[str]:
    """Return ``order_by`` plus the other columns as tie-breakers, so only identical rows tie."""
    return [*order_by, *(column for column in columns if column not in order_by)]


def _slice_start_ids(sliced_df: DataFrame, first_id: int) -> Column:
    """Look up each slice's first id in an array literal with one entry per shuffle partition."""
    if len(sliced_df.inputFiles()) == 1:
        return lit(first_id)
    sizes = dict(sliced_df.groupBy(SLICE_COLUMN).count().collect())
    preceding_sizes = (
        sizes.get(slice_id, 0) for slice_id in range(max(sizes, default=0))
    )
    first_ids = list(accumulate(preceding_sizes, initial=first_id))
    return get(nested_literal(first_ids, "array<bigint>"), SLICE_COLUMN)
