"""Compute exact ranks and quantiles from value counts, without sorting entire groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnotnull,
    lit,
    shiftright,
    struct,
    zeroifnull,
)

from starloom.operators.joins import lookup_join
from starloom.sources.scratch import spool

_BLOCK_BITS = 12


def build_histogram(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Build a cumulative histogram of the non-null integer values in each group.

    value_rows is the value's frequency, rows_below counts the rows with a smaller value, and
    group_rows is the group total. Running sums are computed within blocks of 4,096 consecutive
    integers, then across the block totals.
    """
    block_keys = ["_group", "_block"]
    counts_df = spool(
        df.where(isnotnull(value_column))
        .groupBy(*keys, value_column)
        .agg(count("*").alias("value_rows"))
        .withColumns(
            {"_group": struct(*keys), "_block": shiftright(value_column, _BLOCK_BITS)}
        )
    )
    block_totals_df = counts_df.groupBy(*block_keys).agg(
        F.sum("value_rows").alias("block_rows")
    )
    block_offsets_df = block_totals_df.select(
        *block_keys,
        _sum_preceding("block_rows", ["_group"], "_block").alias("below_block"),
        F.sum("block_rows").over(Window.partitionBy("_group")).alias("group_rows"),
    )
    rows_below = col("below_block") + _sum_preceding(
        "value_rows", block_keys, value_column
    )
    return counts_df.join(block_offsets_df, block_keys).select(
        *keys, value_column, "value_rows", rows_below.alias("rows_below"), "group_rows"
    )


def quantile(value: Column, q: float) -> Column:
    """Return an aggregate expression for quantile ``q`` over ``build_histogram`` output.

    Interpolates linearly at position q * (n - 1), weighting each value by its share of the two
    adjacent positions.
    """
    position = q * (col("group_rows") - 1)
    first = col("rows_below")
    last = col("rows_below") + col("value_rows") - 1
    distance = greatest(first - position, position - last, lit(0.0))
    return F.sum(value * greatest(1 - distance, lit(0.0)))


def rank_descending(
    df: DataFrame, keys: Sequence[str], value_column: str, output_column: str
) -> DataFrame:
    """Add each row's descending rank in its group, with gaps after ties. Nulls get a null rank."""
    df = spool(df)
    rank = col("group_rows") - col("rows_below") - col("value_rows") + 1
    ranks_df = build_histogram(df, keys, value_column).select(
        *keys, value_column, rank.alias(output_column)
    )
    return lookup_join(
        df, spool(ranks_df), [*keys, value_column], "left", null_safe=True
    )


def _sum_preceding(value_column: str, keys: Sequence[str], order_by: str) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return zeroifnull(F.sum(value_column).over(window))
