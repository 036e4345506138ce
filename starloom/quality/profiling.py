"""Exact column statistics, computed with a single scan of each column.

Columns with low combined cardinality, such as those of a dimension, can be passed as a group. Each
group is aggregated first, so only its distinct tuples are unpivoted into values.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    get,
    length,
    lit,
    stack,
    trim,
    try_divide,
    when,
    zeroifnull,
)

from starloom.functions.rows import weighted_mode, nested_literal, total
from starloom.operators.joins import union_all
from starloom.session import create_local_dataframe

ColumnGroups = Sequence[Sequence[str]]


def complete_column_groups(
    column_groups: ColumnGroups, columns: Sequence[str]
) -> ColumnGroups:
    """Return the given groups plus a single-column group for each ungrouped column."""
    grouped = {column for group in column_groups for column in group}
    return [*column_groups, *([column] for column in columns if column not in grouped)]


def profile_columns(df: DataFrame, column_groups: ColumnGroups = ()) -> DataFrame:
    """Profile each column as strings: null, blank and distinct counts, maximum length and mode."""
    value = col("value")
    frequency = col("value_rows")
    return (
        _value_counts(complete_column_groups(column_groups, df.columns), value_rows=df)
        .groupBy("column_name")
        .agg(
            total(frequency).alias("row_count"),
            total(frequency, where=value.isNull()).alias("null_rows"),
            total(frequency, where=trim(value) == "").alias("blank_rows"),
            count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
            weighted_mode(value, "value_rows").alias("top_value"),
            zeroifnull(F.max(when(value.isNotNull(), frequency))).alias("top_rows"),
        )
    )


def measure_distribution_drift(
    old_df: DataFrame, new_df: DataFrame, column_groups: ColumnGroups
) -> DataFrame:
    """Return added and removed value counts and the total variation distance for each column."""
    old_count = col("before")
    new_count = col("now")
    share_delta = try_divide(new_count, lit(new_df.count())) - try_divide(
        old_count, lit(old_df.count())
    )
    return (
        _value_counts(column_groups, before=old_df, now=new_df)
        .groupBy("column_name")
        .agg(
            count_if((old_count == 0) & (new_count > 0)).alias("new_values"),
            count_if((old_count > 0) & (new_count == 0)).alias("gone_values"),
            total(new_count, where=old_count == 0).alias("new_value_rows"),
            (F.sum(F.abs(share_delta)) / 2).alias("distance"),
        )
    )


def measure_functional_dependencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Measure the functional dependency of each ordered column pair where both are non-null.

    violating_rows is the minimum number of rows to remove for the dependency to hold; strength is
    the fraction that remains. The table is aggregated to distinct tuples before being exploded into
    column pairs.
    """
    determinant_counts = (
        _count_value_pairs(df, columns)
        .groupBy("determinant", "dependent", "given")
        .agg(F.sum("count").alias("all_rows"), F.max("count").alias("majority_rows"))
    )
    violation_count = col("all_rows") - col("majority_rows")
    pair_stats = determinant_counts.groupBy("determinant", "dependent").agg(
        F.sum("all_rows").alias("row_count"),
        count_if(violation_count > 0).alias("ambiguous_values"),
        F.sum(violation_count).alias("violating_rows"),
        (F.sum("majority_rows") / F.sum("all_rows")).alias("strength"),
    )
    all_pairs = create_local_dataframe(
        df.sparkSession,
        permutations(columns, 2),
        "determinant string, dependent string",
    )
    all_pair_stats = all_pairs.join(pair_stats, all_pairs.columns, "left")
    return all_pair_stats.fillna(0, ["row_count", "ambiguous_values", "violating_rows"])


def _count_value_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per value pair for each column pair, with the determinant's value in ``given``.

    Each column pair is counted once, and the counts are reused for both directions.
    """
    index_pairs = nested_literal(
        list(combinations(range(len(columns)), 2)), "array<array<int>>"
    )
    values = col("values")
    a_index = col("pair")[0]
    b_index = col("pair")[1]
    counts = (
        df.groupBy(*columns)
        .count()
        .select(
            "count",
            array(*(col(name).cast("string") for name in columns)).alias("values"),
        )
        .withColumn("pair", explode(index_pairs))
        .where(values[a_index].isNotNull() & values[b_index].isNotNull())
        .groupBy(a_index, values[a_index], b_index, values[b_index])
        .agg(F.sum("count"))
        .toDF("a", "a_value", "b", "b_value", "count")
    )
    a_name, b_name = (get(lit(list(columns)), index_column) for index_column in "ab")
    directions = stack(lit(2), a_name, b_name, "a_value", b_name, a_name, "b_value")
    return counts.select("count", directions.alias("determinant", "dependent", "given"))


def _value_counts(column_groups: ColumnGroups, **tables: DataFrame) -> DataFrame:
    """Count each table's rows per column_name and string value. Always includes a null entry."""
    combined_df = union_all(
        df.withColumn("_table", lit(name)) for name, df in tables.items()
    )
    count_exprs = [count_if(col("_table") == name).alias(name) for name in tables]
    unpivoted_dfs = [
        combined_df.groupBy(*group)
        .agg(*count_exprs)
        .select(*tables, *(col(column).cast("string") for column in group))
        .unpivot(list(tables), list(group), "column_name", "value")
        for group in column_groups
    ]
    columns = [(column,) for group in column_groups for column in group]
    nulls_df = create_local_dataframe(
        combined_df.sparkSession, columns, "column_name string"
    )
    sum_exprs = [total(name).alias(name) for name in tables]
    return (
        union_all([*unpivoted_dfs, nulls_df])
        .groupBy("column_name", "value")
        .agg(*sum_exprs)
    )
