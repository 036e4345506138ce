"""Validation of key constraints that are declared but not enforced by Parquet or at load time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    shiftright,
    when,
    zeroifnull,
)

from starloom.functions.rows import any_null, total
from starloom.model import Dimension, Star, StarSpec
from starloom.operators.joins import union_all
from starloom.operators.numbering import assign_dense_id
from starloom.sources.scratch import spool


class StarIntegrityError(Exception):
    """A star schema has null or duplicate ids, duplicate natural keys or orphaned foreign keys."""


def find_key_violations(
    df: DataFrame, key_columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return null or duplicate key values with their row_count and any extra aggregates."""
    key_counts = _count_rows_per_key(df, key_columns, *extra_aggs)
    problem = when(any_null(key_columns), "null").when(col("row_count") > 1, "repeated")
    flagged_df = key_counts.select(
        *key_columns, problem.alias("problem"), *key_counts.columns[len(key_columns) :]
    )
    return flagged_df.where(isnotnull("problem"))


def summarize_key_violations(
    df: DataFrame, table_name: str, key_columns: Sequence[str]
) -> DataFrame:
    """Return one row with violation counts and whether the key is unique and non-null."""
    row_count = col("row_count")
    is_null = any_null(key_columns)
    summary = _count_rows_per_key(df, key_columns).agg(
        lit(table_name).alias("table_name"),
        lit(",".join(key_columns)).alias("key_column"),
        total(row_count).alias("row_count"),
        total(row_count, where=is_null).alias("null_rows"),
        count_if(~is_null).alias("distinct_keys"),
        count_if(~is_null & (row_count > 1)).alias("repeated_keys"),
        zeroifnull(F.max(when(~is_null, row_count))).alias("largest_group"),
    )
    return summary.withColumn(
        "holds", (col("null_rows") == 0) & (col("repeated_keys") == 0)
    )


def find_unmatched_ids(star: Star) -> DataFrame:
    """Return ids found only in the fact table (orphan) or a dimension (unused), with fact_rows."""

    def select_ids(df: DataFrame, dimension: Dimension, in_fact: bool) -> DataFrame:
        return df.select(
            lit(dimension.name).alias("dimension"),
            col(dimension.id_column).alias("member_id"),
            lit(in_fact).alias("in_fact"),
        )

    fact_ids = [select_ids(star.fact, dimension, True) for dimension in star.members]
    dim_ids = [
        select_ids(dim_df, dimension, False)
        for dimension, dim_df in star.members.items()
    ]
    problem = when(bool_and("in_fact"), "orphan").when(~bool_or("in_fact"), "unused")
    return (
        union_all(fact_ids + dim_ids)
        .groupBy("dimension", "member_id")
        .agg(problem.alias("problem"), count_if("in_fact").alias("fact_rows"))
        .where(isnotnull("problem"))
    )


def verify_star(star: Star, spec: StarSpec) -> dict[str, int]:
    """Validate key constraints and referential integrity, and return the row count per table.

    Raises ``StarIntegrityError`` on a violation. Natural keys must also be unique, since duplicates
    would fan out joins. Nulls in natural keys compare as equal.
    """
    summary_dfs = [
        summarize_key_violations(dim_df, dimension.name, [dimension.id_column])
        for dimension, dim_df in star.members.items()
    ]
    if spec.row_id:
        summary_dfs.append(
            summarize_key_violations(star.fact, spec.fact_name, [spec.row_id])
        )
    summaries = union_all(summary_dfs).collect()
    if invalid_tables := [
        summary.table_name for summary in summaries if not summary.holds
    ]:
        raise StarIntegrityError(f"ids are null or repeated in {invalid_tables}")
    if orphan := find_unmatched_ids(star).where(col("problem") == "orphan").first():
        raise StarIntegrityError(f"{orphan.dimension} has no member {orphan.member_id}")
    if invalid_tables := _find_dimensions_with_duplicates(star):
        raise StarIntegrityError(f"natural keys are repeated in {invalid_tables}")
    row_counts = {summary.table_name: summary.row_count for summary in summaries}
    return (
        row_counts if spec.row_id else {**row_counts, spec.fact_name: star.fact.count()}
    )


def find_id_gaps(
    df: DataFrame, id_column: str, label_column: str, block_bits: int = 16
) -> DataFrame:
    """Return the gaps in a sequence of unique ids, with label_before and label_after for each gap.

    Ids are partitioned into blocks of 2 ** ``block_bits`` values to find the start and end of each
    island of consecutive ids. Only these boundaries are sorted globally, which puts the end of each
    island directly before the start of the next.
    """
    row_id = col("id")
    block_window = Window.partitionBy(shiftright(row_id, block_bits)).orderBy(row_id)
    is_start = ~(lag(row_id).over(block_window) + 1).eqNullSafe(row_id)
    is_end = ~(lead(row_id).over(block_window) - 1).eqNullSafe(row_id)
    boundaries = (
        df.select(col(id_column).alias("id"), col(label_column).alias("label"))
        .withColumn("closes", array(when(is_start, False), when(is_end, True)))
        .withColumn("closes", explode("closes"))
        .where(isnotnull("closes"))
    )
    ordered_boundaries = assign_dense_id(
        spool(boundaries), "position", ["id", "closes"]
    )
    boundary_pairs = ordered_boundaries.groupBy(shiftright("position", 1)).agg(
        F.min(row_id).alias("before"),
        F.max(row_id).alias("after"),
        min_by("label", row_id).alias("label_before"),
        max_by("label", row_id).alias("label_after"),
    )
    gap_size = col("after") - col("before") - 1
    return boundary_pairs.where(gap_size > 0).select(
        (col("before") + 1).alias("gap_start"),
        (col("after") - 1).alias("gap_end"),
        gap_size.alias("missing"),
        "label_before",
        "label_after",
    )


def _find_dimensions_with_duplicates(star: Star) -> list[str]:
    key_counts = union_all(
        _count_rows_per_key(dim_df, dimension.columns).select(
            lit(dimension.name).alias("name"), "row_count"
        )
        for dimension, dim_df in star.members.items()
    )
    dims_with_duplicates = key_counts.where("row_count > 1").select("name").distinct()
    return sorted(name for (name,) in dims_with_duplicates.collect())


def _count_rows_per_key(
    df: DataFrame, key_columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    return df.groupBy(*key_columns).agg(count("*").alias("row_count"), *extra_aggs)
