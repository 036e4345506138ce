"""Build dimension tables from a flat source and extend existing ones incrementally."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, grouping, lit

from starloom.functions.rows import first_name_where
from starloom.model import Dimension
from starloom.operators.numbering import assign_dense_id
from starloom.operators.slicing import number_stored_rows
from starloom.sources.parquet import write_and_count
from starloom.sources.scratch import new_scratch_folder, spool


def build_dimension(source_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the distinct natural keys, including nulls, with ids from 1 in natural key order."""
    scratch_dir = new_scratch_folder(source_df.sparkSession, "members")
    members_df, count = write_and_count(
        source_df.select(*dimension.columns).distinct(), scratch_dir
    )
    return number_stored_rows(
        members_df, dimension.columns, dimension.id_column, count=count
    )


def build_dimensions(
    source_df: DataFrame, dimensions: Sequence[Dimension]
) -> dict[Dimension, DataFrame]:
    """Build several dimensions of one star schema in a single scan of ``source_df``.

    Until ids are assigned, all keys share one table, null-padded with the other dimensions'
    columns. A large dimension is therefore cheaper to build separately with ``build_dimension``.
    """
    if len(dimensions) < 2:
        return {
            dimension: build_dimension(source_df, dimension) for dimension in dimensions
        }
    grouping_sets = [dimension.columns for dimension in dimensions]
    grouped = source_df.groupingSets(
        grouping_sets, *(column for columns in grouping_sets for column in columns)
    )
    dimension_name = first_name_where(
        {dim.name: grouping(dim.columns[0]) == 0 for dim in dimensions}
    )
    keys_df = spool(grouped.agg(dimension_name.alias("_dimension")))
    counts = Counter(dict(keys_df.groupBy("_dimension").count().collect()))
    return {
        dimension: number_stored_rows(
            keys_df.where(col("_dimension") == dimension.name).select(
                *dimension.columns
            ),
            dimension.columns,
            dimension.id_column,
            count=counts[dimension.name],
        )
        for dimension in dimensions
    }


def build_new_members(
    source_df: DataFrame, dimension: Dimension, existing_df: DataFrame
) -> DataFrame:
    """Return the natural keys missing from ``existing_df``, numbered in order after its max id."""
    source_keys_df = source_df.select(*dimension.columns, lit(False).alias("_stored"))
    existing_keys_df = existing_df.select(
        *dimension.columns, lit(True).alias("_stored")
    )
    new_keys_df = (
        source_keys_df.unionByName(existing_keys_df)
        .groupBy(*dimension.columns)
        .agg(F.max("_stored").alias("_stored"))
        .where(~col("_stored"))
        .drop("_stored")
    )
    first_id = get_next_id(existing_df, dimension.id_column)
    return assign_dense_id(new_keys_df, dimension.id_column, first_id=first_id)


def get_next_id(df: DataFrame, id_column: str) -> int:
    """Return the maximum id plus 1, or 1 if the table is empty."""
    return (df.agg(F.max(id_column)).first()[0] or 0) + 1
