"""Repair a stored star schema without its source data, preserving every fact row."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    struct,
    trim,
    upper,
    zeroifnull,
)
from pyspark.sql.types import StringType

from starloom.functions.rows import weighted_mode
from starloom.model import Dimension, Star, StarSpec
from starloom.operators.joins import lookup_join, union_all
from starloom.plans.star_build import write_star_marker, table_folder
from starloom.quality.keys import verify_star
from starloom.session import concurrently
from starloom.sources.filesystem import join_path, glob
from starloom.sources.parquet import write_table
from starloom.sources.scratch import scratch_scope, spool


def repair_star(star: Star, spec: StarSpec, output: str) -> Star:
    """Write a repaired copy of ``star`` to the new folder ``output``, and return the written star.

    Each orphan foreign key gets a placeholder member with null attributes. Members that differ
    only in case or surrounding spaces are merged into the one with the most fact rows, with ties
    broken by the smallest id. Foreign keys are remapped to the surviving members, and
    ``ids_changed`` counts the remapped keys in each fact row. The ``id_map`` table maps deleted
    ids to surviving ids. The copy is marked complete once its keys are verified.
    """
    spark = star.fact.sparkSession
    if glob(spark, join_path(output, "*")):
        raise FileExistsError(
            f"{output} isn't empty, and may hold the only copy of a star"
        )
    with scratch_scope():
        resolved_members = concurrently(
            spark,
            lambda dimension: _assign_survivor_ids(star, dimension),
            spec.dimensions,
        )
        id_maps = (
            _build_id_map(resolved_members[dimension], dimension)
            for dimension in spec.dimensions
        )
        id_map = write_table(union_all(id_maps), join_path(output, "id_map"))

        def write_survivors(dimension: Dimension) -> DataFrame:
            survivors = resolved_members[dimension].where(
                col(dimension.id_column) == col("_survivor")
            )
            columns = star.members[dimension].columns
            return write_table(
                survivors.select(columns), table_folder(output, dimension.name)
            )

        members = concurrently(spark, write_survivors, spec.dimensions)
        fact = write_table(
            _remap_foreign_keys(star.fact, spec, id_map),
            table_folder(output, spec.fact_name),
        )
    verify_star(Star(fact, members), spec)
    write_star_marker(spark, output, complete=True)
    return Star(fact, members)


def _assign_survivor_ids(star: Star, dimension: Dimension) -> DataFrame:
    """Return all members and orphan ids, each with its surviving id in ``_survivor``."""
    members = star.members[dimension]
    id_column = dimension.id_column

    def normalize_column(name: str) -> Column:
        is_string = isinstance(members.schema[name].dataType, StringType)
        return (upper(trim(name)) if is_string else col(name)).alias(name)

    fact_counts = star.fact.groupBy(id_column).agg(count("*").alias("_rows"))
    candidates = spool(
        members.join(fact_counts, id_column, "full").withColumns(
            {
                "_rows": zeroifnull("_rows"),
                "_key": struct(*map(normalize_column, dimension.columns)),
            }
        )
    )
    survivors = candidates.groupBy("_key").agg(
        weighted_mode(id_column, "_rows").alias("_survivor")
    )
    return spool(lookup_join(candidates, survivors, ["_key"]))


def _build_id_map(resolved_members: DataFrame, dimension: Dimension) -> DataFrame:
    return resolved_members.where(col(dimension.id_column) != col("_survivor")).select(
        lit(dimension.name).alias("dimension"),
        col(dimension.id_column).alias("deleted_id"),
        col("_survivor").alias("surviving_id"),
    )


def _remap_foreign_keys(
    fact: DataFrame, spec: StarSpec, id_map: DataFrame
) -> DataFrame:
    new_id_columns = {column: f"_new_{column}" for column in spec.id_columns}
    joined = fact
    for dimension in spec.dimensions:
        dimension_map = id_map.where(col("dimension") == dimension.name).drop(
            "dimension"
        )
        column = dimension.id_column
        joined = lookup_join(
            joined,
            dimension_map.toDF(column, new_id_columns[column]),
            [column],
            "left",
            skewed_like=fact,
        )
    ids_changed = reduce(
        add,
        (isnotnull(new_column).cast("int") for new_column in new_id_columns.values()),
        lit(0),
    )
    remapped_ids = {
        column: coalesce(new_column, column)
        for column, new_column in new_id_columns.items()
    }
    return joined.withColumns({**remapped_ids, "ids_changed": ids_changed}).drop(
        *new_id_columns.values()
    )
