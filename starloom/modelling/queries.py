"""Dimensional modelling queries over the tables in a registry directory."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.modelling.bridge import write_provider_bridge
from starloom.modelling.losses import find_dropped_rows
from starloom.operators.dimensions import build_dimension
from starloom.operators.facts import derive_star, flatten, resolve_members
from starloom.operators.numbering import total_order
from starloom.operators.slicing import number_stored_rows
from starloom.registry import (
    EXTRACT_COLUMNS,
    LOCATION,
    UTILITY,
    VEHICLE_STAR,
    VEHICLE_TYPE,
    Registry,
)
from starloom.sources.scratch import new_scratch_folder


def dim_vehicle_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vehicle type dimension, with ids in natural key order (make, model, etc.)."""
    return build_dimension(Registry(spark, data_dir).extract(), VEHICLE_TYPE)


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension, with ids ordered by county, city, state and postal code."""
    return build_dimension(Registry(spark, data_dir).extract(), LOCATION)


def dim_electric_utility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the electric utility dimension, with ids ordered by name."""
    return build_dimension(Registry(spark, data_dir).extract(), UTILITY)


def vehicle_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the extract's rows from 1 in VIN order, keeping the source id for lineage."""
    extract_df = Registry(spark, data_dir).extract()
    renamed_df = extract_df.withColumnRenamed("vehicle_id", "source_vehicle_id")
    sort_columns = total_order(VEHICLE_STAR.row_order, renamed_df.columns)
    numbered_df = number_stored_rows(renamed_df, sort_columns, "vehicle_id")
    return numbered_df.select(*EXTRACT_COLUMNS, "source_vehicle_id")


def fact_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vehicle fact table, dropping rows with a null in a natural key."""
    return derive_star(Registry(spark, data_dir).extract(), VEHICLE_STAR).fact


def fact_keep_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vehicle fact table with null-safe joins, keeping every row of the extract."""
    spec = replace(VEHICLE_STAR, null_keys="match")
    return derive_star(Registry(spark, data_dir).extract(), spec).fact


def fact_lost_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract rows dropped from the vehicle fact table, with the reasons."""
    return find_dropped_rows(
        Registry(spark, data_dir).extract(), VEHICLE_STAR
    ).withColumnsRenamed(
        {
            "lost_by_vehicletype": "lost_by_type",
            "lost_by_electricutility": "lost_by_utility",
        }
    )


def fact_lookup_existing_dims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each extract row's ids in the staged dimensions and count the unresolved ones."""
    registry = Registry(spark, data_dir)
    return resolve_members(registry.extract(), registry.staged_star().members).select(
        "vin_number",
        col("vehicle_id").alias("source_vehicle_id"),
        *VEHICLE_STAR.id_columns,
        "unresolved",
    )


def star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the staged star schema, with null attributes for unmatched foreign keys."""
    flat_df = flatten(Registry(spark, data_dir).staged_star())
    return flat_df.select("vehicle_id", *flat_df.drop("vehicle_id").columns)


def utility_provider_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the provider dimension and return the weighted utility-to-provider bridge table."""
    utilities_df = dim_electric_utility(spark, data_dir)
    return write_provider_bridge(utilities_df, new_scratch_folder(spark, "providers"))
