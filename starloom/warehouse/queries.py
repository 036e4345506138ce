"""Warehouse load queries over the staged star schema in a registry directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.registry import STAGED_DIMENSIONS, STAGED_FACT, Registry
from starloom.sources.stage import Stage
from starloom.warehouse.catalog import TableSpec, Warehouse
from starloom.warehouse.loading import load_tables, load_with_rejects, build_report_df
from starloom.warehouse.matching import detect_schema_drift
from starloom.warehouse.tables import DIMENSION_TABLES, CENSUS_TRACT_RENAMES, VEHICLES


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate the four typed tables from their stages, keeping every row; return vehicles."""
    warehouse = Warehouse.in_scratch(spark)
    load_tables(warehouse, _get_table_stages(Registry(spark, data_dir)))
    return warehouse.table(VEHICLES.name)


def warehouse_load_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each of the four tables only if all its values convert, and return the load reports."""
    stages = _get_table_stages(Registry(spark, data_dir))
    return build_report_df(
        spark, load_tables(Warehouse.in_scratch(spark), stages, "abort").values()
    )


def load_with_renames_and_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load vehicles with their census tract, rejecting rows with a non-numeric district."""
    stage = _get_table_stages(Registry(spark, data_dir))[VEHICLES]
    return load_with_rejects(
        Warehouse.in_scratch(spark), VEHICLES, stage, CENSUS_TRACT_RENAMES
    )


def load_schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in the staged fact table and how many values a load would lose."""
    return detect_schema_drift(
        Registry(spark, data_dir).table(STAGED_FACT), VEHICLES.schema
    )


def _get_table_stages(registry: Registry) -> dict[TableSpec, Stage]:
    stage_names = {
        DIMENSION_TABLES[dimension]: name
        for dimension, name in STAGED_DIMENSIONS.items()
    }
    return {
        table: Stage(registry.path(name), "parquet")
        for table, name in {VEHICLES: STAGED_FACT, **stage_names}.items()
    }
