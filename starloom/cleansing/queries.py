"""Cleansing queries over the tables in a registry directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.cleansing.duplicates import (
    find_conflicting_values,
    deduplicate_by_completeness,
)
from starloom.cleansing.linkage import link_records_without_id
from starloom.cleansing.recovery import impute_natural_keys, repair_points
from starloom.cleansing.spelling import cluster_spellings
from starloom.registry import Registry


def dedupe_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the extract on vehicle_id, keeping the most complete row for each vehicle."""
    return deduplicate_by_completeness(
        Registry(spark, data_dir).extract(), "vehicle_id"
    )


def vin_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return VIN prefixes with conflicting make, model or year, and their most frequent variant."""
    extract_df = Registry(spark, data_dir).extract()
    return find_conflicting_values(
        extract_df, "vin_number", ["make", "model", "model_year"]
    )


def city_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster city spellings per county and map each to the most frequent one in its cluster."""
    clusters_df = cluster_spellings(
        Registry(spark, data_dir).extract(), "city", ["state", "county"]
    )
    return clusters_df.withColumnRenamed("standard", "standard_city")


def vehicle_record_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link records of the same vehicle across the two extracts when an id is missing."""
    registry = Registry(spark, data_dir)
    return link_records_without_id(registry.prior_extract(), registry.extract())


def fact_recovered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows dropped from the fact table, with keys imputed by VIN prefix or census tract."""
    return impute_natural_keys(Registry(spark, data_dir).extract())


def vehicle_point_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing, invalid, swapped and mismatched points with their tract's majority point."""
    return repair_points(Registry(spark, data_dir).extract())
