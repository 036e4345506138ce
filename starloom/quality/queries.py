"""Data quality checks and profiling queries for the tables in a registry directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.joins import union_all
from starloom.plans.star_build import write_star
from starloom.quality.estimates import estimate_cardinalities, estimate_frequent_values
from starloom.quality.feed import summarize_feed_health, find_unexpected_changes
from starloom.quality.keys import (
    find_id_gaps,
    summarize_key_violations,
    find_key_violations,
    find_unmatched_ids,
)
from starloom.quality.profiling import (
    measure_functional_dependencies,
    measure_distribution_drift,
    profile_columns,
)
from starloom.quality.reconciliation import reconcile
from starloom.quality.rules import EXTRACT_RULES, build_rule_report
from starloom.registry import STAGED_DIMENSIONS, STAGED_FACT, VEHICLE_STAR, Registry
from starloom.sources.scratch import new_scratch_folder
from starloom.warehouse.tables import VEHICLES

PLACE_COLUMNS = (
    "state",
    "county",
    "city",
    "postal_code",
    "census_tract_2020",
    "legislative_district",
    "electric_utility",
)
ORDER_AND_JOIN_COLUMNS = (
    "vin_number",
    "vehicle_id",
    "make",
    "model",
    "county",
    "city",
    "electric_utility",
)
HOT_KEY_SHARE = 0.015

NATURAL_KEYS = tuple(dimension.columns for dimension in VEHICLE_STAR.dimensions)
RELATED_COLUMNS = (
    *NATURAL_KEYS,
    ("vin_number", "base_msrp"),
    ("census_tract_2020", "vehicle_location", "legislative_district"),
)


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate VINs (the warehouse's declared primary key) in the staged fact."""
    return find_key_violations(
        Registry(spark, data_dir).staged_star().fact,
        [VEHICLES.primary_key],
        F.min("vehicle_id").alias("first_vehicle_id"),
        F.max("vehicle_id").alias("last_vehicle_id"),
    )


def primary_key_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize violations of each declared or candidate key in the staged star and the extract."""
    registry = Registry(spark, data_dir)
    star = registry.staged_star()
    candidate_summaries = [
        summarize_key_violations(star.fact, STAGED_FACT, [VEHICLES.primary_key]),
        summarize_key_violations(star.fact, STAGED_FACT, ["vehicle_id"]),
        summarize_key_violations(registry.extract(), "registrations", ["vehicle_id"]),
    ]
    dimension_summaries = [
        summarize_key_violations(
            dim_df, STAGED_DIMENSIONS[dimension], [dimension.id_column]
        )
        for dimension, dim_df in star.members.items()
    ]
    return union_all(candidate_summaries + dimension_summaries)


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys and unused dimension members in the staged star schema."""
    return find_unmatched_ids(Registry(spark, data_dir).staged_star())


def row_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find id gaps left by rows dropped in the staged fact build, with the VINs on either side."""
    gaps = find_id_gaps(
        Registry(spark, data_dir).staged_star().fact, "vehicle_id", "vin_number"
    )
    return gaps.withColumnsRenamed(
        {"label_before": "vin_before", "label_after": "vin_after"}
    )


def star_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema and reconcile it to the extract, with MSRP control totals per state."""
    extract_df = Registry(spark, data_dir).extract()
    star = write_star(extract_df, VEHICLE_STAR, new_scratch_folder(spark, "star"))
    totals = reconcile(extract_df, star, VEHICLE_STAR, ["state"], "base_msrp")
    return totals.withColumnsRenamed(
        {"source_total": "source_msrp", "star_total": "star_msrp"}
    )


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the extract."""
    return profile_columns(Registry(spark, data_dir).extract(), RELATED_COLUMNS)


def source_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the extract's correctly typed but invalid values for each validation rule."""
    return build_rule_report(
        Registry(spark, data_dir).extract(), EXTRACT_RULES, RELATED_COLUMNS
    )


def change_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize duplicate and late-arriving change events by publication month."""
    return summarize_feed_health(Registry(spark, data_dir).changes())


def change_feed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that add a registered vehicle, or update or remove an unregistered one."""
    registry = Registry(spark, data_dir)
    return find_unexpected_changes(registry.extract(), registry.changes())


def location_dependency_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure functional dependencies between location columns to help design their hierarchy."""
    return measure_functional_dependencies(
        Registry(spark, data_dir).extract(), PLACE_COLUMNS
    )


def extract_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each dimension column since the prior extract to detect a bad delivery."""
    registry = Registry(spark, data_dir)
    return measure_distribution_drift(
        registry.prior_extract(), registry.extract(), NATURAL_KEYS
    )


def approx_dimension_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each dimension and candidate key in the extract."""
    keys = {dimension.name: dimension.columns for dimension in VEHICLE_STAR.dimensions}
    keys |= {column: (column,) for column in ("vin_number", "vehicle_id")}
    return estimate_cardinalities(Registry(spark, data_dir).extract(), keys)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that would skew a build: all with at least 2% of rows, and none below 1%."""
    return estimate_frequent_values(
        Registry(spark, data_dir).extract(), ORDER_AND_JOIN_COLUMNS, HOT_KEY_SHARE
    )
