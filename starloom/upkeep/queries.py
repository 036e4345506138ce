"""Table maintenance jobs that read from a registry folder and write to scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.model import Dimension
from starloom.operators.dimensions import build_dimension, get_next_id
from starloom.registry import (
    ADD,
    EXTRACT_SCHEMA,
    EXTRACT_COLUMNS,
    LOCATION,
    VEHICLE_STAR,
    VEHICLE_TYPE,
    Registry,
)
from starloom.sources.parquet import write_table
from starloom.sources.scratch import new_scratch_folder
from starloom.upkeep.archive import ChangeArchive
from starloom.upkeep.comparison import diff_extracts, remap_ids
from starloom.upkeep.growing import IncrementalDimension, IncrementalStar
from starloom.upkeep.history import count_vehicles_at_month_end, build_scd2_history
from starloom.upkeep.merging import MergedExtract
from starloom.upkeep.repair import repair_star
from starloom.upkeep.summary import StoredSummary

# Groups of adjacent extract columns that describe a location or model, so repeat across vehicles.
RECURRING_COLUMNS = (
    LOCATION,
    Dimension(
        "variant",
        (
            "model_year",
            "make",
            "model",
            "vehicle_type",
            "cafv_eligibility",
            "electric_range",
            "base_msrp",
        ),
        "variant_id",
    ),
    Dimension(
        "tract",
        ("vehicle_location", "electric_utility", "census_tract_2020"),
        "tract_id",
    ),
)


def dim_upsert_stable_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the extract's vehicle types into the staged dimension, preserving existing ids."""
    registry = Registry(spark, data_dir)
    table = IncrementalDimension(
        spark, new_scratch_folder(spark, "star"), VEHICLE_TYPE, EXTRACT_SCHEMA
    )
    table.seed(registry.staged_star().members[VEHICLE_TYPE])
    first_new_id = get_next_id(table.read(), VEHICLE_TYPE.id_column)
    table.extend(registry.extract())
    return table.read().withColumn(
        "is_new", col(VEHICLE_TYPE.id_column) >= first_new_id
    )


def surrogate_id_remap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map staged location ids to rebuilt ids so that consumers can migrate their references."""
    registry = Registry(spark, data_dir)
    rebuilt = build_dimension(registry.extract(), LOCATION)
    return remap_ids(registry.staged_star().members[LOCATION], rebuilt, LOCATION)


def fact_incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed's new registrations to the staged star, and return the new fact rows."""
    registry = Registry(spark, data_dir)
    is_add = col("change_kind") == ADD
    adds = registry.changes().where(is_add).select("change_id", *EXTRACT_COLUMNS)
    star = IncrementalStar(
        spark, new_scratch_folder(spark, "star"), VEHICLE_STAR, adds.schema, "change_id"
    )
    star.seed(registry.staged_star())
    return star.append(adds)


def extract_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicles added, removed or changed between the prior and current extracts."""
    registry = Registry(spark, data_dir)
    return diff_extracts(
        registry.prior_extract(),
        registry.extract(),
        "vehicle_id",
        "vin_number",
        RECURRING_COLUMNS,
    )


def merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the extract, merge the change feed into it, and return the result."""
    registry = Registry(spark, data_dir)
    table = MergedExtract(spark, new_scratch_folder(spark, "merged"))
    table.reset(registry.extract())
    table.merge(registry.changes())
    return table.read()


def vehicle_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each vehicle's registered location."""
    history = build_scd2_history(Registry(spark, data_dir).changes(), LOCATION.columns)
    return write_table(history, new_scratch_folder(spark, "history"))


def fleet_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registered vehicles by state and vehicle type at the end of each month."""
    registry = Registry(spark, data_dir)
    return count_vehicles_at_month_end(
        registry.extract(), registry.changes(), ["state", "vehicle_type"]
    )


def summary_incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the prior extract, update from the current one, and return the changed groups."""
    registry = Registry(spark, data_dir)
    summary = StoredSummary(spark, new_scratch_folder(spark, "summary"))
    summary.update(registry.prior_extract())
    return summary.update(registry.extract())


def stored_star_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair duplicate members and orphan keys in the staged star, and return its fact table."""
    staged = Registry(spark, data_dir).staged_star()
    fact = repair_star(staged, VEHICLE_STAR, new_scratch_folder(spark, "repaired")).fact
    return fact.select("vehicle_id", *fact.drop("vehicle_id").columns)


def table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the feed in monthly deliveries, compact it, and return per-month statistics."""
    archive = ChangeArchive(spark, new_scratch_folder(spark, "archive"))
    archive.append_by_month(Registry(spark, data_dir).changes())
    return archive.compact()
