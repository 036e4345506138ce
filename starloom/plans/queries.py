"""Run the end-to-end jobs on the tables in a registry folder, writing output to scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from starloom.cleansing.standardizing import standardize_text
from starloom.model import Star
from starloom.operators.facts import flatten
from starloom.plans.audited_build import build_audited_star
from starloom.plans.order_lines import ORDER_LINE_STAR, flat_order_lines
from starloom.plans.publishing import StarPublisher
from starloom.plans.refresh import (
    LoadedStar,
    refresh_warehouse,
    reload_warehouse,
    get_star_stages,
)
from starloom.plans.star_build import build_star_from_csv, write_star
from starloom.registry import EXTRACT_SCHEMA, LOCATION, VEHICLE_STAR, Registry
from starloom.session import concurrently, create_local_dataframe
from starloom.sources.parquet import read_table
from starloom.sources.scratch import new_scratch_folder, scratch_scope, spool
from starloom.warehouse.catalog import TableSpec, Warehouse
from starloom.warehouse.tables import CENSUS_TRACT_RENAMES, VEHICLES


def star_build_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vehicle star schema from the CSV delivery and return the written fact table."""
    input_path = Registry(spark, data_dir).restore_delivery()
    output = new_scratch_folder(spark, "star")
    return build_star_from_csv(
        spark, input_path, output, EXTRACT_SCHEMA, VEHICLE_STAR
    ).star.fact


def star_build_audited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vehicle star schema from the valid records and return outcome counts per file."""
    input_path = Registry(spark, data_dir).restore_delivery()
    output = new_scratch_folder(spark, "star")
    return build_audited_star(
        spark, input_path, output, EXTRACT_SCHEMA, VEHICLE_STAR
    ).drop("file_path")


def star_build_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vehicle star schema from standardized text and return locations with usage counts."""
    output = new_scratch_folder(spark, "star")
    with scratch_scope():
        clean_df = standardize_text(
            Registry(spark, data_dir).extract(), VEHICLE_STAR.key_columns
        )
        star = write_star(spool(clean_df), VEHICLE_STAR, output)
    usage_df = star.fact.groupBy("location_id").agg(
        count("*").alias("vehicles"),
        count_distinct("vehicletype_id").alias("vehicle_types"),
    )
    locations_df = star.members[LOCATION].join(usage_df, "location_id", "left")
    return locations_df.fillna(0, ["vehicles", "vehicle_types"])


def star_build_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order line star schema from its spec alone and return the written fact table."""
    tables = map(
        Registry(spark, data_dir).table, ("lineitem", "orders", "part", "supplier")
    )
    output = new_scratch_folder(spark, "star")
    with scratch_scope():
        return write_star(
            spool(flat_order_lines(*tables)), ORDER_LINE_STAR, output
        ).fact


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV delivery into the warehouse and return the result as one denormalized table."""
    input_path = Registry(spark, data_dir).restore_delivery()
    star = refresh_warehouse(
        input_path, new_scratch_folder(spark, "star"), Warehouse.in_scratch(spark)
    )
    flat_df = flatten(star, "inner")
    return flat_df.select("vehicle_id", *flat_df.drop("vehicle_id").columns)


def refresh_with_error_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh in "abort" mode, reload in "reject" mode, and return load metrics for both."""
    input_path = Registry(spark, data_dir).restore_delivery()
    folder = new_scratch_folder(spark, "star")
    warehouse = Warehouse.in_scratch(spark)

    def count_rows(table: TableSpec) -> tuple[int, int]:
        rows_with_tract = count("census_tract") if table == VEHICLES else lit(0)
        return warehouse.table(table.name).agg(count("*"), rows_with_tract).first()

    def build_report_rows(error_mode: str, star: LoadedStar) -> list[tuple]:
        counts = concurrently(spark, count_rows, star.reports)
        return [
            (
                error_mode,
                table.name,
                load.rows_staged,
                load.rows_failing,
                load.status,
                *counts[table],
            )
            for table, load in star.reports.items()
        ]

    abort_result = refresh_warehouse(
        input_path, folder, warehouse, "abort", CENSUS_TRACT_RENAMES
    )
    report_rows = build_report_rows("abort", abort_result)
    report_rows += build_report_rows(
        "reject", reload_warehouse(folder, warehouse, "reject", CENSUS_TRACT_RENAMES)
    )
    return create_local_dataframe(
        spark,
        report_rows,
        "error_rule string, table_name string, rows_staged bigint, rows_failing bigint,"
        " status string, rows_loaded bigint, rows_with_tract bigint",
    )


def refresh_replaces_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the same folders and tables from two successive extracts and return counts per run."""
    registry = Registry(spark, data_dir)
    folder = new_scratch_folder(spark, "star")
    warehouse = Warehouse.in_scratch(spark)
    stages = get_star_stages(folder)

    def count_rows(table: TableSpec) -> tuple[int, int, int]:
        id_column = VEHICLE_STAR.row_id if table == VEHICLES else table.primary_key
        counts_df = warehouse.table(table.name).agg(
            count("*"), count_distinct(id_column)
        )
        return read_table(spark, stages[table].path).count(), *counts_df.first()

    report_rows = []
    for run_no, extract_df in enumerate(
        (registry.prior_extract(), registry.extract()), start=1
    ):
        write_star(extract_df, VEHICLE_STAR, folder)
        reload_warehouse(folder, warehouse)
        counts = concurrently(spark, count_rows, stages)
        report_rows += [(run_no, table.name, *counts[table]) for table in stages]
    return create_local_dataframe(
        spark,
        report_rows,
        "run_no int, table_name string, folder_rows bigint, table_rows bigint, distinct_ids bigint",
    )


def refresh_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a refresh midway, resume it, and return the fleet counts readers see at each point."""
    registry = Registry(spark, data_dir)
    root = new_scratch_folder(spark, "published")
    publisher = StarPublisher(spark, VEHICLE_STAR, root)
    publisher.refresh(registry.prior_extract(), "prior")
    publisher.refresh(registry.extract(), "latest", stop_after=2)
    stopped_df = _count_fleet_by_make(publisher.read(), "stopped")

    restarted_publisher = StarPublisher(spark, VEHICLE_STAR, root)
    restarted_publisher.refresh(registry.extract(), "latest")
    return stopped_df.unionByName(
        _count_fleet_by_make(restarted_publisher.read(), "restarted")
    )


def _count_fleet_by_make(star: Star, phase: str) -> DataFrame:
    grouped = flatten(star, "inner").groupBy(
        lit(phase).alias("moment"), "state", "make"
    )
    return grouped.agg(
        count("*").alias("vehicles"),
        count_distinct("electric_utility").alias("utilities"),
    )
