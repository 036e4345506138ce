"""Full registry refresh: build the star schema from the CSV extract, then load the warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from starloom.model import NullKeys, Star
from starloom.plans.star_build import build_star_from_csv, locate_star, table_folder
from starloom.registry import EXTRACT_SCHEMA, VEHICLE_STAR
from starloom.sources.stage import Stage
from starloom.warehouse.catalog import TableSpec, Warehouse
from starloom.warehouse.loading import (
    LoadReport,
    Renames,
    validate_error_mode,
    load_tables,
)
from starloom.warehouse.tables import DIMENSION_TABLES, VEHICLES, read_warehouse_star


@dataclass(frozen=True)
class LoadedStar(Star):
    """A star schema as loaded into the warehouse, with a load report for each table."""

    reports: Mapping[TableSpec, LoadReport]


def get_star_stages(star_folder: str) -> dict[TableSpec, Stage]:
    """Map each warehouse table to its stage within a stored vehicle star schema."""
    dimension_names = {
        table: dimension.name for dimension, table in DIMENSION_TABLES.items()
    }
    return {
        table: Stage(table_folder(star_folder, name))
        for table, name in {VEHICLES: VEHICLE_STAR.fact_name, **dimension_names}.items()
    }


def refresh_warehouse(
    input_path: str,
    star_folder: str,
    warehouse: Warehouse,
    on_error: str = "null",
    renames: Renames = None,
    null_keys: NullKeys = "drop",
    **read_options: object,
) -> LoadedStar:
    """Build the star schema from a CSV extract and, on success, recreate the warehouse from it.

    ``read_options`` are forwarded to ``read_delimited``.
    """
    validate_error_mode(on_error)
    spec = replace(VEHICLE_STAR, null_keys=null_keys)
    build_star_from_csv(
        warehouse.spark, input_path, star_folder, EXTRACT_SCHEMA, spec, **read_options
    )
    return reload_warehouse(star_folder, warehouse, on_error, renames)


def reload_warehouse(
    star_path: str,
    warehouse: Warehouse,
    on_error: str = "null",
    renames: Renames = None,
) -> LoadedStar:
    """Recreate the database and its tables from a stored or published star schema.

    ``on_error`` is an error mode of ``load``, and ``renames`` maps the fact table's staged column
    names to its declared ones. The warehouse is modified only if all four folders come from the
    same completed build.
    """
    validate_error_mode(on_error)
    stages = get_star_stages(locate_star(warehouse.spark, VEHICLE_STAR, star_path))
    warehouse.recreate()
    reports = load_tables(warehouse, stages, on_error, {VEHICLES: renames})
    star = read_warehouse_star(warehouse)
    return LoadedStar(star.fact, star.members, reports)
