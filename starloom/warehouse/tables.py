"""Warehouse table definitions for the vehicle star schema.

They differ from the build output: all integers are bigint, legislative_district is numeric,
electric_range is a string, and the census tract column has a different name, so a load without
renames leaves it null.
"""

from __future__ import annotations

from starloom.model import Star
from starloom.registry import BIGINT, LOCATION, TEXT, UTILITY, VEHICLE_TYPE, schema_of
from starloom.warehouse.catalog import TableSpec, Warehouse

VEHICLES = TableSpec(
    "vehicles",
    schema_of(
        vin_number=TEXT,
        base_msrp=BIGINT,
        legislative_district=BIGINT,
        vehicle_id=BIGINT,
        vehicle_location=TEXT,
        census_tract=BIGINT,
        vehicletype_id=BIGINT,
        location_id=BIGINT,
        electric_utility_id=BIGINT,
    ),
    primary_key="vin_number",
)

DIMENSION_TABLES = {
    VEHICLE_TYPE: TableSpec(
        "vehicletype",
        schema_of(
            make=TEXT,
            model=TEXT,
            model_year=BIGINT,
            vehicle_type=TEXT,
            cafv_eligibility=TEXT,
            electric_range=TEXT,
            vehicletype_id=BIGINT,
        ),
        primary_key="vehicletype_id",
    ),
    LOCATION: TableSpec(
        "location",
        schema_of(
            county=TEXT, city=TEXT, state=TEXT, postal_code=BIGINT, location_id=BIGINT
        ),
        primary_key="location_id",
    ),
    UTILITY: TableSpec(
        "electricutility",
        schema_of(electric_utility=TEXT, electric_utility_id=BIGINT),
        primary_key="electric_utility_id",
    ),
}

# Staged-to-declared column name mapping needed to load the census tract.
CENSUS_TRACT_RENAMES = {"census_tract_2020": "census_tract"}


def read_warehouse_star(warehouse: Warehouse) -> Star:
    """Read the vehicle fact and dimension tables from the warehouse."""
    dimension_dfs = {
        dimension: warehouse.table(table.name)
        for dimension, table in DIMENSION_TABLES.items()
    }
    return Star(warehouse.table(VEHICLES.name), dimension_dfs)
