"""DuckDB reference SQL for the modelling queries."""

from starloom.sql import (
    KEY_COLUMNS,
    LOCATION_KEY,
    PROVIDERS,
    TYPE_KEY,
    UTILITY_KEY,
    dimension,
    format_columns,
    fact,
    all_not_null,
    with_row_numbers,
)

_NULL_COLUMNS = format_columns("CASE WHEN {0} IS NULL THEN '{0}' END", KEY_COLUMNS)

DIM_VEHICLE_TYPE = (
    f"SELECT * FROM {dimension('registrations', TYPE_KEY, 'vehicletype_id')}"
)

DIM_LOCATION = (
    f"SELECT * FROM {dimension('registrations', LOCATION_KEY, 'location_id')}"
)

DIM_ELECTRIC_UTILITY = f"""
    SELECT * FROM {dimension("registrations", UTILITY_KEY, "electric_utility_id")}
"""

VEHICLE_ROW_IDS = f"""
    SELECT * EXCLUDE (n) REPLACE (n AS vehicle_id), r.vehicle_id AS source_vehicle_id
    FROM {with_row_numbers("registrations")} r
"""

FACT_VEHICLES = fact("registrations")

FACT_KEEP_NULL_KEYS = fact("registrations", kept="true")

FACT_LOST_ROWS = f"""
    SELECT *,
           NOT {all_not_null(TYPE_KEY)} AS lost_by_type,
           NOT {all_not_null(LOCATION_KEY)} AS lost_by_location,
           NOT {all_not_null(UTILITY_KEY)} AS lost_by_utility,
           concat_ws(',', {_NULL_COLUMNS}) AS null_columns
    FROM registrations WHERE NOT {all_not_null(KEY_COLUMNS)}
"""

FACT_LOOKUP_EXISTING_DIMS = f"""
    SELECT vin_number, vehicle_id AS source_vehicle_id,
           vehicletype_id, location_id, electric_utility_id,
           3 - list_count([vehicletype_id, location_id, electric_utility_id])::INTEGER AS unresolved
    FROM registrations
    LEFT JOIN stage_vehicle_types USING ({TYPE_KEY})
    LEFT JOIN stage_locations USING ({LOCATION_KEY})
    LEFT JOIN stage_utilities USING ({UTILITY_KEY})
"""

STAR_VIEW = f"""
    SELECT vehicle_id, vin_number, base_msrp, legislative_district, vehicle_location,
           census_tract_2020, {KEY_COLUMNS}
    FROM stage_vehicles
    LEFT JOIN stage_vehicle_types USING (vehicletype_id)
    LEFT JOIN stage_locations USING (location_id)
    LEFT JOIN stage_utilities USING (electric_utility_id)
"""

UTILITY_PROVIDER_BRIDGE = f"""
    SELECT electric_utility_id, dense_rank() OVER (ORDER BY provider) AS provider_id, provider,
           1 / count(*) OVER (PARTITION BY electric_utility_id) AS weight
    FROM (SELECT electric_utility_id, unnest({PROVIDERS}) AS provider FROM ({DIM_ELECTRIC_UTILITY}))
"""
