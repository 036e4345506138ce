"""DuckDB reference SQL for the warehouse queries."""

from starloom.sql import DISTRICT

_DISTRICT_CAST_FAILS = f"legislative_district IS NOT NULL AND {DISTRICT} IS NULL"

WAREHOUSE_LOAD = f"""
    SELECT vin_number, base_msrp::BIGINT AS base_msrp, {DISTRICT} AS legislative_district,
           vehicle_id, vehicle_location, NULL::BIGINT AS census_tract,
           vehicletype_id, location_id, electric_utility_id
    FROM stage_vehicles
"""

WAREHOUSE_LOAD_ALL_OR_NOTHING = f"""
    WITH checked AS (
        SELECT 'vehicles' AS table_name, count(*) AS rows_staged,
               count(*) FILTER ({_DISTRICT_CAST_FAILS}) AS rows_failing,
               min(legislative_district) FILTER ({_DISTRICT_CAST_FAILS}) AS first_bad_value
        FROM stage_vehicles
        UNION ALL SELECT 'vehicletype', count(*), 0, NULL FROM stage_vehicle_types
        UNION ALL SELECT 'location', count(*), 0, NULL FROM stage_locations
        UNION ALL SELECT 'electricutility', count(*), 0, NULL FROM stage_utilities
    )
    SELECT table_name, rows_staged, rows_failing,
           if(rows_failing > 0, 'aborted', 'loaded') AS status,
           if(rows_failing > 0, 0, rows_staged) AS rows_loaded,
           first_bad_value
    FROM checked
"""

LOAD_WITH_RENAMES_AND_REJECTS = f"""
    SELECT vin_number, base_msrp::BIGINT AS base_msrp, {DISTRICT} AS legislative_district,
           vehicle_id, vehicle_location, census_tract_2020 AS census_tract,
           vehicletype_id, location_id, electric_utility_id
    FROM (SELECT * FROM stage_vehicles WHERE NOT ({_DISTRICT_CAST_FAILS}))
"""

LOAD_SCHEMA_DRIFT_REPORT = f"""
    SELECT 'base_msrp' AS column_name, 'int' AS staged_type, 'bigint' AS declared_type,
           'converted' AS verdict, count(base_msrp) AS values_staged, 0 AS values_lost
    FROM stage_vehicles
    UNION ALL
    SELECT 'legislative_district', 'string', 'bigint', 'converted', count(legislative_district),
           count(*) FILTER ({_DISTRICT_CAST_FAILS})
    FROM stage_vehicles
    UNION ALL
    SELECT 'census_tract_2020', 'bigint', NULL, 'not_declared', count(census_tract_2020),
           count(census_tract_2020)
    FROM stage_vehicles
    UNION ALL
    SELECT 'census_tract', NULL, 'bigint', 'not_staged', 0, 0
""" + "".join(
    f" UNION ALL SELECT '{name}', '{dtype}', '{dtype}', 'same', count({name}), 0 FROM stage_vehicles"
    for dtype, columns in {
        "string": ("vin_number", "vehicle_location"),
        "bigint": (
            "vehicle_id",
            "vehicletype_id",
            "location_id",
            "electric_utility_id",
        ),
    }.items()
    for name in columns
)
