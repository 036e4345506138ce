"""DuckDB reference queries for the results of the end-to-end jobs."""

from starloom.sql import (
    DELIVERY_CTES,
    DISTRICT,
    KEY_COLUMNS,
    LOCATION_KEY,
    SOURCE_COLUMNS,
    TYPE_KEY,
    UTILITY_KEY,
    dimension,
    format_columns,
    fact,
    names,
    all_not_null,
    with_row_numbers,
)

_KEYS_NOT_NULL = all_not_null(KEY_COLUMNS)
_STANDARDIZED = format_columns(
    "nullif(upper(trim(regexp_replace({0}, '[ \t\u00a0]+', ' ', 'g'), ' ')), '') AS {0}",
    "make, model, vehicle_type, cafv_eligibility, county, city, state, electric_utility",
)

STAR_BUILD_FROM_CSV = f"WITH {DELIVERY_CTES} {fact('records')}"

STAR_BUILD_AUDITED = f"""
    WITH {DELIVERY_CTES},
    outcomes AS (
        SELECT file_name,
               CASE WHEN line_text IS NULL THEN NULL
                    WHEN header <> {names(SOURCE_COLUMNS)} THEN 'wrong_header'
                    WHEN reason IS NOT NULL THEN 'malformed'
                    WHEN NOT {_KEYS_NOT_NULL} THEN 'null_key'
                    ELSE 'loaded' END AS outcome
        FROM headers LEFT JOIN records USING (file_name)
    )
    SELECT file_name, count(outcome) AS records,
           count(*) FILTER (outcome = 'wrong_header') AS wrong_header,
           count(*) FILTER (outcome = 'malformed') AS malformed,
           count(*) FILTER (outcome = 'null_key') AS null_key,
           count(*) FILTER (outcome = 'loaded') AS loaded
    FROM outcomes GROUP BY file_name
"""

STAR_BUILD_STANDARDIZED = f"""
    WITH clean AS (SELECT * REPLACE ({_STANDARDIZED}) FROM registrations),
    used AS (
        SELECT {LOCATION_KEY}, count(*) AS vehicles, count(DISTINCT ({TYPE_KEY})) AS vehicle_types
        FROM clean WHERE {_KEYS_NOT_NULL} GROUP BY ALL
    )
    SELECT location_id, {LOCATION_KEY},
           coalesce(vehicles, 0) AS vehicles, coalesce(vehicle_types, 0) AS vehicle_types
    FROM {dimension("clean", LOCATION_KEY, "location_id")} LEFT JOIN used USING ({LOCATION_KEY})
"""

STAR_BUILD_ORDER_LINES = f"""
    WITH flat AS (
        SELECT * FROM lineitem
        LEFT JOIN orders ON l_orderkey = o_orderkey
        LEFT JOIN part ON l_partkey = p_partkey
        LEFT JOIN supplier ON l_suppkey = s_suppkey
    )
    SELECT l_orderkey, l_linenumber, l_quantity, l_extendedprice,
           item_type_id, purchase_id, provider_id
    FROM flat
    JOIN {dimension("flat", "p_brand, p_type, p_size", "item_type_id")}
        USING (p_brand, p_type, p_size)
    JOIN {dimension("flat", "o_custkey, o_orderdate", "purchase_id")} USING (o_custkey, o_orderdate)
    JOIN {dimension("flat", "s_name", "provider_id")} USING (s_name)
"""

FULL_REFRESH = f"""
    WITH {DELIVERY_CTES}
    SELECT n AS vehicle_id, vin_number, base_msrp::BIGINT AS base_msrp,
           {DISTRICT} AS legislative_district, vehicle_location, NULL::BIGINT AS census_tract,
           make, model, model_year::BIGINT AS model_year, vehicle_type, cafv_eligibility,
           electric_range::VARCHAR AS electric_range,
           county, city, state, postal_code::BIGINT AS postal_code, electric_utility
    FROM {with_row_numbers("records")} WHERE {_KEYS_NOT_NULL}
"""

REFRESH_WITH_ERROR_RULE = f"""
    WITH {DELIVERY_CTES},
    staged AS (
        SELECT 'vehicles' AS table_name, count(*) AS rows_staged,
               count(*) FILTER (fails) AS rows_failing,
               count(census_tract_2020) FILTER (NOT fails) AS tracts
        FROM (
            SELECT *, legislative_district IS NOT NULL AND {DISTRICT} IS NULL AS fails
            FROM records WHERE {_KEYS_NOT_NULL}
        )
        UNION ALL SELECT 'vehicletype', count(DISTINCT row({TYPE_KEY})), 0, 0 FROM records
        UNION ALL SELECT 'location', count(DISTINCT row({LOCATION_KEY})), 0, 0 FROM records
        UNION ALL SELECT 'electricutility', count(DISTINCT row({UTILITY_KEY})), 0, 0 FROM records
    )
    SELECT error_rule, table_name, rows_staged, rows_failing,
           if(error_rule = 'abort' AND rows_failing > 0, 'aborted', 'loaded') AS status,
           if(status = 'aborted', 0, rows_staged - rows_failing) AS rows_loaded,
           if(status = 'aborted', 0, tracts) AS rows_with_tract
    FROM (SELECT *, unnest(['abort', 'reject']) AS error_rule FROM staged)
"""

REFRESH_REPLACES_PREVIOUS = f"""
    WITH sizes AS (
        SELECT run_no,
               count(*) FILTER ({_KEYS_NOT_NULL}) AS vehicles,
               count(DISTINCT row({TYPE_KEY})) FILTER (present) AS vehicletype,
               count(DISTINCT row({LOCATION_KEY})) FILTER (present) AS location,
               count(DISTINCT row({UTILITY_KEY})) FILTER (present) AS electricutility
        FROM (VALUES (1), (2)) runs(run_no)
        LEFT JOIN (
            SELECT 1 AS run_no, true AS present, * FROM registrations_prior
            UNION ALL SELECT 2, true, * FROM registrations
        ) USING (run_no)
        GROUP BY run_no
    )
    SELECT run_no, table_name, size AS folder_rows, size AS table_rows, size AS distinct_ids
    FROM sizes UNPIVOT (size FOR table_name IN (vehicles, vehicletype, location, electricutility))
"""

REFRESH_RESTART_AFTER_STOP = f"""
    SELECT moment, state, make, count(*) AS vehicles, count(DISTINCT electric_utility) AS utilities
    FROM (
        SELECT 'stopped' AS moment, * FROM registrations_prior
        UNION ALL SELECT 'restarted', * FROM registrations
    )
    WHERE {_KEYS_NOT_NULL} GROUP BY ALL
"""
