"""DuckDB SQL for the expected results of the table maintenance queries."""

from starloom.sql import (
    DISTINCT_CHANGES,
    KEY_COLUMNS,
    LATEST_CHANGES,
    LOCATION_KEY,
    SOURCE_COLUMNS,
    TYPE_KEY,
    UTILITY_KEY,
    ascending,
    dimension,
    format_columns,
    first_row_per_vehicle,
    all_not_null,
    same,
)

_CHANGED_COLUMNS = format_columns(
    "CASE WHEN a.{0} IS DISTINCT FROM b.{0} THEN '{0}' END", SOURCE_COLUMNS
)
_COALESCED_LOCATION = format_columns("coalesce(a.{0}, b.{0}) AS {0}", LOCATION_KEY)


def _dimension_upsert_sql(target: str, source: str, key: str, id_column: str) -> str:
    return f"""(
        SELECT {key}, {id_column}, false AS is_new FROM {target}
        UNION ALL
        SELECT {key},
               (SELECT coalesce(max({id_column}), 0) FROM {target})
                   + row_number() OVER (ORDER BY {ascending(key)}),
               true
        FROM (SELECT {key} FROM {source} EXCEPT SELECT {key} FROM {target})
    )"""


DIM_UPSERT_STABLE_IDS = f"""
    SELECT * FROM {_dimension_upsert_sql("stage_vehicle_types", "registrations", TYPE_KEY, "vehicletype_id")}
"""

SURROGATE_ID_REMAP = f"""
    SELECT {_COALESCED_LOCATION}, a.location_id AS old_id, b.location_id AS new_id,
           CASE WHEN old_id IS NULL THEN 'new' WHEN new_id IS NULL THEN 'retired'
                WHEN old_id = new_id THEN 'same' ELSE 'renumbered' END AS status
    FROM stage_locations a
    FULL JOIN {dimension("registrations", LOCATION_KEY, "location_id")} b
        ON {same("a", "b", LOCATION_KEY)}
"""

FACT_INCREMENTAL_APPEND = f"""
    WITH adds AS (SELECT * FROM {DISTINCT_CHANGES} WHERE change_kind = 'add' AND {all_not_null(KEY_COLUMNS)})
    SELECT change_id, vin_number, base_msrp, legislative_district,
           (SELECT coalesce(max(vehicle_id), 0) FROM stage_vehicles)
               + row_number() OVER (ORDER BY change_id) AS vehicle_id,
           vehicle_location, census_tract_2020, vehicletype_id, location_id, electric_utility_id
    FROM adds
    JOIN {_dimension_upsert_sql("stage_vehicle_types", "adds", TYPE_KEY, "vehicletype_id")} USING ({TYPE_KEY})
    JOIN {_dimension_upsert_sql("stage_locations", "adds", LOCATION_KEY, "location_id")} USING ({LOCATION_KEY})
    JOIN {_dimension_upsert_sql("stage_utilities", "adds", UTILITY_KEY, "electric_utility_id")}
        USING ({UTILITY_KEY})
"""

EXTRACT_DIFF = f"""
    SELECT coalesce(a.vehicle_id, b.vehicle_id) AS vehicle_id,
           CASE WHEN a.vehicle_id IS NULL THEN 'added' WHEN b.vehicle_id IS NULL THEN 'removed'
                ELSE 'changed' END AS status,
           CASE WHEN status = 'changed' THEN concat_ws(',', {_CHANGED_COLUMNS}) END
               AS changed_columns,
           if(status = 'removed', a.vin_number, b.vin_number) AS vin_number
    FROM {first_row_per_vehicle("registrations_prior")} a
    FULL JOIN {first_row_per_vehicle("registrations")} b ON a.vehicle_id = b.vehicle_id
    WHERE NOT ({same("a", "b", SOURCE_COLUMNS)})
"""

MERGE_CHANGES = f"""
    SELECT {SOURCE_COLUMNS}, change_id AS last_change_id
    FROM {LATEST_CHANGES} WHERE change_kind <> 'remove'
    UNION ALL
    SELECT *, NULL FROM registrations ANTI JOIN registration_changes USING (vehicle_id)
"""

VEHICLE_LOCATION_HISTORY = f"""
    WITH counted AS (
        SELECT *, CASE WHEN change_kind <> 'remove'
                       THEN [county, city, state, postal_code::VARCHAR] END AS place
        FROM registration_changes WHERE vehicle_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY vehicle_id, changed_at ORDER BY change_id DESC) = 1
    ),
    turns AS (
        SELECT * FROM counted
        QUALIFY place IS DISTINCT FROM lag(place) OVER (PARTITION BY vehicle_id ORDER BY changed_at)
    )
    SELECT vehicle_id, count(place) OVER vehicle AS version, {LOCATION_KEY},
           changed_at AS valid_from, lead(changed_at) OVER vehicle AS valid_to,
           lead(changed_at) OVER vehicle IS NULL AS is_current
    FROM turns WINDOW vehicle AS (PARTITION BY vehicle_id ORDER BY changed_at)
    QUALIFY place IS NOT NULL
"""

FLEET_MONTH_END = f"""
    WITH months AS (
        SELECT DISTINCT date_trunc('month', changed_at)::DATE AS month_start
        FROM registration_changes WHERE vehicle_id IS NOT NULL
    ),
    descriptions AS (
        SELECT * FROM registration_changes WHERE vehicle_id IS NOT NULL
        UNION ALL BY NAME SELECT * FROM {first_row_per_vehicle("registrations")}
    ),
    at_month_end AS (
        SELECT * FROM months JOIN descriptions
            ON changed_at IS NULL OR changed_at < month_start + INTERVAL 1 MONTH
        QUALIFY row_number() OVER (
            PARTITION BY month_start, vehicle_id ORDER BY changed_at DESC NULLS LAST, change_id DESC
        ) = 1
    )
    SELECT month_start, state, vehicle_type, count(*) AS vehicles
    FROM at_month_end WHERE change_kind IS DISTINCT FROM 'remove' GROUP BY ALL
"""

SUMMARY_INCREMENTAL_UPDATE = """
    SELECT state, county, make,
           CASE WHEN min(sign) = 1 THEN 'insert' WHEN max(sign) = -1 THEN 'delete'
                ELSE 'update' END AS operation,
           count(*) FILTER (sign = 1) AS vehicles,
           coalesce(sum(electric_range) FILTER (sign = 1 AND electric_range > 0), 0)::BIGINT
               AS range_sum,
           sum(sign)::BIGINT AS vehicles_delta,
           coalesce(sum(sign * electric_range) FILTER (electric_range > 0), 0)::BIGINT
               AS range_delta
    FROM (
        SELECT -1::BIGINT AS sign, * FROM registrations_prior
        UNION ALL SELECT 1, * FROM registrations
    )
    GROUP BY state, county, make HAVING vehicles_delta <> 0 OR range_delta <> 0
"""


def _survivor_ids_sql(dimension_table: str, id_column: str, key: str) -> str:
    return f"""(
        SELECT {id_column}, first({id_column}) OVER (
                   PARTITION BY {format_columns("upper(trim({0}::VARCHAR, ' '))", key)}
                   ORDER BY coalesce(fact_rows, 0) DESC, {id_column}
               ) AS new_{id_column}
        FROM {dimension_table}
        FULL JOIN (SELECT {id_column}, count(*) AS fact_rows FROM stage_vehicles GROUP BY ALL)
            USING ({id_column})
    ) USING ({id_column})"""


_ID_COLUMNS = "vehicletype_id, location_id, electric_utility_id"

STORED_STAR_REPAIR = f"""
    SELECT vehicle_id, vin_number, base_msrp, legislative_district, vehicle_location,
           census_tract_2020, {format_columns("new_{0} AS {0}", _ID_COLUMNS)},
           {format_columns("(new_{0} <> v.{0})::INTEGER", _ID_COLUMNS, " + ")} AS ids_changed
    FROM stage_vehicles v
    JOIN {_survivor_ids_sql("stage_vehicle_types", "vehicletype_id", TYPE_KEY)}
    JOIN {_survivor_ids_sql("stage_locations", "location_id", LOCATION_KEY)}
    JOIN {_survivor_ids_sql("stage_utilities", "electric_utility_id", UTILITY_KEY)}
"""
