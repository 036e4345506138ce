"""DuckDB SQL equivalents of the exact (non-approximate) data quality queries."""

from itertools import permutations

from starloom.sql import (
    DISTINCT_CHANGES,
    IS_VALID_POINT,
    KEY_COLUMNS,
    SOURCE_COLUMNS,
    names,
    all_not_null,
)

_KEYS_NOT_NULL = all_not_null(KEY_COLUMNS)
_PLACE_COLUMNS = "state, county, city, postal_code, census_tract_2020, legislative_district, electric_utility"

PRIMARY_KEY_VIOLATIONS = """
    SELECT vin_number, if(vin_number IS NULL, 'null', 'repeated') AS problem, count(*) AS row_count,
           min(vehicle_id) AS first_vehicle_id, max(vehicle_id) AS last_vehicle_id
    FROM stage_vehicles GROUP BY vin_number HAVING vin_number IS NULL OR count(*) > 1
"""

PRIMARY_KEY_SUMMARY = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{key}' AS key_column,
           coalesce(sum(n), 0)::BIGINT AS row_count,
           coalesce(sum(n) FILTER (k IS NULL), 0)::BIGINT AS null_rows,
           count(k) AS distinct_keys,
           count(k) FILTER (n > 1) AS repeated_keys,
           coalesce(max(n) FILTER (k IS NOT NULL), 0) AS largest_group,
           null_rows = 0 AND repeated_keys = 0 AS holds
    FROM (SELECT {key} AS k, count(*) AS n FROM {table} GROUP BY k)
    """
    for table, key in (
        ("stage_vehicles", "vin_number"),
        ("stage_vehicles", "vehicle_id"),
        ("stage_vehicle_types", "vehicletype_id"),
        ("stage_locations", "location_id"),
        ("stage_utilities", "electric_utility_id"),
        ("registrations", "vehicle_id"),
    )
)

FOREIGN_KEY_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{dimension}' AS dimension, {key} AS member_id, 'orphan' AS problem,
           count(*) AS fact_rows
    FROM stage_vehicles ANTI JOIN {table} USING ({key}) GROUP BY {key}
    UNION ALL
    SELECT '{dimension}', {key}, 'unused', 0 FROM {table} ANTI JOIN stage_vehicles USING ({key})
    """
    for dimension, table, key in (
        ("vehicletype", "stage_vehicle_types", "vehicletype_id"),
        ("location", "stage_locations", "location_id"),
        ("electricutility", "stage_utilities", "electric_utility_id"),
    )
)

ROW_ID_GAPS = """
    SELECT vehicle_id + 1 AS gap_start,
           lead(vehicle_id) OVER ids - 1 AS gap_end,
           lead(vehicle_id) OVER ids - vehicle_id - 1 AS missing,
           vin_number AS vin_before,
           lead(vin_number) OVER ids AS vin_after
    FROM stage_vehicles WINDOW ids AS (ORDER BY vehicle_id) QUALIFY missing > 0
"""

STAR_RECONCILIATION = f"""
    SELECT state, count(*) AS source_rows,
           count(*) FILTER ({_KEYS_NOT_NULL}) AS star_rows,
           count(*) FILTER (NOT {_KEYS_NOT_NULL}) AS missing_rows,
           0::BIGINT AS extra_rows,
           coalesce(sum(base_msrp), 0)::BIGINT AS source_msrp,
           coalesce(sum(base_msrp) FILTER ({_KEYS_NOT_NULL}), 0)::BIGINT AS star_msrp
    FROM registrations GROUP BY state
"""

SOURCE_COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name,
           coalesce(sum(n), 0)::BIGINT AS row_count,
           coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS null_rows,
           coalesce(sum(n) FILTER (trim(v, ' ') = ''), 0)::BIGINT AS blank_rows,
           count(v) AS distinct_values,
           max(length(v))::INTEGER AS max_length,
           first(v ORDER BY n DESC, v) FILTER (v IS NOT NULL) AS top_value,
           coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_rows
    FROM (SELECT {column}::VARCHAR AS v, count(*) AS n FROM registrations GROUP BY v)
    """ for column in names(SOURCE_COLUMNS))

LOCATION_DEPENDENCY_SCAN = " UNION ALL ".join(f"""
    SELECT '{determinant}' AS determinant, '{dependent}' AS dependent,
           coalesce(sum(size), 0)::BIGINT AS row_count,
           count(*) FILTER (readings > 1) AS ambiguous_values,
           coalesce(sum(size - majority), 0)::BIGINT AS violating_rows,
           sum(majority) / sum(size) AS strength
    FROM (
        SELECT count(*) AS readings, sum(n) AS size, max(n) AS majority
        FROM (
            SELECT {determinant}, {dependent}, count(*) AS n FROM registrations
            WHERE {determinant} IS NOT NULL AND {dependent} IS NOT NULL GROUP BY ALL
        )
        GROUP BY {determinant}
    )
    """ for determinant, dependent in permutations(names(_PLACE_COLUMNS), 2))

EXTRACT_DRIFT = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name,
           count(*) FILTER (older = 0) AS new_values,
           count(*) FILTER (newer = 0) AS gone_values,
           coalesce(sum(newer) FILTER (older = 0), 0)::BIGINT AS new_value_rows,
           sum(abs(older / (SELECT nullif(count(*), 0) FROM registrations_prior)
                   - newer / (SELECT nullif(count(*), 0) FROM registrations))) / 2 AS distance
    FROM (
        SELECT count(*) FILTER (NOT is_newer) AS older, count(*) FILTER (is_newer) AS newer
        FROM (
            SELECT {column}, false AS is_newer FROM registrations_prior
            UNION ALL SELECT {column}, true FROM registrations
        )
        GROUP BY {column}
    )
    """ for column in names(KEY_COLUMNS))

_TIDY_NAME_RULE = (
    "tidy_name",
    "regexp_full_match(v, '[^ \t\u00a0]+( [^ \t\u00a0]+)*') AND v NOT IN ('N/A', 'NULL')",
)
_PLAIN_NUMBER_RULE = ("plain_number", "regexp_full_match(v, '[1-9][0-9]*')")
_RULES = {
    "vin_number": ("ten_letters_or_digits", "regexp_full_match(v, '[A-Z0-9]{10}')"),
    "county": _TIDY_NAME_RULE,
    "city": _TIDY_NAME_RULE,
    "state": ("two_letters", "regexp_full_match(v, '[A-Z]{2}')"),
    "postal_code": ("five_digits", "v BETWEEN 1 AND 99999"),
    "model_year": ("plausible", "v BETWEEN 1990 AND 2050"),
    "make": _TIDY_NAME_RULE,
    "model": _TIDY_NAME_RULE,
    "vehicle_type": ("known_code", "v IN ('BEV', 'PHEV')"),
    "cafv_eligibility": (
        "known_code",
        "v IN ('Eligible', 'Not eligible, short range', 'Unknown')",
    ),
    "electric_range": ("plausible_or_zero", "v BETWEEN 0 AND 700"),
    "base_msrp": ("plausible_or_zero", "v = 0 OR v BETWEEN 1000 AND 500000"),
    "legislative_district": _PLAIN_NUMBER_RULE,
    "vehicle_id": _PLAIN_NUMBER_RULE,
    "vehicle_location": ("real_point", IS_VALID_POINT),
    "electric_utility": _TIDY_NAME_RULE,
    "census_tract_2020": ("eleven_digits", "v BETWEEN 1000000000 AND 99999999999"),
}

SOURCE_RULE_VIOLATIONS = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, '{rule}' AS rule, count(v) AS checked_rows,
           count(v) FILTER (NOT ({predicate})) AS failing_rows,
           min(v::VARCHAR) FILTER (NOT ({predicate})) AS first_bad_value
    FROM (SELECT *, {column} AS v FROM registrations)
    """ for column, (rule, predicate) in _RULES.items())

CHANGE_FEED_HEALTH = """
    SELECT date_trunc('month', published_at)::DATE AS month_start,
           count(*) AS delivered_rows,
           count(*) FILTER (copy_no = 1) AS changes,
           count(*) FILTER (copy_no = 2) AS repeated_changes,
           count(*) FILTER (copy_no = 1 AND delay < INTERVAL 0 DAY) AS early_changes,
           count(*) FILTER (copy_no = 1 AND delay > INTERVAL 1 DAY) AS over_a_day_late,
           count(*) FILTER (copy_no = 1 AND delay > INTERVAL 7 DAY) AS over_a_week_late,
           max(published_at::DATE - changed_at::DATE)::INTEGER AS most_days_late
    FROM (
        SELECT *, published_at - changed_at AS delay,
               row_number() OVER (PARTITION BY change_id) AS copy_no
        FROM registration_changes
    )
    GROUP BY month_start
"""

CHANGE_FEED_ANOMALIES = f"""
    SELECT change_id, vehicle_id, change_kind, changed_at,
           CASE WHEN change_kind = 'add' THEN if(earlier <> 'remove', 'already_registered', NULL)
                WHEN earlier IS NULL THEN 'never_registered'
                WHEN earlier = 'remove' THEN 'already_removed' END AS problem
    FROM (
        SELECT *, coalesce(
            lag(change_kind) OVER (PARTITION BY vehicle_id ORDER BY changed_at, change_id),
            CASE WHEN vehicle_id IN (SELECT vehicle_id FROM registrations) THEN 'add' END
        ) AS earlier
        FROM {DISTINCT_CHANGES} WHERE vehicle_id IS NOT NULL
    )
    WHERE problem IS NOT NULL
"""
