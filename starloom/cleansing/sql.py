"""DuckDB reference SQL for the cleansing queries that have exact results."""

from starloom.sql import (
    IS_VALID_POINT,
    KEY_COLUMNS,
    LOCATION_KEY,
    POINT,
    SOURCE_COLUMNS,
    TYPE_KEY,
    UTILITY_KEY,
    ascending,
    format_columns,
    all_not_null,
)

_NULL_COUNT = format_columns("({0} IS NULL)::INTEGER", SOURCE_COLUMNS, " + ")

DEDUPE_VEHICLES = f"""
    SELECT {SOURCE_COLUMNS}, (sum(n) OVER vehicle)::BIGINT AS copies,
           count(*) OVER vehicle AS versions
    FROM (SELECT *, count(*) AS n FROM registrations WHERE vehicle_id IS NOT NULL GROUP BY ALL)
    WINDOW vehicle AS (PARTITION BY vehicle_id)
    QUALIFY row_number() OVER (vehicle ORDER BY {_NULL_COUNT}, {ascending(SOURCE_COLUMNS)}) = 1
"""

VIN_TYPE_CONFLICTS = f"""
    SELECT vin_number, count(*) OVER vin AS variants, (sum(n) OVER vin)::BIGINT AS row_count,
           make, model, model_year, (sum(n) OVER vin - n)::BIGINT AS dissenting_rows
    FROM (
        SELECT vin_number, make, model, model_year, count(*) AS n FROM registrations
        WHERE {all_not_null("vin_number, make, model, model_year")} GROUP BY ALL
    )
    WINDOW vin AS (PARTITION BY vin_number)
    QUALIFY variants > 1 AND row_number() OVER (vin ORDER BY n DESC, make, model, model_year) = 1
"""

# DuckDB's levenshtein counts bytes, so the single-edit check is implemented here on code points.
CITY_SPELLING_GROUPS = """
    WITH RECURSIVE spellings AS (
        SELECT state, county, upper(trim(city, ' ')) AS spelling, count(*) AS row_count
        FROM registrations
        WHERE state IS NOT NULL AND county IS NOT NULL AND trim(city, ' ') <> '' GROUP BY ALL
    ),
    shortened AS (
        SELECT *, [left(spelling, i) || substr(spelling, i + 2) FOR i IN range(length(spelling))]
                      AS less_one
        FROM spellings
    ),
    links AS (
        SELECT state, county, a.spelling AS other, b.spelling AS onward
        FROM shortened a JOIN shortened b USING (state, county)
        WHERE CASE length(a.spelling) - length(b.spelling)
            WHEN 1 THEN list_contains(a.less_one, b.spelling)
            WHEN -1 THEN list_contains(b.less_one, a.spelling)
            WHEN 0 THEN list_bool_or([two[1] = two[2] FOR two IN list_zip(a.less_one, b.less_one)])
        END
    ),
    reached AS (
        SELECT state, county, spelling, spelling AS other FROM spellings
        UNION
        SELECT state, county, spelling, onward FROM reached JOIN links USING (state, county, other)
    )
    SELECT s.state, s.county, s.spelling, s.row_count,
           first(o.spelling ORDER BY o.row_count DESC, o.spelling) AS standard_city,
           count(*) AS group_size
    FROM spellings s
    JOIN reached r USING (state, county, spelling)
    JOIN spellings o ON o.state = r.state AND o.county = r.county AND o.spelling = r.other
    GROUP BY ALL
"""


def _majority_subquery(lookup_key: str, columns: str, predicate: str) -> str:
    return f"""(
        SELECT {lookup_key}, {columns} FROM registrations WHERE {predicate} GROUP BY {lookup_key}, {columns}
        QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY {lookup_key})
    )"""


def _join_majority_member(alias: str, lookup_key: str, natural_key: str) -> str:
    return f"""
        LEFT JOIN (
            SELECT {lookup_key} AS clue, {format_columns("{0} AS usual_{0}", natural_key)}
            FROM {_majority_subquery(lookup_key, natural_key, all_not_null(natural_key))}
        ) {alias} ON {alias}.clue = r.{lookup_key}
            AND {format_columns("(r.{0} IS NULL OR r.{0} = usual_{0})", natural_key, " AND ")}
    """


_FILLED = format_columns("coalesce(r.{0}, usual_{0}) AS {0}", KEY_COLUMNS)
_FILLED_NAMES = format_columns(
    "CASE WHEN r.{0} IS NULL AND usual_{0} NOTNULL THEN '{0}' END", KEY_COLUMNS
)

FACT_RECOVERED_ROWS = f"""
    SELECT *, {all_not_null(KEY_COLUMNS)} AS recovered
    FROM (
        SELECT r.* REPLACE ({_FILLED}), concat_ws(',', {_FILLED_NAMES}) AS filled_columns
        FROM (SELECT * FROM registrations WHERE NOT {all_not_null(KEY_COLUMNS)}) r
        {_join_majority_member("t", "vin_number", TYPE_KEY)}
        {_join_majority_member("l", "census_tract_2020", LOCATION_KEY)}
        {_join_majority_member("u", "census_tract_2020", UTILITY_KEY)}
    )
"""

VEHICLE_POINT_REPAIR = rf"""
    SELECT census_tract_2020, vehicle_location, count(*) AS vehicles,
           CASE WHEN vehicle_location IS NULL THEN 'missing'
                WHEN vehicle_location = centre THEN NULL
                WHEN regexp_replace(vehicle_location, '{POINT}', 'POINT (\2 \1)') = centre
                    THEN 'swapped'
                WHEN NOT {IS_VALID_POINT} THEN 'no_real_point'
                WHEN centre IS NOT NULL THEN 'elsewhere' END AS problem,
           centre AS repaired_location
    FROM registrations
    LEFT JOIN {_majority_subquery("census_tract_2020", "vehicle_location", IS_VALID_POINT)} u(tract, centre)
        ON tract = census_tract_2020
    GROUP BY census_tract_2020, vehicle_location, centre HAVING problem IS NOT NULL
"""
