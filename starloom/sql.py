"""Shared SQL fragments for each package's ``sql`` module.

Those modules define the expected results of the package's queries as plain single-node DuckDB SQL
over the registry tables. The library never runs them; tests use them to validate the Spark jobs.
"""

TYPE_KEY = "make, model, model_year, vehicle_type, cafv_eligibility, electric_range"
LOCATION_KEY = "county, city, state, postal_code"
UTILITY_KEY = "electric_utility"
KEY_COLUMNS = f"{TYPE_KEY}, {LOCATION_KEY}, {UTILITY_KEY}"
SOURCE_COLUMNS = (
    "vin_number, county, city, state, postal_code, model_year, make, model, vehicle_type, "
    "cafv_eligibility, electric_range, base_msrp, legislative_district, vehicle_id, "
    "vehicle_location, electric_utility, census_tract_2020"
)
NUMERIC_COLUMNS = {
    "postal_code": "INTEGER",
    "model_year": "INTEGER",
    "electric_range": "INTEGER",
    "base_msrp": "INTEGER",
    "census_tract_2020": "BIGINT",
}


def names(columns: str) -> list[str]:
    return columns.split(", ")


def format_columns(template: str, columns: str, separator: str = ", ") -> str:
    return separator.join(template.format(name) for name in names(columns))


def ascending(columns: str) -> str:
    return format_columns("{0} NULLS FIRST", columns)


def all_not_null(columns: str) -> str:
    return "(" + format_columns("{0} IS NOT NULL", columns, " AND ") + ")"


def same(left: str, right: str, columns: str) -> str:
    return format_columns(
        f"{left}.{{0}} IS NOT DISTINCT FROM {right}.{{0}}", columns, " AND "
    )


def integer(expr: str, sql_type: str = "BIGINT") -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS {sql_type}) END"


def cast_field(expr: str, column: str) -> str:
    """Return SQL that casts a CSV field to the type of its source column."""
    if column in NUMERIC_COLUMNS:
        return integer(expr, NUMERIC_COLUMNS[column])
    return f"nullif({expr}, '')"


def dimension(source: str, key: str, id_column: str) -> str:
    return f"""(
        SELECT *, row_number() OVER (ORDER BY {ascending(key)}) AS {id_column}
        FROM (SELECT DISTINCT {key} FROM {source})
    )"""


def with_row_numbers(source: str) -> str:
    return f"""(
        SELECT *, row_number() OVER (ORDER BY {ascending(SOURCE_COLUMNS)}) AS n FROM {source}
    )"""


def fact(source: str, kept: str = all_not_null(KEY_COLUMNS)) -> str:
    return f"""
        SELECT vin_number, base_msrp, legislative_district, n AS vehicle_id, vehicle_location,
               census_tract_2020, vehicletype_id, location_id, electric_utility_id
        FROM (SELECT * FROM {with_row_numbers(source)} WHERE {kept}) r
        JOIN {dimension(source, TYPE_KEY, "vehicletype_id")} t ON {same("r", "t", TYPE_KEY)}
        JOIN {dimension(source, LOCATION_KEY, "location_id")} l ON {same("r", "l", LOCATION_KEY)}
        JOIN {dimension(source, UTILITY_KEY, "electric_utility_id")} u
          ON {same("r", "u", UTILITY_KEY)}
    """


def first_row_per_vehicle(extract: str) -> str:
    """Return a subquery that selects the first row per vehicle, ordered by all source columns."""
    return f"""(
        SELECT * FROM {extract} WHERE vehicle_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY {ascending(SOURCE_COLUMNS)}) = 1
    )"""


DISTRICT = integer("trim(legislative_district, ' ')")

PROVIDERS = """list_distinct(
    [upper(trim(piece, ' ')) FOR piece IN string_split(electric_utility, '|')
     IF trim(piece, ' ') <> '']
)"""

POINT = r"^POINT \(([+-]?[0-9]+(?:\.[0-9]+)?) ([+-]?[0-9]+(?:\.[0-9]+)?)\)$"
POINT_X = f"try_cast(regexp_extract(vehicle_location, '{POINT}', 1) AS DOUBLE)"
POINT_Y = f"try_cast(regexp_extract(vehicle_location, '{POINT}', 2) AS DOUBLE)"
IS_VALID_POINT = f"""coalesce(
    abs({POINT_X}) <= 180 AND abs({POINT_Y}) <= 90 AND ({POINT_X} <> 0 OR {POINT_Y} <> 0), false
)"""

DISTINCT_CHANGES = "(SELECT DISTINCT * FROM registration_changes)"

LATEST_CHANGES = """(
    SELECT * FROM registration_changes WHERE vehicle_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY changed_at DESC, change_id DESC) = 1
)"""

_FIELDS = {
    name: f"fields[{index}]"
    for index, name in enumerate(names(SOURCE_COLUMNS), start=1)
}
_TYPED_FIELDS = ", ".join(
    f"{cast_field(field, name)} AS {name}" for name, field in _FIELDS.items()
)
_FIRST_BAD_NUMBER = " ".join(
    f"WHEN {_FIELDS[name]} <> '' AND {cast_field(_FIELDS[name], name)} IS NULL THEN '{name}'"
    for name in NUMERIC_COLUMNS
)

# CTEs that parse the CSV delivery into headers and records, mapping fields to columns by position.
DELIVERY_CTES = f"""
    lines AS (
        SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) = 1 AS is_header
        FROM extract_lines WHERE trim(line_text, ' ') <> ''
    ),
    split_lines AS (
        SELECT *, [trim(field, '"') FOR field IN regexp_extract_all(
            if(is_header AND line_text[1] = chr(65279), line_text[2:], line_text) || ',',
            '("[^"]*"|[^,]*),', 1
        )] AS fields
        FROM lines
    ),
    headers AS (
        SELECT file_name, coalesce([lower(field) FOR field IN fields], []) AS header
        FROM (SELECT DISTINCT file_name FROM extract_lines)
        LEFT JOIN (SELECT * FROM split_lines WHERE is_header) USING (file_name)
    ),
    records AS (
        SELECT file_name, line_text, fields, {_TYPED_FIELDS},
               CASE WHEN len(fields) <> 17 THEN NULL {_FIRST_BAD_NUMBER} END AS bad_column,
               CASE WHEN len(fields) < 17 THEN 'too_few_fields'
                    WHEN len(fields) > 17 THEN 'too_many_fields'
                    WHEN bad_column IS NOT NULL THEN 'bad_number' END AS reason
        FROM split_lines WHERE NOT is_header
    )
"""
