"""DuckDB reference SQL for the ingest queries."""

from starloom.sql import DELIVERY_CTES, SOURCE_COLUMNS, names, cast_field

_EXPECTED_HEADER = str(names(SOURCE_COLUMNS))
_FIELDS_BY_NAME = ", ".join(
    cast_field(f"fields[list_position(header, '{name}')]", name) + f" AS {name}"
    for name in names(SOURCE_COLUMNS)
)

CSV_READ_PERMISSIVE = f"WITH {DELIVERY_CTES} SELECT {SOURCE_COLUMNS} FROM records"

CSV_QUARANTINE_BAD_RECORDS = f"""
    WITH {DELIVERY_CTES}
    SELECT file_name, line_text, reason, bad_column FROM records WHERE reason IS NOT NULL
"""

CSV_STRICT_FILE_GATE = f"""
    WITH {DELIVERY_CTES}
    SELECT file_name, {SOURCE_COLUMNS} FROM records
    WHERE file_name NOT IN (SELECT file_name FROM records WHERE reason IS NOT NULL)
"""

CSV_HEADER_CHECK = f"""
    WITH {DELIVERY_CTES}
    SELECT file_name,
           len(header)::INTEGER AS field_count,
           CASE WHEN header = expected THEN 'match'
                WHEN list_sort(header) = list_sort(expected) THEN 'reordered'
                ELSE 'different' END AS status,
           list_min([i FOR i IN range(1, 19) IF header[i] IS DISTINCT FROM expected[i]])::INTEGER
               AS first_mismatch,
           coalesce(array_to_string([e FOR e IN expected IF NOT list_contains(header, e)], ','), '')
               AS missing_columns,
           len([h FOR h IN header IF NOT list_contains(expected, h)])::INTEGER AS unknown_fields
    FROM (SELECT *, {_EXPECTED_HEADER} AS expected FROM headers)
"""

CSV_READ_BY_HEADER = f"""
    WITH {DELIVERY_CTES}
    SELECT file_name, {_FIELDS_BY_NAME}
    FROM records JOIN headers USING (file_name)
    WHERE list_has_any(header, {_EXPECTED_HEADER})
"""

PARQUET_PARTITION_REPLACE = """
    WITH recent AS (SELECT * FROM registrations WHERE model_year >= 2023)
    SELECT * FROM recent
    UNION ALL
    SELECT * FROM registrations_prior ANTI JOIN recent USING (model_year)
"""
