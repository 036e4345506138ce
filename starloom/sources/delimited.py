"""Read CSV files with an explicit schema.

Fields are comma-separated and may be double-quoted to contain commas. Whitespace is not trimmed.
Multiline records are not supported, so Spark can split a file of any size across tasks. Lines that
are empty or contain only spaces are skipped, and the first non-blank line is the header.

A path is either a single file or a directory of files. A ``file_name=<name>`` directory is treated
as one logical file whose part files each start with the header. file_path uniquely identifies a
file; file_name is for display only and may be repeated across directories.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    nullif,
    raise_error,
    regexp_replace,
    replace,
    size,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.types import StringType, StructType

from starloom.functions.delimited import header_names, split_fields
from starloom.functions.rows import first_name_where
from starloom.functions.text import parse
from starloom.sources.arrivals import create_file_stream_reader
from starloom.sources.header_lines import extract_non_blank_lines, read_header_lines

BadRecordMode = Literal["null", "drop", "fail"]

_FILE_PARTITION_PREFIX = "/file_name="
_EMPTY_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    header: bool = True,
    bad_records: BadRecordMode = "null",
    check_header: bool = False,
) -> DataFrame:
    """Read CSV records, mapping fields to ``schema`` by position. Empty fields become null.

    A record is malformed if it has the wrong number of fields or a field that fails to parse.
    ``bad_records="null"`` keeps it with nulls for missing or unparsable values, ``"drop"`` discards
    it, and ``"fail"`` fails the job. With ``check_header``, raise ``ValueError`` if a file's header
    doesn't match the schema's column names in order.
    """
    if bad_records not in ("null", "drop", "fail"):
        raise ValueError(
            f"bad_records must be 'null', 'drop' or 'fail', not {bad_records!r}"
        )
    if check_header:
        _validate_headers(spark, path, schema)
    if bad_records == "null":
        return read_fields(spark, path, header).select(parse_typed_fields(schema))
    is_valid = isnull("reason")
    if bad_records == "fail":
        error_message = concat_ws(": ", "reason", "file_name", "line_text", "file_path")
        is_valid = when(is_valid, True).otherwise(raise_error(error_message))
    return (
        inspect_records(spark, path, schema, header)
        .where(is_valid)
        .select(schema.fieldNames())
    )


def stream_delimited(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream records and their file_name from a directory, mapping fields by position."""
    records = _parse_records(create_file_stream_reader(spark).text(path), header=True)
    return records.select("file_name", *parse_typed_fields(schema))


def read_fields(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Return each record's file_name, file_path, raw line_text and array of fields."""
    return _parse_records(spark.read.text(path, recursiveFileLookup=True), header)


def parse_typed_fields(
    schema: StructType, indexes: Sequence[Column] | None = None
) -> list[Column]:
    """Parse ``fields`` into the columns of ``schema``, by position or zero-based ``indexes``."""
    fields, empty = col("fields"), lit("")
    return [
        parse(nullif(get(fields, index), empty), column.dataType).alias(column.name)
        for column, index in zip(schema, indexes or range(len(schema)), strict=True)
    ]


def inspect_records(
    spark: SparkSession, path: str, schema: StructType, header: bool = True
) -> DataFrame:
    """Return each record's source file, typed columns (mapped by position) and validation error.

    reason is too_few_fields, too_many_fields or bad_number; bad_column is the first column that
    fails to parse; line_text is the raw line. All three are null for a valid record.
    """
    field_count = size("fields")
    parse_failures = {
        column.name: isnull(column.name) & (get("fields", index) != "")
        for index, column in enumerate(schema)
        if not isinstance(column.dataType, StringType)
    }
    reasons = {
        "too_few_fields": field_count < len(schema),
        "too_many_fields": field_count > len(schema),
        "bad_number": isnotnull("bad_column"),
    }
    return (
        read_fields(spark, path, header)
        .select("*", *parse_typed_fields(schema))
        .withColumn(
            "bad_column",
            when(field_count == len(schema), first_name_where(parse_failures)),
        )
        .withColumn("reason", first_name_where(reasons))
        .withColumn("line_text", when(isnotnull("reason"), col("line_text")))
        .select(
            "file_name",
            *schema.fieldNames(),
            "line_text",
            "reason",
            "bad_column",
            "file_path",
        )
    )


def read_headers(spark: SparkSession, path: str) -> DataFrame:
    """Return file_name, header names and file_path per file. A blank file has an empty header."""
    by_file = read_header_lines(spark, path).groupBy(_file_name(), _file_path())
    column_names = coalesce(header_names(F.max("line_text")), array())
    return by_file.agg(column_names.alias("header")).select(
        "file_name", "header", "file_path"
    )


def expected_header(schema: StructType) -> Column:
    """Return the header that ``read_headers`` produces for a file written with ``schema``."""
    return lit([name.lower() for name in schema.fieldNames()])


def _validate_headers(spark: SparkSession, path: str, schema: StructType) -> None:
    mismatch = (
        read_headers(spark, path)
        .where(col("header") != expected_header(schema))
        .first()
    )
    if mismatch:
        raise ValueError(
            f"{mismatch.file_path} has the header {mismatch.header}, not {schema.names}"
        )


def _parse_records(text_df: DataFrame, header: bool) -> DataFrame:
    lines = extract_non_blank_lines(text_df)
    records = lines.where(~col("is_header")) if header else lines
    # Use a generator to split each line once. Spark inlines plain expressions into every filter.
    fields = explode(array(split_fields(col("line_text"))))
    return records.select(
        _file_name(), _file_path(), "line_text", fields.alias("fields")
    )


def _file_path() -> Column:
    return regexp_replace("uri", f"({_FILE_PARTITION_PREFIX}[^/]*)/.*", "$1").alias(
        "file_path"
    )


def _file_name() -> Column:
    uri = col("uri")
    partition_value = substring_index(
        substring_index(uri, _FILE_PARTITION_PREFIX, -1), "/", 1
    )
    partition_value = replace(partition_value, lit(_EMPTY_PARTITION_VALUE))
    # Decode twice: Spark escapes a partition value in the directory name, then again in the URI.
    name = when(
        uri.contains(_FILE_PARTITION_PREFIX), _url_decode(partition_value, times=2)
    )
    return name.otherwise(_url_decode(substring_index(uri, "/", -1), times=1)).alias(
        "file_name"
    )


def _url_decode(encoded: Column, times: int) -> Column:
    decoded = encoded
    for _ in range(times):
        decoded = url_decode(replace(decoded, lit("+"), lit("%2B")))
    return when(encoded.contains("%"), decoded).otherwise(encoded)
