"""Validate CSV headers against the declared schema, and map fields to columns by header name."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    array_max,
    array_position,
    col,
    get,
    nullifzero,
    size,
    sort_array,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from starloom.ingest.records import IngestResult
from starloom.operators.joins import lookup_join
from starloom.sources.delimited import (
    expected_header,
    read_fields,
    read_headers,
    parse_typed_fields,
)
from starloom.sources.parquet import write_table
from starloom.sources.scratch import spool

log = logging.getLogger(__name__)


def check_headers(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Compare each file's header with the schema, ignoring case, and report the differences.

    ``status`` is match, reordered or different. ``first_mismatch`` is the 1-based position of the
    first field that differs from the schema.
    """
    header = col("header")
    expected = expected_header(schema)
    position_matches = zip_with(
        header,
        expected,
        lambda actual_name, expected_name: actual_name.eqNullSafe(expected_name),
    )
    status = (
        when(header == expected, "match")
        .when(sort_array(header) == sort_array(expected), "reordered")
        .otherwise("different")
    )
    unknown_fields = F.filter(header, lambda name: ~array_contains(expected, name))
    return read_headers(spark, path).select(
        "file_name",
        size(header).alias("field_count"),
        status.alias("status"),
        nullifzero(array_position(position_matches, False).cast("int")).alias(
            "first_mismatch"
        ),
        array_join(array_except(expected, header), ",").alias("missing_columns"),
        size(unknown_fields).alias("unknown_fields"),
        "file_path",
    )


def read_by_header(
    spark: SparkSession, path: str, schema: StructType, report_path: str
) -> IngestResult:
    """Read files with varying column order and count into a single schema.

    Each column maps to the first header field with its name, or is null if there is none. Files
    with no matching columns are rejected and listed in a table at ``report_path``. Records are
    joined to their file's field positions, so a single scan handles any number of layouts.
    """
    expected_names = expected_header(schema)
    header_positions = transform(
        expected_names, lambda name: array_position("header", name) - 1
    )
    layouts_df = spool(
        read_headers(spark, path).withColumn(
            "indexes", header_positions.cast("array<int>")
        )
    )
    has_known_column = array_max("indexes") >= 0
    rejected_df = write_table(
        layouts_df.where(~has_known_column).drop("indexes"), report_path
    )
    log.info(
        "Left out %d files of %s, listed in %s", rejected_df.count(), path, report_path
    )

    positions_df = layouts_df.where(has_known_column).select("file_path", "indexes")
    records_df = lookup_join(read_fields(spark, path), positions_df, ["file_path"])
    indexes = [get("indexes", i) for i in range(len(schema))]
    return IngestResult(
        records_df.select("file_name", *parse_typed_fields(schema, indexes)),
        rejected_df,
    )
