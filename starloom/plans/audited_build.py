"""A star schema build that tracks the outcome of every input record and validates its output."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, lit
from pyspark.sql.types import StructType

from starloom.functions.rows import any_null, first_name_where, total
from starloom.model import StarSpec
from starloom.operators.joins import lookup_join, union_all
from starloom.plans.star_build import write_star
from starloom.quality.keys import verify_star
from starloom.sources.delimited import expected_header, inspect_records, read_headers
from starloom.sources.filesystem import join_path, write_text
from starloom.sources.parquet import write_table
from starloom.sources.scratch import scratch_scope, spool

OUTCOMES = ("wrong_header", "malformed", "null_key", "loaded")

_FILE = ("file_name", "file_path")


def build_audited_star(
    spark: SparkSession,
    input_path: str,
    output: str,
    schema: StructType,
    spec: StarSpec,
) -> DataFrame:
    """Write a star schema from the valid records and return record counts per file and outcome.

    Each record is assigned the first of ``OUTCOMES`` that applies. ``output`` also receives the
    rejected records (set_aside), the returned counts (file_outcomes) and run_report.json. The
    report's status is "incomplete" until key validation passes, after which it lists the row count
    of every table.
    """
    with scratch_scope():
        has_wrong_header = (col("header") != expected_header(schema)).alias(
            "_wrong_header"
        )
        files_df = spool(
            read_headers(spark, input_path).select(*_FILE, has_wrong_header)
        )
        inspected_df = inspect_records(spark, input_path, schema)
        flagged_df = lookup_join(
            inspected_df, files_df.drop("file_name"), ["file_path"]
        )
        records_df = spool(_with_outcome(flagged_df, spec))

        _write_report(spark, output, status="incomplete")
        is_loaded = col("outcome") == "loaded"
        write_table(records_df.where(~is_loaded), join_path(output, "set_aside"))
        star = write_star(
            records_df.where(is_loaded).select(schema.fieldNames()), spec, output
        )
        outcomes_df = write_table(
            _count_outcomes(records_df, files_df), join_path(output, "file_outcomes")
        )

        totals_df = outcomes_df.agg(
            *(total(name).alias(name) for name in ("records", *OUTCOMES))
        )
        metrics = {**totals_df.first().asDict(), "table_rows": verify_star(star, spec)}
        _write_report(spark, output, status="complete", **metrics)
        return outcomes_df


def _write_report(spark: SparkSession, output: str, **report: object) -> None:
    write_text(
        spark, join_path(output, "run_report.json"), json.dumps(report, indent=2)
    )


def _with_outcome(records_df: DataFrame, spec: StarSpec) -> DataFrame:
    conditions = (
        col("_wrong_header"),
        isnotnull("reason"),
        any_null(spec.required_columns),
        lit(True),
    )
    outcome = first_name_where(dict(zip(OUTCOMES, conditions, strict=True)))
    return records_df.withColumn("outcome", outcome).drop("_wrong_header")


def _count_outcomes(records_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Count outcomes per file, adding a null-outcome row for each so that empty files appear."""
    combined_df = union_all(
        [records_df.select(*_FILE, "outcome"), files_df.select(*_FILE)]
    )
    return combined_df.groupBy(*_FILE).agg(
        count("outcome").alias("records"),
        *(count_if(col("outcome") == name).alias(name) for name in OUTCOMES),
    )
