"""Ingest CSV records into Parquet: load all rows, quarantine bad rows, or reject invalid files."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, isnull
from pyspark.sql.types import StructType

from starloom.operators.joins import lookup_join
from starloom.sources.delimited import inspect_records, read_delimited
from starloom.sources.filesystem import join_path
from starloom.sources.parquet import write_and_count, write_table
from starloom.sources.scratch import scratch_scope, spool

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestResult:
    """The accepted records and a report of the rejected records or files."""

    accepted: DataFrame
    rejected: DataFrame


def land_records(
    spark: SparkSession,
    path: str,
    schema: StructType,
    output: str,
    **read_options: object,
) -> tuple[DataFrame, int]:
    """Load the files into a Parquet table in one pass and return the table and its record count.

    ``read_options`` are forwarded to ``read_delimited``.
    """
    records, count = write_and_count(
        read_delimited(spark, path, schema, **read_options), output
    )
    log.info("Read %d records from %s", count, path)
    return records, count


def quarantine_bad_records(
    spark: SparkSession, path: str, schema: StructType, output: str
) -> IngestResult:
    """Write valid records to ``output/records`` and quarantine the rest.

    ``output/quarantine`` contains each malformed line and its rejection reason.
    """
    with scratch_scope():
        records = spool(inspect_records(spark, path, schema))
        valid_records = records.where(isnull("reason")).select(schema.fieldNames())
        bad_records = records.where(isnotnull("reason")).drop(*schema.fieldNames())
        return IngestResult(
            write_table(valid_records, join_path(output, "records")),
            write_table(bad_records, join_path(output, "quarantine")),
        )


def accept_valid_files(
    spark: SparkSession, path: str, schema: StructType, output: str
) -> IngestResult:
    """Write records from files that have no malformed records to ``output/records``.

    ``output/refused_files`` lists each rejected file with its ``malformed_records`` count.
    """
    with scratch_scope():
        records = spool(
            inspect_records(spark, path, schema).drop("line_text", "bad_column")
        )
        malformed_counts = (
            records.where(isnotnull("reason"))
            .groupBy("file_name", "file_path")
            .agg(F.count("*").alias("malformed_records"))
        )
        report_path = join_path(output, "refused_files")
        rejected = write_table(malformed_counts, report_path)
        log.info(
            "Refused %d files of %s, listed in %s", rejected.count(), path, report_path
        )
        valid_records = lookup_join(
            records, rejected.select("file_path"), ["file_path"], "left_anti"
        )
        accepted = valid_records.drop("reason", "file_path")
        return IngestResult(
            write_table(accepted, join_path(output, "records")), rejected
        )
