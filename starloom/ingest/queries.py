"""Ingestion queries over the tables in a registry directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.ingest.headers import check_headers, read_by_header
from starloom.ingest.records import (
    accept_valid_files,
    land_records,
    quarantine_bad_records,
)
from starloom.registry import EXTRACT_SCHEMA, Registry
from starloom.sources.parquet import replace_partitions, write_table
from starloom.sources.scratch import new_scratch_folder

FIRST_RECENT_MODEL_YEAR = 2023


def csv_read_permissive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all delivered records by column position, setting unparseable values to null."""
    delivery_path = Registry(spark, data_dir).restore_delivery()
    records_df, _ = land_records(
        spark, delivery_path, EXTRACT_SCHEMA, new_scratch_folder(spark, "records")
    )
    return records_df


def csv_quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the valid records and return the quarantined lines with their rejection reasons."""
    delivery_path = Registry(spark, data_dir).restore_delivery()
    ingest_result = quarantine_bad_records(
        spark, delivery_path, EXTRACT_SCHEMA, new_scratch_folder(spark, "intake")
    )
    return ingest_result.rejected.drop("file_path")


def csv_strict_file_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered records, rejecting any file that contains a malformed record."""
    delivery_path = Registry(spark, data_dir).restore_delivery()
    return accept_valid_files(
        spark, delivery_path, EXTRACT_SCHEMA, new_scratch_folder(spark, "intake")
    ).accepted


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each file's header differs from the extract schema."""
    delivery_path = Registry(spark, data_dir).restore_delivery()
    return check_headers(spark, delivery_path, EXTRACT_SCHEMA).drop("file_path")


def csv_read_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered records, mapping fields to columns by each file's header."""
    delivery_path = Registry(spark, data_dir).restore_delivery()
    return read_by_header(
        spark, delivery_path, EXTRACT_SCHEMA, new_scratch_folder(spark, "left-out")
    ).accepted


def parquet_partition_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the prior extract by model year, then overwrite recent years from the latest."""
    registry = Registry(spark, data_dir)
    table_path = new_scratch_folder(spark, "by-model-year")
    write_table(registry.prior_extract(), table_path, ["model_year"])
    recent_df = registry.extract().where(col("model_year") >= FIRST_RECENT_MODEL_YEAR)
    return replace_partitions(recent_df, table_path, ["model_year"])
