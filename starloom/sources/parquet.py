"""Read and write tables stored as directories of Parquet files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from starloom.sources.filesystem import join_path, exists

SUCCESS_MARKER = "_SUCCESS"


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet table. Pass ``schema`` to skip schema inference."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the entire table at ``path`` with ``df`` and return the stored table."""
    _create_overwrite_writer(df, partition_by, "static").parquet(path)
    return _read_back(df, path)


def write_and_count(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Call ``write_table`` and also return the row count, computed without reading any columns.

    An ``Observation`` would avoid the extra job, but in Spark 4.1 it makes the session
    unserializable, which breaks prediction with trained models.
    """
    stored_df = write_table(df, path)
    return stored_df, stored_df.count()


def replace_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Overwrite only the partitions present in ``df`` and return the entire stored table.

    Files in all other partitions are left unchanged.
    """
    if not partition_by:
        raise ValueError("replacing partitions needs at least one partition column")
    _create_overwrite_writer(df, partition_by, "dynamic").parquet(path)
    return _read_back(df, path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a ``write_table`` to ``path`` completed successfully."""
    return exists(spark, join_path(path, SUCCESS_MARKER))


def _create_overwrite_writer(
    df: DataFrame, partition_by: Sequence[str], mode: str
) -> DataFrameWriter:
    if partition_by:
        # Unlike repartition, rebalance splits skewed partitions as well as coalescing small ones.
        df = df.hint("rebalance", *partition_by)
    return (
        df.write.mode("overwrite")
        .partitionBy(*partition_by)
        .option("partitionOverwriteMode", mode)
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )


def _read_back(df: DataFrame, path: str) -> DataFrame:
    stored_df = read_table(df.sparkSession, path, df.schema)
    return (
        stored_df if stored_df.columns == df.columns else stored_df.select(*df.columns)
    )
