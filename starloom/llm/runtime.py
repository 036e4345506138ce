"""Spark session helpers for corpus operators: worker setup and intermediate materialization."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.parquet import write_table
from starloom.sources.scratch import new_scratch_folder, scratch_scope
from starloom.workers import ship_library

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_ENABLED_WHILE_WRITING = (
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    "spark.sql.adaptive.forceOptimizeSkewedJoin",
)


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the Python workers and limit the Arrow batch size.

    Spark's default batch size suits narrow rows, so use 4 MB unless the session sets a byte limit.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "4m")
    ship_library(spark)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back, freeing its shuffle files.

    Spark otherwise keeps shuffle files until garbage collection, so a multi-step job would need
    disk space for all of its shuffles at once. Skew join optimization is forced during the write:
    by default, Spark leaves a hot key in one task if the next step can reuse the join's partitioning.
    """
    return materialize_steps(df.sparkSession, lambda: df)


def materialize_steps(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df``, then delete the intermediate tables it wrote."""
    scratch_dir = new_scratch_folder(spark, "spool")
    original_conf = {key: spark.conf.get(key) for key in _ENABLED_WHILE_WRITING}
    for key in original_conf:
        spark.conf.set(key, "true")
    try:
        with scratch_scope():
            return write_table(build_df(), scratch_dir)
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
