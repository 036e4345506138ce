"""Helpers for Spark session creation, library configuration and concurrent jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BROADCAST_BYTES = "spark.starloom.broadcastBytes"
HOT_KEY_ROWS = "spark.starloom.hotKeyRows"
SLICE_ROWS = "spark.starloom.sliceRows"

Item = TypeVar("Item")
Result = TypeVar("Result")


def session_builder(app_name: str = "starloom") -> SparkSession.Builder:
    """Return the session builder used by the CLI. The library also works with any other session.

    Builds and streams run many queries with the same plan structure, so generated code is cached
    and shared. Master, memory and partition settings are left to spark-submit.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
    )


def get_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes, applied to a table's measured uncompressed size."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 1024 * 1024)))


def get_hot_key_rows(spark: SparkSession) -> int:
    """Return the row count at which a key is considered hot and is split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS, "100000"))


def slice_rows(spark: SparkSession) -> int:
    """Return the approximate maximum rows sorted per task when numbering a stored table."""
    return int(spark.conf.get(SLICE_ROWS, "2000000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as a report, using Arrow so no Python worker is needed."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``func`` concurrently on a small number of items so their Spark jobs share the cluster.

    Waits for all calls to finish before returning or raising. The threads inherit the caller's job
    group and scratch scope.
    """
    with ThreadPoolExecutor() as pool:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
