"""A materialized dashboard summary that is updated incrementally per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from starloom.functions.rows import positive_or_null, total
from starloom.operators.joins import union_all
from starloom.registry import BIGINT, select_feed_schema
from starloom.sources.scratch import spool
from starloom.sources.versioned import UpsertTable

GROUP = ("state", "county", "make")


def summarize(extract: DataFrame) -> DataFrame:
    """Count vehicles and sum their positive electric ranges by state, county and make."""
    return extract.groupBy(*GROUP).agg(
        count("*").alias("vehicles"),
        total(positive_or_null("electric_range")).alias("range_sum"),
    )


class StoredSummary:
    """Materializes the result of ``summarize`` for the last extract passed to ``update``."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            select_feed_schema(*GROUP).add("vehicles", BIGINT).add("range_sum", BIGINT)
        )
        self._table = UpsertTable(spark, path, schema, _sum_measures)

    def update(self, extract: DataFrame) -> DataFrame:
        """Upsert deltas for the changed groups, and return those groups with their operation."""
        existing = self.read().toDF(*GROUP, "old_vehicles", "old_range_sum")
        new_count = total("vehicles")
        old_count = total("old_vehicles")
        operation = (
            when(old_count == 0, "insert")
            .when(new_count == 0, "delete")
            .otherwise("update")
        )
        changes = spool(
            union_all([summarize(extract), existing])
            .groupBy(*GROUP)
            .agg(
                operation.alias("operation"),
                new_count.alias("vehicles"),
                total("range_sum").alias("range_sum"),
                (new_count - old_count).alias("vehicles_delta"),
                (total("range_sum") - total("old_range_sum")).alias("range_delta"),
            )
            .where((col("vehicles_delta") != 0) | (col("range_delta") != 0))
        )
        deltas = changes.select(*GROUP, "vehicles_delta", "range_delta")
        self._table.upsert(deltas.toDF(*GROUP, "vehicles", "range_sum"))
        return changes

    def read(self) -> DataFrame:
        return self._table.read()


def _sum_measures(df: DataFrame) -> DataFrame:
    totals = df.groupBy(*GROUP).agg(
        F.sum("vehicles").alias("vehicles"), F.sum("range_sum").alias("range_sum")
    )
    return totals.where((col("vehicles") != 0) | (col("range_sum") != 0))
