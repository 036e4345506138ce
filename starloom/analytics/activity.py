"""Approximate distinct counts of changed vehicles over any date range, from daily sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    sequence,
    when,
    xxhash64,
)


def daily_sketches(changes: DataFrame, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch (2 ** precision buckets) of changed vehicles per state and day.

    IDs are hashed first because the sketch would otherwise ignore empty strings.
    """
    return (
        changes.where(isnotnull("vehicle_id"))
        .groupBy("state", col("changed_at").cast("date").alias("change_day"))
        .agg(hll_sketch_agg(xxhash64("vehicle_id"), precision).alias("sketch"))
    )


def trailing_distinct(sketches: DataFrame, days: int) -> DataFrame:
    """Estimate distinct counts for each sketch's day and the ``days``-day window ending on it."""
    daily_estimate = when(col("age") == 0, hll_sketch_estimate("sketch"))
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy("state", date_add("change_day", "age").alias("change_day"))
        .agg(
            F.max(daily_estimate).alias("approx_day"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias(f"approx_{days}_days"),
        )
        .where(isnotnull("approx_day"))
    )
