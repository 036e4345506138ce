"""Fleet growth, migration and retention between two extracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    least,
    lit,
    try_divide,
)

from starloom.functions.rows import any_null
from starloom.operators.histograms import rank_descending
from starloom.operators.joins import lookup_join
from starloom.sources.scratch import spool
from starloom.upkeep.comparison import join_extracts


def growth_ranking(
    old_df: DataFrame, new_df: DataFrame, region_col: str, area_col: str
) -> DataFrame:
    """Compute each area's change in vehicle count and its gain_rank within its region."""
    combined = old_df.select(
        region_col, area_col, lit(False).alias("is_newer")
    ).unionByName(new_df.select(region_col, area_col, lit(True).alias("is_newer")))
    area_growth = (
        combined.where(~any_null([region_col, area_col]))
        .groupBy(region_col, area_col)
        .agg(
            count_if(~col("is_newer")).alias("vehicles_before"),
            count_if("is_newer").alias("vehicles_now"),
        )
        .withColumn("gained", col("vehicles_now") - col("vehicles_before"))
        .withColumn("growth", try_divide("gained", "vehicles_before"))
    )
    return rank_descending(area_growth, [region_col], "gained", "gain_rank")


def county_flows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Count vehicle moves per origin and destination county, gross and net of reverse moves."""
    pair_window = Window.partitionBy(least("old", "new"), greatest("old", "new"))
    return (
        join_extracts(old_df, new_df, "vehicle_id", ["state", "county"], "inner")
        .where(~any_null(["old.state", "old.county", "new.state", "new.county"]))
        .where(col("old") != col("new"))
        .groupBy("old", "new")
        .agg(count("*").alias("vehicles"))
        .select(
            col("old.state").alias("from_state"),
            col("old.county").alias("from_county"),
            col("new.state").alias("to_state"),
            col("new.county").alias("to_county"),
            "vehicles",
            (2 * col("vehicles") - F.sum("vehicles").over(pair_window)).alias(
                "net_vehicles"
            ),
        )
    )


def retention(
    old_df: DataFrame, new_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute retention per group of ``old_df``, counting vehicles found anywhere in ``new_df``."""
    old_vehicles = (
        old_df.where(isnotnull("vehicle_id"))
        .select("vehicle_id", *group_cols)
        .distinct()
    )
    current_ids = spool(
        new_df.select("vehicle_id", lit(True).alias("present")).distinct()
    )
    return (
        lookup_join(
            old_vehicles, current_ids, ["vehicle_id"], "left", skewed_like=old_df
        )
        .groupBy(*group_cols)
        .agg(count("*").alias("vehicles_before"), count("present").alias("retained"))
        .withColumn("retention", col("retained") / col("vehicles_before"))
    )
