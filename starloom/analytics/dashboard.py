"""Dashboard measures over the vehicle star schema, either staged or loaded into the warehouse.

Each query inner-joins only the dimensions it needs, dropping fact rows with unmatched keys.
Window functions run over pre-aggregated counts, never over individual vehicle rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count_distinct,
    count_if,
    desc,
    get,
    grouping_id,
    isnotnull,
    lag,
    lit,
    rank,
    row_number,
    try_divide,
    when,
)

from starloom.functions.rows import any_null, positive_or_null, total
from starloom.functions.text import convert
from starloom.model import Dimension, Star
from starloom.operators.facts import flatten
from starloom.operators.joins import lookup_join
from starloom.registry import (
    BATTERY,
    BIGINT,
    ELIGIBLE,
    LOCATION,
    NOT_ELIGIBLE,
    PLUG_IN_HYBRID,
    VEHICLE_TYPE,
)
from starloom.sources.scratch import spool

FILTERS = ("state", "model_year", "vehicle_type", "cafv_eligibility")
GEOGRAPHY = ("state", "county", "city")


def overview(star: Star) -> DataFrame:
    """Summarize fleet size, variety, BEV and eligibility shares, mean range and price by state."""
    return (
        _vehicles(star, VEHICLE_TYPE, LOCATION)
        .groupBy("state", "make", "model")
        .agg(
            F.count("*").alias("vehicles"),
            _count_equal("vehicle_type", BATTERY).alias("battery"),
            _count_equal("cafv_eligibility", ELIGIBLE).alias("eligible"),
            F.sum(positive_or_null("electric_range")).alias("range_sum"),
            F.count(positive_or_null("electric_range")).alias("rated"),
            F.sum(positive_or_null("base_msrp")).alias("msrp_sum"),
            F.count(positive_or_null("base_msrp")).alias("priced"),
        )
        .groupBy("state")
        .agg(
            F.sum("vehicles").alias("vehicles"),
            count_distinct("make").alias("makes"),
            count_if(~any_null(["make", "model"])).alias("models"),
            _ratio_of_sums("battery", "vehicles").alias("bev_share"),
            _ratio_of_sums("eligible", "vehicles").alias("eligible_share"),
            _ratio_of_sums("range_sum", "rated").alias("mean_range"),
            _ratio_of_sums("msrp_sum", "priced").alias("mean_msrp"),
        )
    )


def adoption(star: Star) -> DataFrame:
    """Count vehicles by state, type and model year, with running totals and yearly growth."""
    year_window = Window.partitionBy("state", "vehicle_type").orderBy("model_year")
    is_consecutive_year = lag("model_year").over(year_window) + 1 == col("model_year")
    prior_year_count = when(is_consecutive_year, lag("vehicles").over(year_window))
    return (
        _vehicles(star, VEHICLE_TYPE, LOCATION)
        .where(isnotnull("model_year"))
        .groupBy("state", "vehicle_type", "model_year")
        .agg(F.count("*").alias("vehicles"))
        .withColumns(
            {
                "running_vehicles": F.sum("vehicles").over(year_window),
                "growth": (col("vehicles") - prior_year_count) / prior_year_count,
            }
        )
    )


def make_shares(star: Star) -> DataFrame:
    """Compute each make's share and rank per model year, and the year's Herfindahl index."""
    year_window = Window.partitionBy("model_year")
    return (
        _vehicles(star, VEHICLE_TYPE)
        .where(~any_null(["model_year", "make"]))
        .groupBy("model_year", "make")
        .agg(F.count("*").alias("vehicles"))
        .withColumn("share", col("vehicles") / F.sum("vehicles").over(year_window))
        .withColumn(
            "make_rank",
            rank().over(year_window.orderBy(desc("vehicles"))).cast("bigint"),
        )
        .withColumn(
            "concentration", F.sum(col("share") * col("share")).over(year_window)
        )
    )


def top_models(star: Star, count: int = 5) -> DataFrame:
    """Return each county's ``count`` most registered models and their share of its vehicles."""
    county_window = Window.partitionBy("state", "county")
    rank_window = county_window.orderBy(desc("vehicles"), "make", "model")
    return (
        _vehicles(star, VEHICLE_TYPE, LOCATION)
        .where(~any_null(["state", "county", "make", "model"]))
        .groupBy("state", "county", "make", "model")
        .agg(F.count("*").alias("vehicles"))
        .withColumn("share", col("vehicles") / F.sum("vehicles").over(county_window))
        .withColumn("model_rank", row_number().over(rank_window))
        .where(col("model_rank") <= count)
        .select("state", "county", "model_rank", "make", "model", "vehicles", "share")
    )


def geography(star: Star) -> DataFrame:
    """Roll up vehicle and VIN prefix counts by city, county, state and total, with parent_share."""
    depth = col("depth")
    rollup_df = spool(
        _vehicles(star, LOCATION)
        .groupBy(*GEOGRAPHY, "vin_number")
        .count()
        .rollup(*GEOGRAPHY)
        .agg(
            (len(GEOGRAPHY) - bit_count(grouping_id())).alias("depth"),
            F.sum("count").alias("vehicles"),
            count_distinct("vin_number").alias("vin_prefixes"),
        )
    )
    geo_path = array(*GEOGRAPHY)
    parents = rollup_df.where(depth < len(GEOGRAPHY)).select(
        F.slice(geo_path, 1, depth).alias("parent"),
        col("vehicles").alias("parent_vehicles"),
    )
    children = rollup_df.withColumn(
        "parent", when(depth > 0, F.slice(geo_path, 1, depth - 1))
    )
    return lookup_join(children, parents, ["parent"], "left").select(
        get(lit(["total", *GEOGRAPHY]), depth).alias("geo_level"),
        *GEOGRAPHY,
        "vehicles",
        "vin_prefixes",
        (col("vehicles") / col("parent_vehicles")).alias("parent_share"),
    )


def filter_cube(star: Star) -> DataFrame:
    """Build a cube of measures over ``FILTERS``; all_mask sets a bit for each rolled-up column.

    The fact table is pre-aggregated at the finest grain, so only the aggregates are expanded 16x.
    """
    return (
        _vehicles(star, VEHICLE_TYPE, LOCATION)
        .groupBy(*FILTERS, "make")
        .agg(
            F.count("*").alias("vehicles"),
            F.count(positive_or_null("electric_range")).alias("rated_vehicles"),
            total(positive_or_null("electric_range")).alias("range_sum"),
        )
        .cube(*FILTERS)
        .agg(
            grouping_id().cast("int").alias("all_mask"),
            *(
                F.sum(name).alias(name)
                for name in ("vehicles", "rated_vehicles", "range_sum")
            ),
            count_distinct("make").alias("makes"),
        )
        .select(
            "all_mask", *FILTERS, "vehicles", "rated_vehicles", "range_sum", "makes"
        )
    )


def district_mix(star: Star) -> DataFrame:
    """Count vehicles by type and eligibility per state and district (null if non-numeric)."""
    source_type = star.fact.schema["legislative_district"].dataType
    district = convert(col("legislative_district"), source_type, BIGINT)
    bev_count, phev_count = (
        _count_equal("vehicle_type", code) for code in (BATTERY, PLUG_IN_HYBRID)
    )
    eligible, not_eligible = (
        _count_equal("cafv_eligibility", code) for code in (ELIGIBLE, NOT_ELIGIBLE)
    )
    return (
        _vehicles(star, VEHICLE_TYPE, LOCATION)
        .groupBy("state", district.alias("district"))
        .agg(
            F.count("*").alias("vehicles"),
            bev_count.alias("bev"),
            phev_count.alias("phev"),
            (F.count("*") - bev_count - phev_count).alias("other_type"),
            eligible.alias("eligible"),
            not_eligible.alias("not_eligible"),
            (F.count("*") - eligible - not_eligible).alias("other_eligibility"),
        )
    )


def _vehicles(star: Star, *dimensions: Dimension) -> DataFrame:
    """Join the fact table to ``dimensions``, casting electric_range (a string in the warehouse)."""
    dim_tables = {dimension: star.members[dimension] for dimension in dimensions}
    if VEHICLE_TYPE in dim_tables:
        range_miles = col("electric_range").cast("int")
        dim_tables[VEHICLE_TYPE] = dim_tables[VEHICLE_TYPE].withColumn(
            "electric_range", range_miles
        )
    return flatten(Star(star.fact, dim_tables), "inner")


def _count_equal(column: str, code: str) -> Column:
    return count_if(col(column) == code)


def _ratio_of_sums(numerator: str, denominator: str) -> Column:
    return try_divide(F.sum(numerator), F.sum(denominator))
