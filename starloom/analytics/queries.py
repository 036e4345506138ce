"""Reporting queries over the tables in a registry directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.analytics import (
    activity,
    dashboard,
    distributions,
    emissions,
    providers,
    turnover,
)
from starloom.operators import sampling
from starloom.registry import Registry
from starloom.sources.parquet import write_table
from starloom.sources.scratch import new_scratch_folder


def fleet_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's summary metrics per state."""
    return dashboard.overview(Registry(spark, data_dir).staged_star())


def adoption_by_model_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adoption trend per state and vehicle type."""
    return dashboard.adoption(Registry(spark, data_dir).staged_star())


def make_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each make's share and rank per model year, with that year's market concentration."""
    return dashboard.make_shares(Registry(spark, data_dir).staged_star())


def top_models_per_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most registered models in each county."""
    return dashboard.top_models(Registry(spark, data_dir).staged_star(), count=5)


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return drill-down counts at the total, state, county and city levels."""
    return dashboard.geography(Registry(spark, data_dir).staged_star())


def dashboard_cube_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the dashboard's measures for every combination of its filters."""
    cube = dashboard.filter_cube(Registry(spark, data_dir).staged_star())
    return write_table(cube, new_scratch_folder(spark, "dashboard"))


def district_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicles by type and incentive eligibility per legislative district."""
    return dashboard.district_mix(Registry(spark, data_dir).staged_star())


def emissions_avoided_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate annual fuel savings and avoided emissions per county and provider."""
    registry = Registry(spark, data_dir)
    grid = emissions.get_latest_intensities(registry.grid_reports())
    return emissions.avoided_emissions(registry.staged_star(), grid=grid)


def range_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact electric range and list price statistics per make and vehicle type."""
    extract = Registry(spark, data_dir).extract()
    return distributions.range_and_price_stats(extract, ["make", "vehicle_type"])


def approx_range_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate electric range quantiles per vehicle type and model year."""
    extract = Registry(spark, data_dir).extract()
    return distributions.range_deciles(extract, ["vehicle_type", "model_year"])


def approx_changed_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches per state and estimate distinct vehicles changed over 28-day windows."""
    sketches = activity.daily_sketches(Registry(spark, data_dir).changes())
    stored_sketches = write_table(sketches, new_scratch_folder(spark, "sketches"))
    return activity.trailing_distinct(stored_sketches, days=28)


def utility_provider_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vehicles served by each electricity provider."""
    return providers.provider_load(Registry(spark, data_dir).extract())


def provider_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find networks of providers connected directly or transitively by shared service areas."""
    return providers.find_provider_networks(Registry(spark, data_dir).extract())


def tract_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each state's census tracts by vehicles gained between the prior and current extracts."""
    registry = Registry(spark, data_dir)
    old_df = registry.prior_extract()
    new_df = registry.extract()
    return turnover.growth_ranking(old_df, new_df, "state", "census_tract_2020")


def county_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicles that moved between counties since the prior extract, with the net flow."""
    registry = Registry(spark, data_dir)
    return turnover.county_flows(registry.prior_extract(), registry.extract())


def fleet_retention_by_model_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vehicle retention since the prior extract, per model year and vehicle type."""
    registry = Registry(spark, data_dir)
    old_df = registry.prior_extract()
    new_df = registry.extract()
    return turnover.retention(old_df, new_df, ["model_year", "vehicle_type"])


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted 1% sample that covers every state and vehicle type."""
    extract = Registry(spark, data_dir).extract()
    return sampling.stratified_sample(extract, ["state", "vehicle_type"], one_in=100)
