"""Spatial queries over the extract in a registry directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.registry import Registry
from starloom.spatial import grid
from starloom.spatial.hubs import assign_catchment_areas
from starloom.spatial.radius import counts_within
from starloom.spatial.sites import choose_sites

MAP_ZOOM_LEVELS = (1, 8, 64)
PLANNING_CELLS_PER_DEGREE = 16


def map_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicle count and top make per grid cell at three zoom levels."""
    return grid.build_density_map(Registry(spark, data_dir).extract(), MAP_ZOOM_LEVELS)


def vehicles_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate charging demand by counting the vehicles within 10 km of each registered point."""
    return counts_within(
        grid.build_weighted_points(Registry(spark, data_dir).extract()), radius_km=10
    )


def dense_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous zones of high vehicle density, regardless of administrative borders."""
    return grid.find_dense_zones(_planning_cells(spark, data_dir))


def charging_site_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select up to ten charging sites, each covering the most unserved vehicles."""
    return choose_sites(_planning_cells(spark, data_dir), count=10)


def charging_hub_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the registered points into twenty catchment areas, each centred on a hub."""
    return assign_catchment_areas(
        grid.build_weighted_points(Registry(spark, data_dir).extract()), hubs=20
    )


def _planning_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid.count_vehicles_per_cell(
        Registry(spark, data_dir).extract(), PLANNING_CELLS_PER_DEGREE
    )
