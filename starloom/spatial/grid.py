"""Aggregate registrations into weighted points, grid cells and high-density zones."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    min_by,
)

from starloom.functions.geo import grid_cell, parse_point
from starloom.functions.rows import weighted_mode, nested_literal
from starloom.operators.components import label_connected_components
from starloom.operators.joins import lookup_join
from starloom.sources.scratch import spool

# Offsets from a cell to itself and its eight neighbours.
NEIGHBOUR_OFFSETS = tuple(product((-1, 0, 1), repeat=2))


def build_weighted_points(registrations: DataFrame, *group_cols: str) -> DataFrame:
    """Count vehicles by vehicle_location and ``group_cols``, adding x and y and dropping non-points.

    Rows are aggregated before the location is parsed. The generator enforces this order, as Spark
    would push a plain filter below the aggregation.
    """
    counts = registrations.groupBy("vehicle_location", *group_cols).agg(
        count("*").alias("vehicles")
    )
    points = counts.select("*", inline(array(parse_point(col("vehicle_location")))))
    return points.where(isnotnull("x"))


def count_vehicles_per_cell(
    registrations: DataFrame, cells_per_degree: int
) -> DataFrame:
    """Count vehicles by cell_x and cell_y. The row count is bounded by the global grid size."""
    cells = build_weighted_points(registrations).groupBy(*grid_cell(cells_per_degree))
    return cells.agg(F.sum("vehicles").alias("vehicles"))


def with_neighbours(
    cells: DataFrame, offsets: Iterable[tuple[int, int]] = NEIGHBOUR_OFFSETS
) -> DataFrame:
    """Explode each cell into one row per offset, adding the neighbour's near_x and near_y."""
    exploded = cells.withColumn(
        "_step", explode(nested_literal(list(offsets), "array<array<int>>"))
    )
    offset = col("_step")
    neighbour_cols = {
        "near_x": col("cell_x") + offset[0],
        "near_y": col("cell_y") + offset[1],
    }
    return exploded.withColumns(neighbour_cols).drop("_step")


def build_density_map(
    registrations: DataFrame, zoom_levels: Sequence[int]
) -> DataFrame:
    """Return the vehicle count and top_make per occupied cell at each cells_per_degree level."""
    return (
        build_weighted_points(registrations, "make")
        .withColumn("cells_per_degree", explode(lit(list(zoom_levels))))
        .groupBy("cells_per_degree", *grid_cell(col("cells_per_degree")), "make")
        .agg(F.sum("vehicles").alias("vehicles"))
        .groupBy("cells_per_degree", "cell_x", "cell_y")
        .agg(
            F.sum("vehicles").alias("vehicles"),
            weighted_mode("make", "vehicles").alias("top_make"),
        )
    )


def find_dense_zones(cells: DataFrame) -> DataFrame:
    """Group cells with at least the mean vehicle count into zones of adjacent cells.

    A zone is identified by its first cell (zone_x, zone_y). Each row includes its zone's totals.
    """
    cells = spool(cells)
    num_cells, total_vehicles = cells.agg(count("*"), F.sum("vehicles")).first()
    mean_rounded_up = -(-total_vehicles // num_cells) if num_cells else 0
    dense_cells = cells.where(col("vehicles") >= mean_rounded_up).withColumn(
        "cell", _encode_cell("cell")
    )

    forward_neighbours = with_neighbours(
        dense_cells, [offset for offset in NEIGHBOUR_OFFSETS if offset > (0, 0)]
    )
    edges = forward_neighbours.select("cell", _encode_cell("near").alias("near")).join(
        dense_cells.select(col("cell").alias("near")), "near", "left_semi"
    )
    labelled_cells = spool(
        label_connected_components(dense_cells, "cell", edges, "zone")
    )
    zones = labelled_cells.groupBy("zone").agg(
        min_by("cell_x", "cell").alias("zone_x"),
        min_by("cell_y", "cell").alias("zone_y"),
        count("*").alias("zone_cells"),
        F.sum("vehicles").alias("zone_vehicles"),
    )
    return lookup_join(labelled_cells, zones, ["zone"]).drop("cell", "zone")


def _encode_cell(prefix: str) -> Column:
    """Encode a cell's coordinates as a single bigint that sorts by x, then y."""
    return col(f"{prefix}_x").cast("bigint") * 2**32 + col(f"{prefix}_y")
