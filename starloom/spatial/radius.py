"""Exact counts within a radius of every point, without an all-pairs join in dense areas.

Points are projected onto the unit sphere, where great-circle distance is monotonic in chord length.
They are sorted along a Z-order curve and split into blocks, each with a bounding box. The boxes are
compared first: a block fully in range of another contributes its totals to every point in that
block, and a block fully out of range is pruned. Only block pairs that are partially in range are
sent to a task, which repeats the check with smaller boxes before computing point-to-point distances
and returns one set of totals per point.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    conv,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    zip_with,
)

from starloom.functions.geo import unit_vector
from starloom.functions.rows import nested_literal
from starloom.operators.joins import lookup_join
from starloom.operators.numbering import assign_dense_id
from starloom.session import get_shuffle_partitions
from starloom.sources.scratch import spool
from starloom.workers import ship_library

EARTH_RADIUS_KM = 6371.0

_AXES = ("u", "v", "w")
_TOTALS = ("nearby_vehicles", "nearby_points")
_POINTS_PER_SMALL_BOX = 64
_CURVE_STEPS = 2**30


def counts_within(
    points: DataFrame, radius_km: float, points_per_block: int = 2048
) -> DataFrame:
    """Compute nearby_vehicles and nearby_points for each point, including the point itself.

    ``points`` comes from ``build_weighted_points``. ``points_per_block`` only affects performance.
    """
    if radius_km <= 0:
        raise ValueError("the radius must be above 0")
    ship_library(points.sparkSession)
    max_chord = 2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)
    coords = dict(zip(_AXES, unit_vector(col("x"), col("y")), strict=True))
    projected = points.withColumns({"curve": _z_order_index(), **coords})
    points = assign_dense_id(projected, "point", ["curve"], first_id=0)
    points = points.withColumn("block", floor(col("point") / points_per_block))

    blocks = spool(_blocks(points, side=1.001 * max_chord))
    pairs = spool(_find_block_pairs_in_range(blocks, max_chord))
    block_totals = (
        pairs.where("is_whole")
        .groupBy("block")
        .agg(*(F.sum(name).alias(name) for name in _TOTALS))
    )
    full_counts = lookup_join(
        points.select("point", "block"), block_totals, ["block"]
    ).drop("block")
    partial_counts = _count_partial_blocks(
        pairs.where(~col("is_whole")), blocks, max_chord
    )
    totals = (
        full_counts.union(partial_counts)
        .groupBy("point")
        .agg(*(F.sum(name).alias(name) for name in _TOTALS))
    )
    return points.join(totals, "point").select("vehicle_location", "vehicles", *_TOTALS)


def _z_order_index() -> Column:
    """Interleave longitude and latitude bits. Parsing binary digits as base 4 spaces them apart."""
    quantized = (floor((col(axis) + 180) / 360 * _CURVE_STEPS) for axis in "xy")
    x, y = (conv(F.bin(coord), 4, 10).cast("long") for coord in quantized)
    return 2 * x + y


def _blocks(points: DataFrame, side: float) -> DataFrame:
    """Aggregate each block's bounding box, totals, points and occupied 3D grid cells (``cubes``)."""
    return points.groupBy("block").agg(
        array(*map(F.min, _AXES)).alias("low"),
        array(*map(F.max, _AXES)).alias("high"),
        F.sum("vehicles").alias("nearby_vehicles"),
        count("*").alias("nearby_points"),
        collect_set(array(*(floor(col(axis) / side) for axis in _AXES))).alias("cubes"),
        sort_array(collect_list(struct("point", "vehicles", *_AXES))).alias("points"),
    )


def _find_block_pairs_in_range(blocks: DataFrame, max_chord: float) -> DataFrame:
    """Return in-range block pairs with the totals of ``other``. ``is_whole`` means fully in range."""
    block_cubes = blocks.select(
        "block", "low", "high", *_TOTALS, explode("cubes").alias("cube")
    )
    offsets = explode(
        nested_literal(list(product((-1, 0, 1), repeat=3)), "array<array<bigint>>")
    )
    neighbour_cubes = block_cubes.withColumn("step", offsets).select(
        "block",
        "low",
        "high",
        zip_with("cube", "step", lambda coord, offset: coord + offset).alias("cube"),
    )
    other_blocks = block_cubes.toDF(
        "other", "other_low", "other_high", *_TOTALS, "cube"
    )
    min_dist_sq = max_dist_sq = lit(0.0)
    for axis in range(len(_AXES)):
        gap_above = col("other_low")[axis] - col("high")[axis]
        gap_below = col("low")[axis] - col("other_high")[axis]
        gap = greatest(gap_above, gap_below, lit(0.0))
        span = least(gap_above, gap_below)
        min_dist_sq = min_dist_sq + gap * gap
        max_dist_sq = max_dist_sq + span * span
    pairs = lookup_join(
        spool(neighbour_cubes.distinct()), other_blocks, ["cube"]
    ).where(min_dist_sq <= max_chord**2)
    is_fully_in_range = (max_dist_sq <= max_chord**2).alias("is_whole")
    return pairs.select("block", "other", *_TOTALS, is_fully_in_range).distinct()


def _count_partial_blocks(
    pairs: DataFrame, blocks: DataFrame, max_chord: float
) -> DataFrame:
    def count_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        for _, block_pairs in groupby(rows, lambda row: row[0].as_py()):
            totals = 0
            for _, sources, targets in block_pairs:
                totals += _count_targets_in_range(
                    sources.values, targets.values, max_chord
                )
            columns = [sources.values.field("point"), *totals.T.astype(np.int64)]
            yield pa.record_batch(columns, ["point", *_TOTALS])

    block_points = blocks.select("block", "points")
    by_block = pairs.repartition(
        get_shuffle_partitions(pairs.sparkSession), "block"
    ).groupBy("block")
    # Group first so each block's pairs stay contiguous through the joins, without sorting points.
    neighbours = by_block.agg(collect_list("other").alias("all"))
    contiguous_pairs = neighbours.select("block", explode("all").alias("other"))
    with_targets = lookup_join(
        contiguous_pairs, block_points.toDF("other", "other_points"), ["other"]
    )
    joined = lookup_join(with_targets, block_points, ["block"], skewed_like=pairs)
    return joined.select("block", "points", "other_points").mapInArrow(
        count_neighbours, "point long, nearby_vehicles long, nearby_points long"
    )


def _count_targets_in_range(
    sources: pa.StructArray, targets: pa.StructArray, max_chord: float
) -> np.ndarray:
    """For each source point, return the vehicle total and point count of the targets in range."""
    source_coords, target_coords = (
        np.column_stack([side.field(a) for a in _AXES]) for side in (sources, targets)
    )
    weights = np.column_stack([targets.field("vehicles"), np.ones(len(target_coords))])
    box_starts = np.arange(0, len(target_coords), _POINTS_PER_SMALL_BOX)
    box_min, box_max, box_weights = (
        ufunc.reduceat(values, box_starts)
        for ufunc, values in (
            (np.minimum, target_coords),
            (np.maximum, target_coords),
            (np.add, weights),
        )
    )
    totals = []
    for start in range(0, len(source_coords), _POINTS_PER_SMALL_BOX):
        chunk = source_coords[start : start + _POINTS_PER_SMALL_BOX]
        gap_above = box_min - chunk.max(axis=0)
        gap_below = chunk.min(axis=0) - box_max
        is_fully_in_range = (
            np.square(np.minimum(gap_above, gap_below)).sum(axis=1) <= max_chord**2
        )
        is_in_range = (
            np.square(np.maximum(gap_above, gap_below).clip(0)).sum(axis=1)
            <= max_chord**2
        )
        partial_idx = np.flatnonzero(
            np.repeat(is_in_range & ~is_fully_in_range, _POINTS_PER_SMALL_BOX)[
                : len(target_coords)
            ]
        )
        # Translate to a nearby origin to avoid losing precision when subtracting the squared terms.
        local_sources = chunk - chunk[0]
        local_targets = target_coords[partial_idx] - chunk[0]
        reduced_dist_sq = (
            np.square(local_targets).sum(axis=1) - 2 * local_sources @ local_targets.T
        )
        is_near = reduced_dist_sq <= max_chord**2 - np.square(local_sources).sum(
            axis=1, keepdims=True
        )
        totals.append(
            is_near.astype(float) @ weights[partial_idx]
            + box_weights[is_fully_in_range].sum(axis=0)
        )
    return np.vstack(totals)
